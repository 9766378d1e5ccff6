"""Preparing text corpora and embeddings for language-model training. Nothing else in the library depends on this.

Each operator has a module of its own, which ends in a ready-made query of a session and a data folder.
"""

import sys

from pyspark import cloudpickle

# The code that runs inside tasks travels with them, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
