"""Entry point for ``python -m plugatlas`` and ``spark-submit``."""

import sys

from plugatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
