"""Batch jobs.

Each module defines reusable DataFrame transformations, followed by the ``@job`` functions that apply them
to the raw datasets.
"""
