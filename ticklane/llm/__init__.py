"""Prepare text for language model training: search, deduplication, filtering, mixing and output.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name, and preserve all rows and all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
