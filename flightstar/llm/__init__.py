"""Operators that prepare text and embeddings for training language models.

`jobs` applies each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
