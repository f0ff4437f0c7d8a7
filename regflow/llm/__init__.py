"""Operators for preparing language-model training text on Spark: filtering, de-duplication,
extraction, tokenisation, scoring and search. Nothing else in the library imports this package.

The package's functions travel to Python workers by value, so executors need no copy of it."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
