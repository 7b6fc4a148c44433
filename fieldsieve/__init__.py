"""Classify database fields by content and grade their sensitivity (L1 public to L4) on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
