"""Operators that turn a raw document collection into language-model training data.

Every operator takes DataFrames and column names and returns DataFrames; the
jobs in ``jobs`` run them over a folder of tables. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that tasks run travel with the job: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
