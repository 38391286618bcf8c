"""Preparing text and vectors for training language models, as Spark jobs.

Each module holds one operation on DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
