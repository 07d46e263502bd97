"""Operators for preparing language-model training data: filtering, deduplication, formatting, mixing and search.

Functions that run inside Spark tasks travel to the executors by value, so executors
need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
