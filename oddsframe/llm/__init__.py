"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies the operators to a folder of tables. Nothing outside this subpackage
imports it.

Functions that run inside tasks are shipped with them by value, so executors
need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
