"""Operators that prepare text and vectors for training language models.

Encoding and counting tokens, near-duplicate joins, removal of repeated lines,
passages and strings, benchmark decontamination, quality scoring, sharding and
exact vector search. Every operator takes and returns Spark DataFrames.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers. They travel with their
# task by value, so executors need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
