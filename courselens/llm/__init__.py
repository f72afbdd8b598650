"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
