"""Text corpus preparation for language model training: filtering, deduplication, formatting and storage.

Operators take and return DataFrames. Unless documented otherwise, each returns one row per input
row (including duplicates), treats null text as empty, and preserves all input columns except those
overwritten by an output column of the same name. `jobs` applies the operators to a directory of tables.

Task code is pickled by value, so executors need the third-party libraries installed but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
