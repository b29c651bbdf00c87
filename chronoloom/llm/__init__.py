"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Unless its docstring says otherwise, an operator returns every
input row, including duplicates, with its result columns added. An input column with the same name as a result column
is replaced; all others pass through. IDs may be null or non-unique, and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
