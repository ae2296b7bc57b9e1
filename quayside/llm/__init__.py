"""Operators that prepare a corpus of documents for training language models.

Each operator takes a DataFrame and the names of its input columns. Columns added by an operator
replace existing columns of the same name; all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
