"""Operators that turn raw text into training data for language models.

All operators take and return DataFrames. Those that score or flag rows keep the input columns and
add their own, overwriting any with the same name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
