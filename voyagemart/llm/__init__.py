"""Operators that prepare a text corpus for training language models.

Row-level operators return the passthrough columns listed in ``carry`` (default: all), followed by their output columns.
Other columns are pruned before processing, and an output column replaces any passthrough column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
