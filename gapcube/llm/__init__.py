"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Operators read only the columns listed in their docstrings,
so other columns may have any name; operators that filter or repeat rows pass those columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
