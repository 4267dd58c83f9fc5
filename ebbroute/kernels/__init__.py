"""NumPy kernels that run within a task on one bounded block of rows."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
