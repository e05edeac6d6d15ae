"""Screen candidate energy sites against the power grid, protected land and administrative boundaries on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with each task, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
