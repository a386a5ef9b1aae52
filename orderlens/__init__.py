"""Order-line analytics on Spark: cleaning, validation, statistics, models and dashboard data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to serialise the few executor-side NumPy helpers with each task. Executors then
# need only PySpark, NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
