"""Feature preparation, scoring and continued training of binary classifiers on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside Python tasks by value, so executors need only
# NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
