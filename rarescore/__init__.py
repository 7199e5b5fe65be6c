"""Feature engineering and rare-outcome scoring for wide numeric tables, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need NumPy and
# PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
