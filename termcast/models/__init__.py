"""Model training, scoring and explanation."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
