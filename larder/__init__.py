"""A Spark data mart that cleans nutrition values, clusters products and stores the assignments."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions used in Python tasks by value, so executors don't need larder installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
