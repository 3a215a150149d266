"""Wind offer price models. Spark aggregates the rows; only model-sized summaries are collected."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
