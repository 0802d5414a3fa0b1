"""Retail sales loading, reporting and demand modelling on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
