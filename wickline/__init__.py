"""Generate pump / crash / neutral signals from market candles with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its helpers are serialized with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
