"""Taxi trip analytics on Spark: ingestion, warehouse models, streaming, tip prediction and retrieval."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
