"""Maintain a software service catalog on Spark and report on its languages and deployment health."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
