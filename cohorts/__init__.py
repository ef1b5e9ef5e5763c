"""Listener segmentation and song recommendation on Apache Spark.

``cohorts.plans`` contains the jobs, ``cohorts.operators`` the DataFrame transformations they are built
from, ``cohorts.sources`` the readers and writers, ``cohorts.streaming`` the streaming jobs and
``cohorts.functions`` the shared utilities for handling skewed data.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
