"""Electricity demand, generation and weather analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
