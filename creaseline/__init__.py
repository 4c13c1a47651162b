"""Cricket match data on Spark: HTML and CSV ingestion, match metrics, win models and analyses."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialised with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
