"""Structured Streaming jobs over landed tables.

Every job reads a landing folder of Parquet files as a stream, checkpoints its progress
and state under a checkpoint folder, and writes its sink idempotently per micro-batch
(a batch's output replaces any earlier attempt of the same batch id).
"""

import sys

from pyspark import cloudpickle

# The state functions run in Python workers; pickling this package by value sends them with
# the task, so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules["railpulse"])
