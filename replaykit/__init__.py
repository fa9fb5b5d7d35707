"""Spark-native ingestion and analysis of esports match replays.

The library turns crawled statistics pages into replay download links, lands and
unpacks replay archives, loads parsed replay rows into typed tables without
duplicating keys (as a batch backfill or a restartable stream), derives game
columns such as trades, buy types and running scores, and reports on the data.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (HTML parsing, archive unpacking, replay
# decoding, rating replays) are shipped by value, so executors need no installed
# copy of this package and jobs run from any working directory.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
