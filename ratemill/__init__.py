"""Fetch, load, validate and analyse daily currency quotes with PySpark.

``functions``  column expressions: dates, changes, strict JSON, file names
``operators``  DataFrame-to-DataFrame transformations
``sources``    input tables, stored tables, the landing directory and the rate sources
``plans``      batch jobs that read and write a warehouse
``streaming``  Structured Streaming equivalents of the batch jobs
``queries``    predefined reports and trial runs over a set of input tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
