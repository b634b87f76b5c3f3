"""Readers and writers: snapshots, Parquet and catalog tables, manifest files, CSV and JDBC."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
