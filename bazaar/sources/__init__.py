"""Sources: the raw marketplace tables, from Parquet or from exported CSV files."""

import sys

from pyspark import cloudpickle

from bazaar.sources.raw import RAW_TABLES, RawTables

# Functions of this package travel to the executors with the job, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["RAW_TABLES", "RawTables"]
