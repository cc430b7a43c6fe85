"""feedlake: a daily data feed and its lake, on Spark.

A marketplace vendor delivers its tables as ZIP archives: one per calendar
day, plus whole-table snapshots.  This package reads those archives as
DataFrames, checks and extracts them safely, loads them into a Parquet lake
partitioned by day (in batch or with Structured Streaming), packs the lake
back into deliveries, and runs the reporting, quality and learning jobs that
a data team runs on such a lake.

Modules are plain functions over DataFrames:

* ``sources``   -- lake tables, single days and snapshots; the archive store.
* ``functions`` -- column expressions shared by operators (paths, dates, text).
* ``operators`` -- batch jobs: archive checks, loads, writes, reports.
* ``streaming`` -- incremental ingestion of arriving archives.
* ``plans``     -- the named jobs, each a function of (spark, tables_dir).
"""

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (archive readers and writers) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(__import__(__name__))
