"""Session-level helpers: where jobs keep the files they write."""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Everything a job writes for itself -- lake tables it builds, extraction
    roots, streaming checkpoints, staged intermediates -- lives below this
    folder, so that every executor sees it and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/feedlake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where a plan is reused by several actions, so that a lost executor
    recomputes from the checkpoint instead of from the raw archives.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while; afterwards it is as before."""
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _with_setting(setting: str, value: str, job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job``, whose first argument is a DataFrame, with a session setting that is as before once it returns."""

    @functools.wraps(job)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        with session_setting(df.sparkSession, setting, value):
            return job(df, *args, **kwargs)
    return run


def files_listed_in_few_tasks(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let Spark look up files in a few tasks for each core.

    Otherwise it starts a task for each file or folder, up to 10,000, and each reports to the driver.
    A stream looks up the files of every micro-batch, so this has to hold until it has ended.
    """
    return session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism",
                           str(4 * spark.sparkContext.defaultParallelism))


def state_in_few_partitions(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let streams started meanwhile keep their state in at most two partitions for each core.

    In every micro-batch each partition commits its state, writes a file and reports to the driver, with
    a metric for every other partition, so the reports grow with the square of their number.
    """
    most = 2 * spark.sparkContext.defaultParallelism
    return session_setting(spark, "spark.sql.shuffle.partitions",
                           str(min(most, int(spark.conf.get("spark.sql.shuffle.partitions")))))


# Lets Spark delete the shuffle files of a step as soon as it has ended.
# Otherwise they stay on the executors' disks until the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffles_freed(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Free the shuffle files of each step that ``job`` runs once the step has ended."""
    return _with_setting(SHUFFLE_CLEANUP, "true", job)


# Rows of whole texts that go to a Python worker at a time.
TEXTS_PER_BATCH = 1000


def texts_in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Send the rows of each step that ``job`` runs to Python workers a few at a time.

    A batch is held several times over, by the executor and by the worker; whole texts
    in batches of Spark's usual size take hundreds of megabytes.
    """
    return _with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH), job)


# Largest side, in estimated in-memory bytes, that a job broadcasts itself.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Parquet estimates are compressed file sizes; rows in memory take several times more.
DECOMPRESSION_FACTOR = 4


def estimated_bytes(df) -> int:
    """In-memory size bound of ``df``: the optimizer's estimate (file bytes for
    scans, propagated through the plan) times :data:`DECOMPRESSION_FACTOR`."""
    stats = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return stats * DECOMPRESSION_FACTOR


def estimated_input_bytes(df) -> int:
    """In-memory size bound of the tables that ``df`` reads, each counted as often as it is read.

    It tells more about joined tables than :func:`estimated_bytes`, which takes a join to be
    as large as the product of its sides.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    stats = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return stats * DECOMPRESSION_FACTOR


def broadcast_if_small(df, limit: int = BROADCAST_LIMIT_BYTES, size: int | None = None):
    """Mark ``df`` for broadcast only when its size is under ``limit``: ``size``, if given, else the estimate.

    Beyond the limit the join stays a shuffle join (and AQE may still switch
    it at run time from measured sizes), so a dimension that grows with the
    data never overwhelms executors' memory.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if (estimated_bytes(df) if size is None else size) <= limit else df
