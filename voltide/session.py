"""Session construction and the shared storage root."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar days, runtime re-planning
# (coalescing, skew splitting) and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "voltide",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def store_root(spark: SparkSession) -> str:
    """The shared folder for written tables and artifacts.

    It is the cluster's ``spark.checkpoint.dir`` so that every executor and
    the driver see the same files; jobs never fall back to a machine-local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) while a job reads it several
    times; released when the block ends."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


#: Rows that make a partition of a model's input worth while; each pass over it is a job, so small tables must not be spread thin.
ROWS_PER_PARTITION = 50_000
#: Rows that a partition of a model's input holds at most, however few cores there are.
MOST_ROWS_PER_PARTITION = 500_000


def few_partitions(rows: int, cores: int) -> int:
    """How many partitions serve ``rows`` rows that are read in many short passes.

    Every pass costs a task and a message to the driver for each partition,
    so there are no more of them than cores, unless they would grow too large.
    """
    return max(min(rows // ROWS_PER_PARTITION + 1, cores), -(-rows // MOST_ROWS_PER_PARTITION))


@contextmanager
def packed(df: DataFrame):
    """Keep ``df`` in memory like :func:`cached`, in as few partitions as serve an iterative fit."""
    with cached(df) as spread:
        kept = spread.coalesce(few_partitions(spread.count(), df.sparkSession.sparkContext.defaultParallelism))
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
    try:
        yield kept
    finally:
        kept.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return it read back from the shared checkpoint
    folder, so inputs cached for it can be released and its lineage is cut."""
    store_root(df.sparkSession)
    return df.checkpoint(eager=True)
