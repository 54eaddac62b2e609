"""Session helpers: time zone, shared work folder and staged tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs; shuffle partitions are best sized so each holds
# about the advisory size (total shuffle bytes / 256 MB), and adaptive
# execution then coalesces small ones and splits skewed ones.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_conf(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply :data:`SCALE_CONF` (and a shuffle partition count, if given) to a session."""
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))


def use_utc(spark: SparkSession) -> None:
    """Every date and hour of the ledger is UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh folder under the
    system temporary directory is taken and registered, so checkpoints work
    in single-machine runs; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="adtally-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root}/adtally/{label}-{uuid.uuid4().hex[:12]}"


# Rows that one task groups; at some hundred bytes a row this is far below a task's memory.
ROWS_PER_TASK = 300_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` over so that none holds more than about :data:`ROWS_PER_TASK`, at least the session's number.

    For grouping wide rows that hardly repeat: combining them first, where they are read, would fill memory with the
    groups of a whole file split.  Counting stored rows reads no column.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


# The tables staged so far in the innermost removed_staging() block, each with its session.
_staged: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("staged", default=None)


def stage_table(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several consumers: the plan
    runs once, later stages read the written table, and the lineage is cut
    (a lost executor recomputes nothing upstream).  With ``partition_by``, a reader
    that filters on this column reads only the rows it asks for; each task writes
    the partitions it has rows of, so the rows are not shuffled.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/adtally-staging/{label}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.mode("errorifexists").parquet(folder)
    if (staged := _staged.get()) is not None:
        staged.append((spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def removed_staging() -> Iterator[None]:
    """Remove the tables that :func:`stage_table` wrote within the block (or decorated function) once it ends.

    For runs that have stored their result by then.  Nothing else is touched: what
    jobs stage for a result that is still to be read stays in the checkpoint folder.
    """
    made: list[tuple[SparkSession, str]] = []
    outer = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(outer)
        for spark, folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

