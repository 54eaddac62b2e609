"""Every version of the ledger's daily figures, so that the books can be shown as they stood after any run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import expressions as X
from adtally.session import removed_staging, stage_table
from adtally.sources.schemas import LEDGER
from adtally.sources.store import PartitionedTable

FIGURE = ["date", "organization_id", "event"]
VERSIONS = T.StructType(
    [
        *(T.StructField(c, LEDGER[c].dataType) for c in FIGURE),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("valid_from", T.DateType()),
    ]
)
TOLERANCE = 1e-9  # relative; sums of the same rows may differ by rounding


def figures(ledger: DataFrame) -> DataFrame:
    """Revenue and event_count per date, property and event."""
    return ledger.groupBy(*FIGURE).agg(F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count"))


class FigureHistory:
    """Versions of the daily figures, one partition per run that changed any.

    Rows are only ever added.  A version ends where the next one of its figure
    begins, so ``valid_to`` is derived when reading.  A figure that has left the
    ledger gets a row without an event_count, which ends the version before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, VERSIONS, ["valid_from"], "figure_versions")

    @removed_staging()
    def record(self, ledger: DataFrame, run_date: dt.date, start: dt.date, end: dt.date) -> None:
        """Add a version for each figure of ``[start, end]`` that is new or differs after run_date's run.

        Repeating the latest run adds nothing.  A run that would change versions
        already recorded for its date or a later one is refused.
        """
        within = X.in_dates("date", start, end)
        latest = self.table.read().filter(within).groupBy(*FIGURE).agg(F.max_by(F.struct("revenue", "event_count"), "valid_from").alias("old"))
        now = figures(ledger.filter(within)).select(*[F.col(c).alias(f"_{c}") for c in FIGURE], F.struct("revenue", "event_count").alias("new"))
        both = latest.join(now, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIGURE], "full")
        off = F.abs(F.col("new.revenue") - F.col("old.revenue")) > TOLERANCE * F.greatest(F.abs("new.revenue"), F.abs("old.revenue"))
        differs = ~F.col("new.event_count").eqNullSafe(F.col("old.event_count")) | F.coalesce(off, F.lit(False))
        known = F.col("new").isNotNull()
        key = [F.when(known, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in FIGURE]
        changed = stage_table(both.filter(differs).select(*key, "new.revenue", "new.event_count", F.lit(run_date).alias("valid_from")), "figure-changes")
        if changed.isEmpty():
            return
        if recorded := [day for (day,) in self.table.existing_partitions() if day >= run_date]:
            raise ValueError(f"versions are already recorded for {max(recorded)}; those of {run_date} can't be changed")
        self.table.append(changed)

    def read(self) -> DataFrame:
        """One row per version; ``valid_to`` is NULL for those that still hold."""
        following = F.lead("valid_from").over(Window.partitionBy(*FIGURE).orderBy("valid_from"))
        return (
            self.table.read().withColumn("valid_to", following).filter(F.col("event_count").isNotNull())
            .select(*FIGURE, "valid_from", "valid_to", "revenue", "event_count")
        )

    def as_of(self, run_date: dt.date) -> DataFrame:
        """The figures as they stood after run_date's run."""
        day = F.lit(run_date)
        return self.read().filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*FIGURE, "revenue", "event_count")
