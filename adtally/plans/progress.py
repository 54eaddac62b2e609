"""Restart bookkeeping for long multi-date runs.

A small Parquet table of (run_id, date) rows, appended after each batch of
dates has been written.  Rerunning with the same ``run_id`` skips the dates
already recorded; a new ``run_id`` starts over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sources.store import PartitionedTable

PROGRESS = T.StructType(
    [
        T.StructField("date", T.DateType(), False),
        T.StructField("finished_at", T.TimestampType(), False),
        T.StructField("run_id", T.StringType(), False),
    ]
)


class BackfillProgress:
    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark = spark
        self.run_id = run_id
        self.table = PartitionedTable(spark, path, PROGRESS, ["run_id"], "progress")

    def finished(self) -> set[dt.date]:
        rows = self.table.read().filter(F.col("run_id") == self.run_id).select("date").collect()
        return {r["date"] for r in rows}

    def mark(self, dates: Iterable[dt.date]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        df = self.spark.createDataFrame([(d, now, self.run_id) for d in dates], PROGRESS)
        self.table.append(df)
