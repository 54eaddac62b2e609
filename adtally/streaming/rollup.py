"""Structured Streaming forms of the hourly rollup and its late-event monitor.

An event counts for the ledger only if it arrives while its hour is one of
the last two: ``ingested_at < start of its UTC hour + 2 hours``.  The rule is
applied per row, so the result does not depend on how the stream is cut
into micro-batches; later events go to a side output.

The running aggregate lives in Spark's state store (checkpointed), keyed by
grain and a one-hour event-time window.  A watermark on event time evicts
finished hours: events arrive in ``ingested_at`` order and never before they
happen, so by the time the watermark passes an hour no on-time event of it
can still come.  Each micro-batch emits the groups it changed with their
full current values, and the sink replaces those groups in the ledger -
replaying a batch after a restart writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions import expressions as X
from adtally.operators import rollup
from adtally.operators.ledger import in_hour_slots
from adtally.sources.schemas import AD_EVENTS, GRAIN, LEDGER_COLUMNS
from adtally.sources.store import LedgerTable, PartitionedTable

ON_TIME_HOURS = 2


def on_time(hours: int = ON_TIME_HOURS) -> Column:
    """Arrived while the event's hour was one of the last ``hours`` hours."""
    return F.col("ingested_at") < F.date_trunc("hour", "timestamp") + F.expr(f"INTERVAL {int(hours)} HOURS")


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ad events arriving as Parquet files at ``path`` (a folder, or one file), read under the declared schema."""
    reader = spark.readStream.schema(AD_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def hourly_aggregate(events: DataFrame, mapping: DataFrame, watermark: str = "3 hours") -> DataFrame:
    """Streaming rollup of on-time events to grain with estimated revenue."""
    timely = events.filter(on_time()).withWatermark("timestamp", watermark)
    graded = rollup.with_grain(timely, mapping)
    return graded.groupBy(F.window("timestamp", "1 hour"), *GRAIN).agg(
        X.cpm_to_revenue(F.sum("cpm")).alias("revenue"), F.count(F.lit(1)).alias("event_count")
    )


def upsert_groups(ledger: LedgerTable, changed: DataFrame) -> None:
    """Replace the changed grain groups in the ledger, keeping the other rows of their hours."""
    changed = changed.select(*LEDGER_COLUMNS).persist()
    try:
        slots = [(r["date"], r["rounded_hour"]) for r in changed.select("date", "rounded_hour").distinct().collect()]
        if not slots:
            return
        dates = sorted({d for d, _ in slots})
        current = ledger.read_dates(dates[0], dates[-1], hourly_only=True).filter(in_hour_slots(slots))
        cond = [current[c].eqNullSafe(changed[c]) for c in GRAIN]
        kept = current.join(changed, cond, "left_anti")
        ledger.replace_hours(kept.unionByName(changed), slots)
    finally:
        changed.unpersist()


def start_hourly_rollup(
    events: DataFrame,
    mapping: DataFrame,
    ledger: LedgerTable,
    dropped_path: str,
    checkpoint: str,
    available_now: bool = True,
    watermark: str = "3 hours",
) -> list[StreamingQuery]:
    """Start the rollup (upserting into ``ledger``) and the side output of dropped late events."""
    agg = hourly_aggregate(events, mapping, watermark)
    rollup_q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch: upsert_groups(ledger, df))
        .option("checkpointLocation", f"{checkpoint}/rollup")
    )
    dropped_q = (
        events.filter(~on_time())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/dropped")
        .option("path", dropped_path)
    )
    if available_now:
        rollup_q = rollup_q.trigger(availableNow=True)
        dropped_q = dropped_q.trigger(availableNow=True)
    return [rollup_q.start(), dropped_q.start()]


def late_event_counts(events: DataFrame, hours: int = ON_TIME_HOURS) -> DataFrame:
    """Streaming count of events too late for the rollup, per event hour."""
    late = events.filter(~on_time(hours))
    delay = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    return late.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("dropped_events"),
        X.cpm_to_revenue(F.sum("cpm")).alias("dropped_revenue"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def start_late_event_monitor(
    events: DataFrame, table: PartitionedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the late-event counts so far (complete output, replaced each batch)."""
    q = (
        late_event_counts(events)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _batch: table.replace_all(df))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        q = q.trigger(availableNow=True)
    return q.start()
