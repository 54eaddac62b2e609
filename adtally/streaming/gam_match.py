"""Streaming price match of ad-server impressions with their actual-price rows.

Two streams are joined on lower-cased session and line item, with the
transfer row's time within one hour of the event's either way.  Watermarks
on both sides bound the join state to events that arrive within ``MAX_DELAY``;
older ones are paired in the batch step, so the result does not depend on how
the input falls into micro-batches.  The placeholder session of users without consent holds a tenth of
all events; its keys are spread over several state partitions, each of which gets its transfers.  The join emits matched pairs only; pairs and the GAM events themselves go to append-only, checkpointed file
sinks (exactly once across restarts), and a batch step combines them into
one row per event: its pair count and its revenue at actual prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtally.functions import expressions as X
from adtally.sources.schemas import AD_EVENTS, GAM_DATA_TRANSFER

EVENT_COLUMNS = [f.name for f in AD_EVENTS.fields]
MATCH_WINDOW = "INTERVAL 1 HOUR"
MAX_DELAY = "6 days"
PLACEHOLDER_SESSIONS = ("not-set",)
SPREAD = 16  # state partitions of a placeholder session's keys


def transfer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(GAM_DATA_TRANSFER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def keyed_gam_events(events: DataFrame) -> DataFrame:
    return events.filter(
        X.gam_events("network") & F.col("sessionid").isNotNull() & F.col("line_item").isNotNull()
    )


def _on_time() -> Column:
    """Did the event arrive soon enough for the join state to hold its transfers?"""
    return F.coalesce(F.col("timestamp") >= F.col("ingested_at") - F.expr(f"INTERVAL {MAX_DELAY}"), F.lit(False))


def event_part(spread: int = SPREAD) -> Column:
    """The part of its key that an event belongs to: a hash of the event for placeholder sessions, else 0."""
    part = F.pmod(F.xxhash64(*EVENT_COLUMNS), F.lit(spread)).cast("int")
    return F.when(X.case_fold("sessionid").isin(*PLACEHOLDER_SESSIONS), part).otherwise(0)


def _price_rows(transfers: DataFrame, spread: int = SPREAD) -> DataFrame:
    """The transfers with their keys; those of placeholder sessions once for every part."""
    last = F.when(X.case_fold("session_id").isin(*PLACEHOLDER_SESSIONS), spread - 1).otherwise(0)
    return transfers.select(
        F.col("timestamp").alias("t_time"),
        X.case_fold("session_id").alias("t_session"),
        F.col("line_item_id").alias("t_line_item"),
        F.col("cpm_usd"),
        F.explode(F.sequence(F.lit(0), last)).alias("t_part"),
    )


def _pairs(events: DataFrame, prices: DataFrame) -> DataFrame:
    e, t = events.withColumn("part", event_part()).alias("e"), prices.alias("t")
    cond = (
        (X.case_fold(F.col("e.sessionid")) == F.col("t.t_session"))
        & (F.col("e.line_item") == F.col("t.t_line_item"))
        & (F.col("e.part") == F.col("t.t_part"))
        & (F.col("t.t_time") >= F.col("e.timestamp") - F.expr(MATCH_WINDOW))
        & (F.col("t.t_time") <= F.col("e.timestamp") + F.expr(MATCH_WINDOW))
    )
    return e.join(t, cond, "inner").select(*[F.col(f"e.{c}") for c in EVENT_COLUMNS], "cpm_usd")


def matched_pairs(events: DataFrame, transfers: DataFrame) -> DataFrame:
    """Event x transfer pairs on impression key within one hour (stream-stream inner join), for events on time."""
    on_time = keyed_gam_events(events).filter(_on_time()).withWatermark("timestamp", MAX_DELAY)
    return _pairs(on_time, _price_rows(transfers).withWatermark("t_time", MAX_DELAY))


def late_pairs(gam_events: DataFrame, transfers: DataFrame) -> DataFrame:
    """The pairs of stored events that arrived too late for the stream, such as those with a placeholder time."""
    return _pairs(gam_events.filter(~_on_time()), _price_rows(transfers))


def start_gam_match(
    events: DataFrame,
    transfers: DataFrame,
    pairs_path: str,
    events_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the pair stream and the GAM-event stream, each to its own file sink."""
    pair_q = (
        matched_pairs(events, transfers)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/pairs")
        .option("path", pairs_path)
    )
    event_q = (
        keyed_gam_events(events)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/events")
        .option("path", events_path)
    )
    if available_now:
        pair_q = pair_q.trigger(availableNow=True)
        event_q = event_q.trigger(availableNow=True)
    return [pair_q.start(), event_q.start()]


PAIR_SCHEMA = T.StructType(AD_EVENTS.fields + [T.StructField("cpm_usd", T.DoubleType())])


def priced_events(gam_events: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per GAM event row with its pair count and actual revenue.

    Identical event rows pair with the same transfers, so per distinct event
    content the pair rows number copies x pairs; dividing by the copies
    gives each copy's pairs and price sum, and the copies are emitted again.
    """
    copies = gam_events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    paired = pairs.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_pair_rows"), F.sum("cpm_usd").alias("_cpm_sum")
    )
    c, p = copies.alias("c"), paired.alias("p")
    joined = c.join(p, [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in EVENT_COLUMNS], "left")
    pairs_per_copy = (F.coalesce(F.col("p._pair_rows"), F.lit(0)) / F.col("c._copies")).cast("bigint")
    revenue = F.when(
        pairs_per_copy > 0, X.cpm_to_revenue(F.col("p._cpm_sum") / F.col("c._copies"))
    ).otherwise(X.cpm_to_revenue(F.col("c.cpm")))
    out = joined.select(
        F.col("c.timestamp").alias("timestamp"),
        F.col("c.sessionid").alias("sessionid"),
        F.col("c.line_item").alias("line_item"),
        F.col("c.organization_id").alias("organization_id"),
        F.col("c.cpm").alias("cpm"),
        pairs_per_copy.alias("pairs"),
        revenue.alias("actual_revenue"),
        F.col("c._copies").alias("_copies"),
    )
    return out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_copy", "_copies"
    )
