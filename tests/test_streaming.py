"""Streams processed in several micro-batches, stopped and restarted, equal the batch result."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.operators import rollup
from adtally.plans import jobs
from adtally.sources.scan import Sources
from adtally.sources.schemas import LEDGER_COLUMNS
from adtally.sources.store import LedgerTable
from adtally.streaming import gam_match
from adtally.streaming import rollup as stream_rollup

from table_rows import assert_same_rows, data_root

PARTS = 6


def arrival_parts(events, parts=PARTS):
    """The events cut into consecutive slices of ingestion order, as a landing folder receives them."""
    return events.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "timestamp")))


def land(df, folder, part):
    df.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{part:02d}")


def test_streaming_rollup_resumes_without_double_counting(spark):
    src = Sources(spark, f"{data_root()}/sf0.001")
    work = tempfile.mkdtemp(prefix="stream-rollup-")
    parts = arrival_parts(src.events).cache()
    ledger = LedgerTable(spark, f"{work}/ledger")

    def run():
        events = stream_rollup.event_stream(spark, f"{work}/landed/*/*.parquet", max_files_per_trigger=1)
        for q in stream_rollup.start_hourly_rollup(events, src.mapping, ledger, f"{work}/dropped", f"{work}/checkpoint"):
            q.awaitTermination()

    for p in range(1, 4):
        land(parts, f"{work}/landed", p)
    run()  # first half, one file per micro-batch, then stop
    for p in range(4, PARTS + 1):
        land(parts, f"{work}/landed", p)
    run()  # restart from the checkpoint with the rest
    run()  # and again with nothing new

    on_time = src.events.filter(stream_rollup.on_time())
    expected = rollup.estimated_revenue(rollup.with_grain(on_time, src.mapping)).select(*LEDGER_COLUMNS)
    assert_same_rows(ledger.read().collect(), expected.collect())
    dropped = spark.read.parquet(f"{work}/dropped").count()
    assert dropped + on_time.count() == src.events.count()


def test_gam_match_resumes_without_losing_pairs(spark):
    """Six batches, with events days late and events with a placeholder time among them."""
    src = Sources(spark, f"{data_root()}/sf0.01")
    work = tempfile.mkdtemp(prefix="stream-gam-")
    ev_parts = arrival_parts(src.events, PARTS).cache()
    tr = src.actuals.withColumn("_part", F.lit(1))

    def run():
        events = stream_rollup.event_stream(spark, f"{work}/events_in/*/*.parquet", max_files_per_trigger=1)
        transfers = gam_match.transfer_stream(spark, f"{work}/transfers_in/*/*.parquet")
        for q in gam_match.start_gam_match(events, transfers, f"{work}/pairs", f"{work}/events", f"{work}/checkpoint"):
            q.awaitTermination()

    land(ev_parts, f"{work}/events_in", 1)
    land(tr, f"{work}/transfers_in", 1)
    run()
    for part in range(2, PARTS + 1):
        land(ev_parts, f"{work}/events_in", part)
    run()
    events = spark.read.parquet(f"{work}/events")
    late = gam_match.late_pairs(events, src.actuals)
    assert late.count() > 0
    streamed = gam_match.priced_events(events, spark.read.parquet(f"{work}/pairs").unionByName(late))
    batch = jobs.streaming_gam_match(spark, f"{data_root()}/sf0.01")
    assert_same_rows(streamed.collect(), batch.collect())


def test_late_monitor_counts_the_dropped_rows(spark):
    tables = f"{data_root()}/sf0.001"
    got = jobs.streaming_late_event_monitor(spark, tables).agg(F.sum("dropped_events")).first()[0]
    src = Sources(spark, tables)
    assert got == src.events.filter(~stream_rollup.on_time()).count()


def test_a_placeholder_session_is_spread_over_state_partitions(spark):
    """The same pairs as with one part per key, from several parts."""
    src = Sources(spark, f"{data_root()}/sf0.01")
    hot = gam_match.keyed_gam_events(src.events).filter("lower(sessionid) = 'not-set'")
    assert hot.select(gam_match.event_part()).distinct().count() == gam_match.SPREAD
    assert gam_match.keyed_gam_events(src.events).filter("lower(sessionid) <> 'not-set'").select(gam_match.event_part()).distinct().count() == 1
    # A made-up price for each line item of the session.
    prices = hot.select("timestamp", F.lit("NOT-SET").alias("session_id"), F.col("line_item").alias("line_item_id"), F.lit(2.0).alias("cpm_usd"))
    pairs = gam_match._pairs(hot, gam_match._price_rows(prices)).count()
    e, p = hot.alias("e"), prices.alias("p")
    near = F.abs(F.unix_micros("e.timestamp") - F.unix_micros("p.timestamp")) <= 3_600_000_000
    assert pairs == e.join(p, (F.col("e.line_item") == F.col("p.line_item_id")) & near).count() > 0
