"""Replays of the hourly and daily schedules against laws stated over the raw tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.plans import build
from adtally.sources.scan import Sources
from adtally.sources.store import LedgerTable

from table_rows import assert_same_rows, data_root

RUN = dt.date(2026, 5, 16)


def setup(spark):
    inputs = build.LedgerInputs.from_sources(Sources(spark, f"{data_root()}/sf0.001"))
    return inputs, LedgerTable(spark, tempfile.mkdtemp(prefix="replay-") + "/ledger")


def test_hourly_sequence_counts_only_arrived_events(spark):
    inputs, ledger = setup(spark)
    build.run_hourly_sequence(ledger, inputs, RUN)
    rows = ledger.read()
    got = {r.rounded_hour: r.n for r in rows.filter("rounded_hour IS NOT NULL").groupBy("rounded_hour").agg(F.sum("event_count").alias("n")).collect()}
    assert rows.filter("rounded_hour IS NOT NULL AND date <> DATE'2026-05-16'").count() == 0
    ev = inputs.events.filter(X.in_timestamp_dates("timestamp", RUN, RUN)).withColumn("h", F.hour("timestamp"))
    expected = {}
    for h in range(24):
        last_run = min(h + 1, 23)
        cutoff = X.utc_instant(RUN, last_run + 1)
        n = ev.filter((F.col("h") == h) & (F.col("ingested_at") < F.lit(cutoff))).count()
        if n:
            expected[h] = n
    assert got == expected
    start, end = X.lookback(RUN)
    daily = rows.filter("rounded_hour IS NULL")
    assert_same_rows(daily.collect(), build.ssp_rows(inputs, start, end).unionByName(build.syndication_rows(inputs, start, end)).collect())


def test_rolling_restatement_laws_and_repeatability(spark):
    inputs, ledger = setup(spark)
    start, end = dt.date(2026, 5, 14), dt.date(2026, 5, 16)
    build.run_rolling_restatement(ledger, inputs, start, end)
    first = ledger.read().collect()
    per_date = {
        r.date: r.n
        for r in ledger.read().filter("rounded_hour IS NOT NULL").groupBy("date").agg(F.sum("event_count").alias("n")).collect()
    }
    events = {
        r.d: r.n
        for r in inputs.events.filter(X.in_timestamp_dates("timestamp", start, end))
        .groupBy(F.to_date("timestamp").alias("d")).agg(F.count("*").alias("n")).collect()
    }
    assert per_date == events
    loads_start = start - dt.timedelta(days=3)
    loads = build.ssp_rows(inputs, loads_start, end).unionByName(build.syndication_rows(inputs, loads_start, end))
    assert_same_rows(ledger.read().filter("rounded_hour IS NULL").collect(), loads.collect())
    build.run_rolling_restatement(ledger, inputs, start, end)
    assert_same_rows(ledger.read().collect(), first)
