"""Keeping stored revenue current: late events, corrected advertisers, new prices, sessions per span.

Each run finds what changed and rewrites only that.  New content is written in
full before any partition is switched to it, so a run that fails leaves the
previous rows readable, and a run that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import expressions as X
from adtally.operators import ledger as L
from adtally.operators import reconcile, rollup
from adtally.plans import build
from adtally.plans.build import LedgerInputs, Options
from adtally.session import removed_staging, stage_table
from adtally.sources import validate
from adtally.sources.schemas import GRAIN, LEDGER, LEDGER_COLUMNS
from adtally.sources.store import LedgerTable, PartitionedTable, hour_slot

Slots = list[tuple[dt.date, int]]


# --- late events ---------------------------------------------------------------------------


def rolled_up_in_time(inputs: LedgerInputs, start: dt.date, end: dt.date) -> DataFrame:
    """The hourly rows of ``[start, end]`` as hourly runs leave them: events that came within two hours of their hour's start."""
    closing = F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 2 HOURS")
    return rollup.range_rollup(inputs.events.filter(F.col("ingested_at") < closing), inputs.mapping, start, end)


def hours_that_gained(hourly: DataFrame, events: DataFrame, start: dt.date, end: dt.date) -> Slots:
    """The (date, hour) slots of ``[start, end]`` with more events than the ledger rows given account for.

    Only the time column of the events is read.  Hours whose raw events have expired do not count.
    """
    day, hour = X.event_date("timestamp").alias("date"), X.event_hour("timestamp").alias("rounded_hour")
    seen = events.filter(X.in_timestamp_dates("timestamp", start, end)).groupBy(day, hour).agg(F.count(F.lit(1)).alias("seen"))
    stored = hourly.groupBy("date", "rounded_hour").agg(F.sum("event_count").alias("stored"))
    gained = seen.join(stored, ["date", "rounded_hour"], "left").filter(F.col("seen") > F.coalesce("stored", F.lit(0)))
    return sorted((r["date"], r["rounded_hour"]) for r in gained.select("date", "rounded_hour").collect())


def slots_that_differ(before: DataFrame, after: DataFrame) -> Slots:
    """The (date, hour) slots whose rows are not the same, revenue compared to a billionth."""
    content = F.xxhash64(*[F.round(c, 9) if c == "revenue" else F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in LEDGER_COLUMNS])
    # Sums of hashes tell apart rows that come several times, too.
    tagged = [
        rows.select("date", "rounded_hour", F.lit(sign).alias("sign"), (sign * content.cast("decimal(20,0)")).alias("content"))
        for rows, sign in ((before, -1), (after, 1))
    ]
    sums = tagged[0].unionByName(tagged[1]).groupBy("date", "rounded_hour").agg(F.sum("sign").alias("n"), F.sum("content").alias("c"))
    return sorted((r["date"], r["rounded_hour"]) for r in sums.filter("n <> 0 OR c <> 0").collect())


@removed_staging()
def run_late_events(ledger: LedgerTable, inputs: LedgerInputs, run_date, opts: Options = build.DEFAULT) -> Slots:
    """Roll up again the hours of run_date's LOOKBACK that gained events, then reconcile; returns those hours.

    Daily rows are not touched, nor are hours whose rows come out as they were.
    """
    start, end = X.lookback(run_date)
    build.validate_inputs(inputs, start, end)
    stored = ledger.read_dates(start, end, hourly_only=True)
    gained = hours_that_gained(stored, inputs.events, start, end)
    hourly = stored
    if gained:
        ranges = [X.in_hours("timestamp", X.utc_instant(d, h), X.utc_instant(d, h + 1)) for d, h in gained]
        events = inputs.events.filter(reduce(lambda a, b: a | b, ranges))
        rows = rollup.estimated_revenue(rollup.with_grain(events, inputs.mapping, opts.strip_scheme))
        hourly = stage_table(L.replace_hour_window(stored, rows, gained), "hourly")
    after = stage_table(build.reconciled(inputs, hourly, start, end, opts, stage=build.stage_pairs), "restated")
    changed = slots_that_differ(stored, after)
    ledger.replace_hours(after.filter(L.in_hour_slots(changed)), changed)
    return gained


# --- corrected advertisers -----------------------------------------------------------------


@removed_staging()
def run_reattribution(ledger: LedgerTable, mapping: DataFrame) -> None:
    """Give stored rows the advertiser that ``mapping`` names for their line item; raw events are not needed.

    Rows without a mapped line item keep theirs.  Only partitions with a changed name are rewritten.
    """
    validate.require_unique_mapping(mapping)
    lookup = mapping.select(F.col("line_item_id").alias("_id"), F.col("advertiser").alias("_advertiser"))
    rows = ledger.table.read()
    named = rows.join(lookup, rows["line_item"] == F.col("_id"), "left")
    wrong = F.col("_id").isNotNull() & ~F.col("advertiser").eqNullSafe(F.col("_advertiser"))
    partitions = stage_table(named.filter(wrong).select("date", "slot").distinct(), "renamed-partitions")
    affected = named.join(partitions, ["date", "slot"], "left_semi")
    new = F.when(F.col("_id").isNotNull(), F.col("_advertiser")).otherwise(F.col("advertiser"))
    ledger.rewrite(affected.withColumn("advertiser", new))


# --- actual revenue, delivery by delivery --------------------------------------------------

DELIVERY = "delivery"
_DAY = T.StructField(DELIVERY, T.DateType(), False)
_GROUP = T.StructField("group_key", T.BinaryType())
_KEYS = [reconcile.SESSION_KEY, reconcile.LINE_ITEM_KEY]
_FIGURES = [T.StructField("revenue", T.DoubleType()), T.StructField("event_count", T.LongType()), T.StructField("priced_events", T.LongType())]
EVENT_KEYS = T.StructType(
    [_GROUP, *(LEDGER[c] for c in GRAIN), T.StructField(_KEYS[0], T.StringType()), T.StructField("n", T.LongType()), T.StructField("cpm_sum", T.DoubleType()), _DAY]
)
PRICE_KEYS = T.StructType(
    [*(T.StructField(k, T.StringType()) for k in _KEYS), T.StructField("price_sum", T.DoubleType()), _DAY]
)
ENTRIES = T.StructType([_GROUP, *_FIGURES, _DAY])


class ActualRevenue:
    """Ad-server revenue at actual prices, kept current as events and prices are delivered.

    Like a journal, the table holds each delivery's changes to revenue and
    counts; their sums are the current figures.  A delivery brings two: its own events at all
    prices so far, and the earlier events that its prices are for.  Every event and
    price thus meet once, in whatever order they come.  Earlier events are kept as
    counts per grain group and impression key, and of these only the keys with new prices are priced.

    Each delivery has to look for its prices among all earlier events.  So that this stays
    cheap as they add up, only impression keys and counts are read for it: changes name their grain group
    by a digest, and the group's columns are looked up when the table is read.

    A delivery counts as done once its changes are stored.  Until then no other
    delivery sees what it brought, so a stopped one can simply be repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events = PartitionedTable(spark, f"{path}/event_keys", EVENT_KEYS, [DELIVERY], "event_keys")
        self.prices = PartitionedTable(spark, f"{path}/price_keys", PRICE_KEYS, [DELIVERY], "price_keys")
        self.entries = PartitionedTable(spark, f"{path}/entries", ENTRIES, [DELIVERY], "entries")

    def read(self) -> DataFrame:
        """One row per grain group: revenue, event_count and priced_events."""
        sums = self.entries.read().groupBy("group_key").agg(*[F.sum(f.name).alias(f.name) for f in _FIGURES])
        # Dealt by the digest alone, the groups need not be dealt again to meet their sums.
        groups = self.events.read().select("group_key", *GRAIN).repartition("group_key").distinct()
        return groups.join(sums, "group_key").select(*GRAIN, *[f.name for f in _FIGURES])

    def deliver(self, day: dt.date, events: DataFrame, actuals: DataFrame, mapping: DataFrame) -> bool:
        """Take in one delivery; returns False if it had been taken in before."""
        done = [d for (d,) in self.entries.existing_partitions()]
        if day in done:
            return False
        graded = rollup.with_grain(events.filter(X.gam_events("network")), mapping)
        per_key = graded.groupBy(*GRAIN, X.case_fold("sessionid").alias(_KEYS[0])).agg(
            F.count(F.lit(1)).alias("n"), F.sum("cpm").alias("cpm_sum")
        )
        stored = per_key.withColumns({_GROUP.name: X.digest(GRAIN), DELIVERY: F.lit(day)})
        self.events.overwrite_partitions(stored, [(day,)])
        self.prices.overwrite_partitions(reconcile.actual_prices(actuals).select(*_KEYS, "price_sum").withColumn(DELIVERY, F.lit(day)), [(day,)])

        earlier, own = F.col(DELIVERY).isin(done), F.col(DELIVERY) == F.lit(day)
        before = F.sum(F.when(earlier, F.col("price_sum"))).alias("before")
        brought = F.sum(F.when(own, F.col("price_sum"))).alias("brought")
        prices = self.prices.read().filter(earlier | own).groupBy(*_KEYS).agg(before, brought)
        keys = self.events.read().select(_GROUP.name, _KEYS[0], "line_item", "n", "cpm_sum", DELIVERY)

        def paired(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
            same = (rows[_KEYS[0]] == found[_KEYS[0]]) & (rows["line_item"] == found[_KEYS[1]])
            return rows.join(found, same, how)

        priced = F.coalesce("before", "brought").isNotNull()
        at_prices = F.col("n") * (F.coalesce("before", F.lit(0.0)) + F.coalesce("brought", F.lit(0.0)))
        changes = paired(keys.filter(own), prices, "left").select(
            _GROUP.name, F.when(priced, at_prices).otherwise(F.col("cpm_sum")).alias("change"),
            F.col("n").alias("event_count"), F.when(priced, F.col("n")).otherwise(0).alias("priced_events"),
        )
        if (day,) in self.prices.existing_partitions(DELIVERY, [day]):
            # An earlier event gives up its estimate when its first price comes.
            first = F.col("before").isNull()
            # The new prices are few beside the earlier events, which thus need no sorting.
            repriced = paired(keys.filter(earlier), prices.filter("brought IS NOT NULL").hint("shuffle_hash"), "inner").select(
                _GROUP.name, (F.col("n") * F.col("brought") - F.when(first, F.col("cpm_sum")).otherwise(0.0)).alias("change"),
                F.lit(0).cast("long").alias("event_count"), F.when(first, F.col("n")).otherwise(0).alias("priced_events"),
            )
            changes = changes.unionByName(repriced)
        summed = changes.groupBy(_GROUP.name).agg(
            X.cpm_to_revenue(F.sum("change")).alias("revenue"), F.sum("event_count").alias("event_count"), F.sum("priced_events").alias("priced_events")
        )
        # A row without a group marks the delivery as done even if it changes nothing.
        mark = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in (_GROUP, *_FIGURES)])
        self.entries.overwrite_partitions(summed.unionByName(mark).withColumn(DELIVERY, F.lit(day)), [(day,)])
        return True


# --- sessions over any run of days ---------------------------------------------------------

REACH = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("organization_id", T.StringType()), T.StructField("sessions", T.BinaryType())]
)
# 2^14 registers keep the standard error below one percent.
REGISTERS_LOG2 = 14


class SessionReach:
    """A HyperLogLog sketch of the sessions per date and property, which answers for spans of days without raw events."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, REACH, ["date"], "session_reach")

    @removed_staging()
    def add(self, events: DataFrame) -> None:
        """Merge events into the sketches of their dates; events that are already in change nothing."""
        new = stage_table(
            events.groupBy(X.event_date("timestamp").alias("date"), "organization_id")
            .agg(F.hll_sketch_agg("sessionid", F.lit(REGISTERS_LOG2)).alias("sessions")),
            "session-sketches",
        )
        dates = [r["date"] for r in new.select("date").distinct().collect()]
        both = self.table.read().filter(F.col("date").isin(dates)).unionByName(new)
        self.table.overwrite_partitions(both.groupBy("date", "organization_id").agg(F.hll_union_agg("sessions").alias("sessions")))

    def over_days(self, start: dt.date, end: dt.date, days: int) -> DataFrame:
        """Per date of ``[start, end]`` and property: distinct sessions of the ``days`` up to that date."""
        stored = self.table.read().filter(X.in_dates("date", start - dt.timedelta(days=days - 1), end))
        reached = F.explode(F.sequence(F.greatest("date", F.lit(start)), F.least(F.date_add("date", days - 1), F.lit(end))))
        return (
            stored.select(reached.alias("date"), "organization_id", "sessions").groupBy("date", "organization_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions"))
        )
