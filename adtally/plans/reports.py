"""Reports over the ledger and its sources.

Every function is a pure DataFrame transform.  Aggregates run partial-then-
final, so hot keys (the no-consent session, a dominant publisher) are
combined map-side before any shuffle; per-group lists are built only over
values that are few by nature (countries, payers, spellings).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import reconcile
from adtally.sources.schemas import DAILY_EVENTS, FOLDED_GRAIN, GRAIN, LEDGER_COLUMNS, PAYER_GRAIN, SSP_EXTERNAL, SYNDICATION



def _hourly():
    """Hourly ledger rows (daily rows carry a NULL hour)."""
    return F.col("rounded_hour").isNotNull()


def sorted_set(c: str):
    """Distinct non-NULL values as a list in binary order."""
    return F.array_sort(F.collect_set(c))


# --- ledger reports ------------------------------------------------------------------------


def daily_revenue_by_property(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("date", "organization_id", "event").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("ledger_rows"),
    )


def network_revenue_share(ledger: DataFrame) -> DataFrame:
    """Revenue per date and network with its share of the date's total (NULL when that is 0)."""
    per = ledger.groupBy("date", "network").agg(
        F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count")
    )
    # One window partition per date holds only that date's networks.
    day_total = F.sum("revenue").over(Window.partitionBy("date"))
    return per.withColumn("share", F.try_divide(F.col("revenue"), day_total))


def advertiser_daily_revenue(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("date", "advertiser").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("event_count").alias("event_count"),
        F.countDistinct("line_item").alias("line_items"),
    )


def top_line_items_daily(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning line items per date (ties by line item, binary order)."""
    per = (
        ledger.filter(F.col("line_item").isNotNull())
        .groupBy("date", "line_item")
        .agg(
            F.max("advertiser").alias("advertiser"),
            F.sum("revenue").alias("revenue"),
            F.sum("event_count").alias("event_count"),
        )
    )
    w = Window.partitionBy("date").orderBy(F.col("revenue").desc(), F.col("line_item").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("date", "rank", "line_item", "advertiser", "revenue", "event_count")
    )


def domain_daily_revenue(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(_hourly())
        .groupBy("date", "domain")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("event_count").alias("event_count"),
            F.countDistinct("organization_id").alias("organizations"),
        )
    )


def country_revenue_daily(ledger: DataFrame) -> DataFrame:
    from_events = ~F.col("event").isin(list(DAILY_EVENTS))
    return (
        ledger.groupBy("date", "country")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("event_count").alias("event_count"),
            F.coalesce(F.sum(F.when(from_events, F.col("revenue"))), F.lit(0.0)).alias("event_revenue"),
        )
        .withColumn("report_revenue", F.col("revenue") - F.col("event_revenue"))
    )


def revenue_rollup_grouping_sets(ledger: DataFrame) -> DataFrame:
    """Totals by (date, property, network), (date, property), (date) and overall, in one aggregate."""
    return (
        ledger.rollup("date", "organization_id", "network")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("revenue").alias("revenue"),
            F.sum("event_count").alias("event_count"),
        )
        .select(
            (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
            "date",
            "organization_id",
            "network",
            "revenue",
            "event_count",
        )
    )


def hourly_revenue_series(ledger: DataFrame, properties: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A gap-free hourly series per property over ``[start, end]`` with a running total.

    The hour grid is generated per property (``sequence`` + ``explode``), so
    its size is properties x hours by definition; the running total is a
    window per property over its own hours.
    """
    first = X.utc_instant(start)
    last = X.utc_instant(end, 23)
    grid = properties.select("organization_id").distinct().select(
        "organization_id",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    hour_start = F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + F.col("rounded_hour") * 3600)
    per = (
        ledger.filter(_hourly())
        .withColumn("hour_start", hour_start)
        .groupBy("organization_id", "hour_start")
        .agg(F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count"))
    )
    series = grid.join(per, ["organization_id", "hour_start"], "left").select(
        "organization_id",
        "hour_start",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
    )
    running = Window.partitionBy("organization_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("cumulative_revenue", F.sum("revenue").over(running))


def ledger_daily_rollup(ledger: DataFrame) -> DataFrame:
    """The ledger compacted to daily grain (hour dropped, NULL a group value)."""
    keys = [c for c in GRAIN if c != "rounded_hour"]
    return ledger.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count")
    )


def ledger_quality_checks(ledger: DataFrame) -> DataFrame:
    """Failing row counts per data-quality check; every check is listed, 0 when clean."""
    daily = F.col("event").isin(list(DAILY_EVENTS))
    checks = {
        "null_required": F.col("date").isNull()
        | F.col("event").isNull()
        | F.col("organization_id").isNull()
        | F.col("revenue").isNull()
        | F.col("event_count").isNull(),
        "negative_revenue": F.col("revenue") < 0,
        "nonpositive_count": F.col("event_count") <= 0,
        "hour_out_of_range": _hourly() & ~F.col("rounded_hour").between(0, 23),
        "daily_with_hour": daily & _hourly(),
        "hourly_without_hour": ~F.coalesce(daily, F.lit(False)) & ~_hourly(),
    }
    counted = ledger.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    simple = counted.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, failed_rows)"))
    repeated = (
        ledger.groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed_rows"))
        .select(F.lit("repeated_grain").alias("check"), "failed_rows")
    )
    return simple.unionByName(repeated).select("check", F.col("failed_rows").cast("bigint"))


def grain_merge_conflicts(ledger: DataFrame) -> DataFrame:
    """Hourly rows that differ only by NULL versus '' and therefore merge in the revenue update."""
    exact = ledger.filter(_hourly()).groupBy(*GRAIN).agg(
        F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count")
    )
    folded = exact.select(
        *[F.col(c) for c in GRAIN[:4]],
        *[X.blank_if_null(c).alias(c) for c in FOLDED_GRAIN],
        "revenue",
        "event_count",
    )
    return (
        folded.groupBy(*GRAIN)
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("revenue").alias("revenue"),
            F.sum("event_count").alias("event_count"),
        )
        .filter(F.col("variants") > 1)
    )


def restatement_diff(before: DataFrame, after: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Grain values whose revenue or count a restatement changed, added or removed."""

    def summed(df, tag):
        return df.groupBy(*GRAIN).agg(
            F.sum("revenue").alias(f"revenue_{tag}"),
            F.sum("event_count").alias(f"event_count_{tag}"),
            F.lit(True).alias(f"_in_{tag}"),
        )

    b, a = summed(before, "before").alias("b"), summed(after, "after").alias("a")
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in GRAIN]
    joined = b.join(a, cond, "full_outer").select(
        *[F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")).alias(c) for c in GRAIN],
        "revenue_before",
        "revenue_after",
        "event_count_before",
        "event_count_after",
        "_in_before",
        "_in_after",
    )
    rb, ra = F.col("revenue_before"), F.col("revenue_after")
    revenue_differs = F.abs(rb - ra) > F.lit(rel_tol) * F.greatest(F.abs(rb), F.abs(ra))
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_after").isNull(), F.lit("removed"))
        .when(revenue_differs | (F.col("event_count_before") != F.col("event_count_after")), F.lit("revised"))
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(*GRAIN, "change", "revenue_before", "revenue_after", "event_count_before", "event_count_after")
    )


def ledger_control_totals(
    ledger: DataFrame, events: DataFrame, ssp: DataFrame, syndication: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Ledger counts and revenue per date and stream against the totals of their sources."""
    stream = F.when(_hourly(), F.lit("events")).otherwise(F.col("event"))
    led = (
        ledger.filter(X.in_dates("date", start, end))
        .withColumn("stream", stream)
        .filter(F.col("stream").isin("events", SSP_EXTERNAL, SYNDICATION))
        .groupBy("date", "stream")
        .agg(F.sum("event_count").alias("ledger_count"), F.sum("revenue").alias("ledger_revenue"))
    )
    src_events = (
        events.filter(X.in_timestamp_dates("timestamp", start, end))
        .groupBy(X.event_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("source_count"), F.lit(None).cast("double").alias("source_revenue"))
        .withColumn("stream", F.lit("events"))
    )
    src_ssp = (
        ssp.filter(X.in_dates("report_date", start, end) & X.external_inventory("site_type") & F.col("publisher_id").isNotNull())
        .groupBy(F.col("report_date").alias("date"))
        .agg(F.sum("impressions").alias("source_count"), F.sum("revenue_usd").alias("source_revenue"))
        .withColumn("stream", F.lit(SSP_EXTERNAL))
    )
    src_synd = (
        syndication.filter(X.in_dates("transaction_date", start, end))
        .groupBy(F.col("transaction_date").alias("date"))
        .agg(F.sum("article_count").alias("source_count"), F.sum("total_revenue").alias("source_revenue"))
        .withColumn("stream", F.lit(SYNDICATION))
    )
    src = src_events.unionByName(src_ssp).unionByName(src_synd)
    joined = led.join(src, ["date", "stream"], "full_outer")
    return joined.select(
        "date",
        "stream",
        F.coalesce("ledger_count", F.lit(0)).cast("bigint").alias("ledger_count"),
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("ledger_revenue", F.lit(0.0)).alias("ledger_revenue"),
        F.when(F.col("stream") == "events", F.lit(None).cast("double"))
        .otherwise(F.coalesce("source_revenue", F.lit(0.0)))
        .alias("source_revenue"),
        (F.coalesce("ledger_count", F.lit(0)) - F.coalesce("source_count", F.lit(0))).cast("bigint").alias("count_gap"),
    )


def row_counts(ledger: DataFrame) -> DataFrame:
    from adtally.operators.ledger import row_counts as counts

    return counts(ledger)


# --- reconciliation diagnostics ------------------------------------------------------------


def unreconciled_rows(hourly: DataFrame, gam_by_grain: DataFrame, partner_corrections: DataFrame) -> DataFrame:
    """Hourly rows left at their estimate, with the reason.

    ``hourly`` are the estimated rows; ``gam_by_grain`` carries ``paired``
    per grain group (see :func:`adtally.operators.reconcile.gam_revenue_by_grain`).
    """
    gam_rows = hourly.filter(X.gam_events("network"))
    paired = gam_by_grain.select(*[F.col(c).alias(f"_g_{c}") for c in GRAIN], "paired")
    cond = [gam_rows[c].eqNullSafe(paired[f"_g_{c}"]) for c in GRAIN]
    gam_left = (
        gam_rows.join(paired, cond, "left")
        .filter(~F.coalesce(F.col("paired"), F.lit(False)))
        .select(*LEDGER_COLUMNS)
        .withColumn("reason", F.lit("gam_no_actual"))
    )
    candidates = hourly.filter(X.partner_events("event", "network"))
    partner_left = reconcile.unreconciled(candidates, partner_corrections).withColumn(
        "reason", F.lit("partner_no_report")
    )
    return gam_left.unionByName(partner_left)


def partner_allocation_conservation(hourly: DataFrame, allocations: DataFrame, reports_summed: DataFrame) -> DataFrame:
    """Per summed report key: revenue reported, revenue allocated, rows updated and their ratio."""
    key_cols = ["report_date", "partner_name", "property_code", "geo"]
    names = [f"_c_{c}" for c in ("hash", *GRAIN)]
    best = allocations.groupBy(*[part.alias(name) for part, name in zip(reconcile.match_key(), names)]).agg(
        F.max_by(F.struct(*key_cols), F.col("revenue")).alias("_key"), F.max("revenue").alias("_revenue")
    )
    cond = [part == F.col(name) for part, name in zip(reconcile.match_key(), names)]
    assigned = hourly.filter(reconcile.partner_paid()).join(best, cond).select(
        *[F.col(f"_key.{c}").alias(c) for c in key_cols], F.col("_revenue").alias("revenue")
    )
    per_key = assigned.groupBy(*key_cols).agg(
        F.sum("revenue").alias("allocated_revenue"), F.count(F.lit(1)).alias("rows_updated")
    )
    return per_key.join(reports_summed.select(*key_cols, "report_revenue"), key_cols, "inner").select(
        *key_cols,
        "report_revenue",
        "allocated_revenue",
        "rows_updated",
        F.try_divide(F.col("allocated_revenue"), F.col("report_revenue")).alias("ratio"),
    )


def partner_report_unmatched(reports_summed: DataFrame, payers: DataFrame) -> DataFrame:
    """Summed report keys that no payer group can receive."""
    targets = payers.select(
        F.col("date").alias("report_date"),
        F.col("organization_id").alias("property_code"),
        X.case_fold("country").alias("geo"),
        F.col("payer").alias("partner_name"),
    ).distinct()
    keys = ["report_date", "partner_name", "property_code", "geo"]
    return reports_summed.join(targets, keys, "left_anti").select(*keys, "report_revenue", "report_rows")


def payer_conflicts(graded_events: DataFrame) -> DataFrame:
    """Partner-paid event groups with more than one payer, and the one credited."""
    served = graded_events.filter(X.partner_events("event", "network"))
    return (
        served.groupBy(*PAYER_GRAIN)
        .agg(
            sorted_set("paying_entity").alias("payers"),
            F.max("paying_entity").alias("chosen"),
            F.count(F.lit(1)).alias("events"),
        )
        .filter(F.size("payers") > 1)
    )


def transfer_duplicate_keys(actuals: DataFrame, events: DataFrame) -> DataFrame:
    """Impression keys carrying more than one actual-price row, with the events they would charge."""
    keyed = actuals.filter(F.col("session_id").isNotNull() & F.col("line_item_id").isNotNull())
    dupes = (
        keyed.groupBy(X.case_fold("session_id").alias("session_id"), "line_item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("cpm_usd").alias("n_prices"),
            F.min("cpm_usd").alias("min_cpm"),
            F.max("cpm_usd").alias("max_cpm"),
        )
        .filter(F.col("n_rows") > 1)
    )
    gam_keys = (
        events.filter(X.gam_events("network"))
        .groupBy(X.case_fold("sessionid").alias("session_id"), F.col("line_item").alias("line_item_id"))
        .agg(F.count(F.lit(1)).alias("matched_events"))
    )
    return dupes.join(gam_keys, ["session_id", "line_item_id"], "left").select(
        "session_id",
        "line_item_id",
        "n_rows",
        "n_prices",
        "min_cpm",
        "max_cpm",
        F.coalesce("matched_events", F.lit(0)).cast("bigint").alias("matched_events"),
    )


def _gam_per_key(events: DataFrame, keys: list) -> DataFrame:
    """GAM events summed per (keys, impression key): count and CPM sum."""
    return (
        events.filter(X.gam_events("network"))
        .groupBy(*keys, X.case_fold("sessionid").alias(reconcile.SESSION_KEY), "line_item")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("cpm").alias("_cpm_sum"))
    )


def _join_prices(per_key: DataFrame, prices: DataFrame) -> DataFrame:
    cond = (per_key[reconcile.SESSION_KEY] == prices[reconcile.SESSION_KEY]) & (
        per_key["line_item"] == prices[reconcile.LINE_ITEM_KEY]
    )
    return per_key.join(prices, cond, "left").drop(prices[reconcile.SESSION_KEY])


def estimate_vs_actual_by_line_item(events: DataFrame, actuals: DataFrame) -> DataFrame:
    per_key = _gam_per_key(events, [X.event_date("timestamp").alias("date")])
    joined = _join_prices(per_key, reconcile.actual_prices(actuals))
    paired = F.col("price_rows").isNotNull()
    contribution = F.when(paired, F.col("_n") * F.col("price_sum")).otherwise(F.col("_cpm_sum"))
    return (
        joined.groupBy("date", "line_item")
        .agg(
            F.sum("_n").alias("events"),
            F.coalesce(F.sum(F.when(paired, F.col("_n"))), F.lit(0)).alias("matched_events"),
            X.cpm_to_revenue(F.sum("_cpm_sum")).alias("estimated_revenue"),
            X.cpm_to_revenue(F.sum(contribution)).alias("actual_revenue"),
        )
        .withColumn("uplift", F.try_divide(F.col("actual_revenue"), F.col("estimated_revenue")))
        .select("date", "line_item", F.col("events").cast("bigint"), F.col("matched_events").cast("bigint"),
                "estimated_revenue", "actual_revenue", "uplift")
    )


def gam_match_coverage(events: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per date: ad-server events, how many found actual prices, and transfer rows that pair with nothing."""
    per_key = _gam_per_key(events, [X.event_date("timestamp").alias("date")])
    joined = _join_prices(per_key, reconcile.actual_prices(actuals))
    keyed = F.col(reconcile.SESSION_KEY).isNotNull() & F.col("line_item").isNotNull()
    ev = joined.groupBy("date").agg(
        F.sum("_n").alias("gam_events"),
        F.coalesce(F.sum(F.when(keyed, F.col("_n"))), F.lit(0)).alias("keyed_events"),
        F.coalesce(F.sum(F.when(F.col("price_rows") >= 1, F.col("_n"))), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(F.col("price_rows") >= 2, F.col("_n"))), F.lit(0)).alias("multi_matched"),
    )
    event_keys = per_key.filter(keyed).select(
        F.col(reconcile.SESSION_KEY).alias("_sk"), F.col("line_item").alias("_lk")
    ).distinct()
    tr = actuals.withColumns({"_sk": X.case_fold("session_id"), "_lk": F.col("line_item_id")})
    hits = event_keys.withColumn("_hit", F.lit(True))
    tr_per_date = (
        tr.join(hits, ["_sk", "_lk"], "left")
        .groupBy(X.event_date("timestamp").alias("date"))
        .agg(F.count_if(F.col("_hit").isNull()).alias("orphan_transfers"))
    )
    out = ev.join(tr_per_date, "date", "full_outer")
    zero = F.lit(0)
    return out.select(
        "date",
        F.coalesce("gam_events", zero).cast("bigint").alias("gam_events"),
        F.coalesce("keyed_events", zero).cast("bigint").alias("keyed_events"),
        F.coalesce("matched", zero).cast("bigint").alias("matched"),
        F.coalesce("multi_matched", zero).cast("bigint").alias("multi_matched"),
        F.coalesce("orphan_transfers", zero).cast("bigint").alias("orphan_transfers"),
        F.try_divide(F.coalesce("matched", zero).cast("double"), F.col("gam_events").cast("double")).alias("match_rate"),
    )


# --- source checks -------------------------------------------------------------------------


def mapping_key_check(mapping: DataFrame) -> DataFrame:
    """Line item ids occurring in more than one mapping row, with their advertisers."""
    return (
        mapping.groupBy("line_item_id")
        .agg(F.count(F.lit(1)).alias("n"), sorted_set("advertiser").alias("advertisers"))
        .filter(F.col("n") > 1)
    )


def advertiser_name_variants(mapping: DataFrame) -> DataFrame:
    """Advertiser names equal after trimming white space and lower-casing, stored differently."""
    folded = F.lower(F.regexp_replace(F.col("advertiser"), r"(?U)^\s+|\s+$", ""))
    return (
        mapping.withColumn("folded_name", folded)
        .filter(F.col("folded_name") != "")
        .groupBy("folded_name")
        .agg(sorted_set("advertiser").alias("spellings"), F.count(F.lit(1)).alias("line_items"))
        .filter(F.size("spellings") >= 2)
    )


def syndication_total_mismatch(syndication: DataFrame, tolerance: float = 0.005) -> DataFrame:
    diff = F.col("total_revenue") - (F.col("flat_fee") + F.col("revenue_share"))
    return syndication.withColumn("difference", diff).filter(F.abs(F.col("difference")) > tolerance)


def ssp_own_inventory_check(ssp: DataFrame, events: DataFrame) -> DataFrame:
    """The SSP's own-inventory report against in-house SSP events, per date, publisher and placement."""
    report = (
        ssp.filter(F.col("site_type").isin("own_site", "own_player") & F.col("publisher_id").isNotNull())
        .groupBy(
            F.col("report_date").alias("date"),
            F.col("publisher_id").alias("organization_id"),
            F.col("placement_type").alias("placement"),
        )
        .agg(F.sum("impressions").alias("report_impressions"), F.sum("revenue_usd").alias("report_revenue"))
    )
    placement = F.when(F.col("media_type") == "banner", F.lit("display")).otherwise(F.col("media_type"))
    ev = (
        events.filter((F.col("event") == "served") & (F.col("network") == X.HOUSE_SSP_NETWORK))
        .groupBy(X.event_date("timestamp").alias("date"), "organization_id", placement.alias("placement"))
        .agg(F.count(F.lit(1)).alias("event_impressions"), X.cpm_to_revenue(F.sum("cpm")).alias("event_revenue"))
    )
    joined = report.join(ev, ["date", "organization_id", "placement"], "full_outer")
    return joined.select(
        "date",
        "organization_id",
        "placement",
        F.coalesce("report_impressions", F.lit(0)).cast("bigint").alias("report_impressions"),
        F.coalesce("report_revenue", F.lit(0.0)).alias("report_revenue"),
        F.coalesce("event_impressions", F.lit(0)).cast("bigint").alias("event_impressions"),
        F.coalesce("event_revenue", F.lit(0.0)).alias("event_revenue"),
        (F.coalesce("report_revenue", F.lit(0.0)) - F.coalesce("event_revenue", F.lit(0.0))).alias("revenue_gap"),
    )


def source_arrival_status(sources: dict[str, tuple[DataFrame, object]], run_date) -> DataFrame:
    """Per source: latest date, rows on run_date, LOOKBACK dates still missing, readiness.

    ``sources`` maps a source name to (frame, date column expression).
    """
    start, end = X.lookback(run_date)
    lookback_dates = F.array(*[F.lit(d) for d in X.date_span(start, end)])
    out = None
    for name, (df, date_expr) in sources.items():
        dated = df.select(date_expr.alias("d"))
        status = dated.agg(
            F.max("d").alias("latest_date"),
            F.count_if(F.col("d") == F.lit(end)).alias("rows_on_run_date"),
            F.collect_set(F.when(F.col("d").between(F.lit(start), F.lit(end)), F.col("d"))).alias("_present"),
        ).select(
            F.lit(name).alias("source"),
            "latest_date",
            F.col("rows_on_run_date").cast("bigint"),
            F.array_sort(F.array_except(lookback_dates, F.col("_present"))).alias("missing_dates"),
            (F.col("rows_on_run_date") > 0).alias("ready"),
        )
        out = status if out is None else out.unionByName(status)
    return out


def event_duplicates(events: DataFrame) -> DataFrame:
    """Ad events delivered more than once (all columns equal except ingested_at)."""
    cols = [c for c in events.columns if c != "ingested_at"]
    return (
        events.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def _delay_seconds() -> F.Column:
    micros = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    return micros


def _floor_seconds(micros: F.Column) -> F.Column:
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_event_profile(events: DataFrame, on_time_hours: int = 2, lookback_days: int = 4) -> DataFrame:
    """Per event hour: events arriving on time, within the restatement window, or later."""
    hour_start = F.date_trunc("hour", "timestamp")
    on_time = F.col("ingested_at") < hour_start + F.expr(f"INTERVAL {on_time_hours} HOURS")
    window_end = F.timestamp_seconds((F.unix_date(X.event_date("timestamp")).cast("bigint") + lookback_days) * 86400)
    within = ~on_time & (F.col("ingested_at") < window_end)
    return (
        events.groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(on_time).alias("on_time"),
            F.count_if(within).alias("within_lookback"),
            F.count_if(~on_time & ~within).alias("very_late"),
            F.max(_delay_seconds()).alias("_max_delay"),
        )
        .withColumn("max_delay_seconds", _floor_seconds(F.col("_max_delay")))
        .drop("_max_delay")
        .select("hour_start", F.col("events").cast("bigint"), F.col("on_time").cast("bigint"),
                F.col("within_lookback").cast("bigint"), F.col("very_late").cast("bigint"), "max_delay_seconds")
    )


# --- event reports -------------------------------------------------------------------------


def ads_per_pageview(events: DataFrame) -> DataFrame:
    page = F.col("event") == "pageView"
    served = F.col("event") == "served"
    per = events.groupBy(X.event_date("timestamp").alias("date"), "organization_id").agg(
        F.count_if(page).alias("page_views"),
        F.count_if(served).alias("served"),
        F.coalesce(F.sum(F.when(served, F.col("cpm"))), F.lit(0.0)).alias("_served_cpm"),
    )
    pv = F.col("page_views").cast("double")
    return per.select(
        "date",
        "organization_id",
        F.col("page_views").cast("bigint"),
        F.col("served").cast("bigint"),
        F.try_divide(F.col("served").cast("double"), pv).alias("ads_per_pageview"),
        F.try_divide(F.lit(1000.0) * X.cpm_to_revenue(F.col("_served_cpm")), pv).alias("rpm"),
    )


def unmapped_line_items(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Line items in events with no advertiser mapping, with their volume and revenue."""
    per = (
        events.filter(F.col("line_item").isNotNull())
        .groupBy("line_item")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event") == "served").alias("served"),
            X.cpm_to_revenue(F.sum("cpm")).alias("estimated_revenue"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.countDistinct("organization_id").alias("organizations"),
        )
    )
    ids = mapping.select(F.col("line_item_id").alias("line_item"))
    return per.join(ids, "line_item", "left_anti").select(
        "line_item", F.col("events").cast("bigint"), F.col("served").cast("bigint"), "estimated_revenue",
        "first_seen", "last_seen", F.col("organizations").cast("bigint")
    )


def session_summary(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("sessionid").isNotNull())
        .groupBy("sessionid")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event") == "pageView").alias("page_views"),
            F.count_if(F.col("event") == "served").alias("served"),
            X.cpm_to_revenue(F.sum("cpm")).alias("estimated_revenue"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
            F.countDistinct("organization_id").alias("organizations"),
            sorted_set("country").alias("countries"),
        )
        .select("sessionid", F.col("events").cast("bigint"), F.col("page_views").cast("bigint"),
                F.col("served").cast("bigint"), "estimated_revenue", "first_event", "last_event",
                F.col("organizations").cast("bigint"), "countries")
    )


def approx_distinct_sessions(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct sessions per property and day (relative error about ``rsd``)."""
    return events.groupBy(X.event_date("timestamp").alias("date"), "organization_id").agg(
        F.approx_count_distinct("sessionid", rsd).alias("sessions")
    )


def approx_cpm_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of served CPM per network and day (rank error about 1/accuracy)."""
    q = F.percentile_approx("cpm", [0.5, 0.9, 0.99], accuracy)
    return (
        events.filter(F.col("event") == "served")
        .groupBy(X.event_date("timestamp").alias("date"), "network")
        .agg(F.count(F.lit(1)).alias("served"), q.alias("_q"))
        .select("date", "network", F.col("served").cast("bigint"),
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def sampled_revenue_estimate(events: DataFrame, fraction: float = 0.01, seed: int | None = 7) -> DataFrame:
    """Daily estimated revenue per property from a Bernoulli sample of events, scaled by 1/fraction.

    Each row is kept independently with probability ``fraction``; the
    sample flag and the exact group size come from one pass, so groups
    whose sample is empty still appear (with estimate 0).
    """
    keep = F.rand(seed) < F.lit(fraction)
    flagged = events.select(X.event_date("timestamp").alias("date"), "organization_id", "cpm", keep.alias("_keep"))
    return flagged.groupBy("date", "organization_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_keep").alias("sampled_rows"),
        (F.coalesce(F.sum(F.when(F.col("_keep"), F.col("cpm") / 1000.0)), F.lit(0.0)) / F.lit(fraction)).alias("estimate"),
    ).select("date", "organization_id", F.col("rows").cast("bigint"), F.col("sampled_rows").cast("bigint"), "estimate")


def heavy_hitter_line_items(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Line items holding at least ``share`` of all ad events with a line item (exact counts)."""
    counts = events.filter(F.col("line_item").isNotNull()).groupBy("line_item").agg(
        F.count(F.lit(1)).alias("approx_events")
    )
    total = counts.agg(F.sum("approx_events").alias("n")).first()["n"] or 0
    return counts.filter(F.col("approx_events") >= F.lit(share * total)).select(
        "line_item", F.col("approx_events").cast("bigint")
    )


def ledger_freshness(
    reconciled_hourly: DataFrame, daily: DataFrame, gam_by_grain: DataFrame, partner_corrections: DataFrame
) -> DataFrame:
    """How much of each date's ledger revenue rests on what kind of figure.

    Status per row: ``daily_report`` (SSP and syndication rows),
    ``actual_price`` (ad-server rows whose events found actual prices),
    ``partner_reported`` (rows that received partner revenue),
    ``house_price`` (in-house SSP rows, priced exactly at event time) and
    ``estimate`` (everything else, still at real-time CPM).  Per date and
    status: rows, revenue (as the ledger holds it) and the status's share of
    the date's revenue.
    """
    paired = gam_by_grain.filter(F.col("paired")).select(*[F.col(c).alias(f"_g_{c}") for c in GRAIN], F.lit(True).alias("_paired"))
    gam_cond = [reconciled_hourly[c].eqNullSafe(paired[f"_g_{c}"]) for c in GRAIN]
    flagged = reconciled_hourly.join(paired, gam_cond, "left").drop(*[f"_g_{c}" for c in GRAIN])
    with_partner = reconcile.match_corrections(flagged, partner_corrections, "left")
    status = (
        F.when(F.coalesce(F.col("_paired"), F.lit(False)), F.lit("actual_price"))
        .when(F.col("_new_revenue").isNotNull(), F.lit("partner_reported"))
        .when(F.col("network") == X.HOUSE_SSP_NETWORK, F.lit("house_price"))
        .otherwise(F.lit("estimate"))
    )
    rows = with_partner.select("date", status.alias("status"), "revenue").unionByName(
        daily.select("date", F.lit("daily_report").alias("status"), "revenue")
    )
    per = rows.groupBy("date", "status").agg(F.count(F.lit(1)).alias("ledger_rows"), F.sum("revenue").alias("revenue"))
    return per.withColumn("revenue_share", F.try_divide(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("date"))))
