"""Reconciliation: actual ad-server prices and demand-partner revenue.

Both produce *corrections* - grain rows with a new revenue - that
:func:`update_revenue` applies to ledger rows.  Neither inserts rows nor
changes ``event_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators.rollup import EVENTS
from adtally.sources.schemas import EXACT_GRAIN, FOLDED_GRAIN, GRAIN, LEDGER_COLUMNS, PAYER_GRAIN

SESSION_KEY = "_session_key"
LINE_ITEM_KEY = "_line_item_key"


# --- grain matching and the revenue update -------------------------------------------------


def match_key(columns: list[str] = GRAIN) -> list[Column]:
    """The match key, exact on the first four grain columns and with NULL as '' on the rest, led by its hash.

    Joins and groupings compare all of it, but sort by the first column.  A date or an event
    would be the same in nearly every row; the hash settles the order without reading the texts.
    """
    parts = [F.col(c) if c in EXACT_GRAIN else X.blank_if_null(c) for c in columns]
    return [F.xxhash64(*parts), *parts]


_CORRECTION_KEY = [f"_c_{c}" for c in ("hash", *GRAIN)]


def best_correction(corrections: DataFrame) -> DataFrame:
    """One correction per match key, the largest revenue where several fold together."""
    key = [part.alias(name) for part, name in zip(match_key(), _CORRECTION_KEY)]
    return corrections.groupBy(*key).agg(F.max("revenue").alias("_new_revenue"))


def _join_corrections(ledger: DataFrame, corrections: DataFrame, how: str) -> DataFrame:
    cond = [part == F.col(name) for part, name in zip(match_key(), _CORRECTION_KEY)]
    return ledger.join(best_correction(corrections), cond, how)


def match_corrections(ledger: DataFrame, corrections: DataFrame, how: str = "left") -> DataFrame:
    """Ledger rows joined with the correction their key matches (``_new_revenue``, NULL if none)."""
    return _join_corrections(ledger, corrections, how).drop(*_CORRECTION_KEY)


def update_revenue(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """The ledger with revenue replaced on rows a correction matches; all rows kept.

    Daily rows (NULL hour) never match, since the hour compares exactly.
    """
    joined = match_corrections(ledger, corrections, "left")
    return joined.withColumn("revenue", F.coalesce("_new_revenue", "revenue")).select(*LEDGER_COLUMNS)


def corrected_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Only the ledger rows a correction matches, with their new revenue."""
    joined = match_corrections(ledger, corrections, "inner")
    return joined.withColumn("revenue", F.col("_new_revenue")).select(*LEDGER_COLUMNS)


def unreconciled(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Ledger rows no correction matches: they keep their estimate."""
    return _join_corrections(ledger, corrections, "left_anti").select(*LEDGER_COLUMNS)


# --- ad-server actual prices ---------------------------------------------------------------


def actual_prices(actuals: DataFrame, start=None, end=None) -> DataFrame:
    """Actual prices per impression key (lower-cased session, line item).

    Rows with a NULL key part never pair and are dropped.  Per key:
    ``price_sum`` (sum of cpm_usd), ``price_rows`` (rows, repeated rows
    included) and ``price_mean``.  Reducing to one row per key before the
    join keeps the join many-to-one.
    """
    scoped = actuals
    if start is not None:
        scoped = scoped.filter(X.in_timestamp_dates("timestamp", start, end))
    keyed = scoped.filter(F.col("session_id").isNotNull() & F.col("line_item_id").isNotNull())
    return (
        keyed.groupBy(X.case_fold("session_id").alias(SESSION_KEY), F.col("line_item_id").alias(LINE_ITEM_KEY))
        .agg(
            F.sum("cpm_usd").alias("price_sum"),
            F.count(F.lit(1)).alias("price_rows"),
            F.countDistinct("cpm_usd").alias("price_values"),
        )
        .withColumn("price_mean", F.col("price_sum") / F.col("price_rows"))
    )


def pair_with_prices(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Events left-joined with the price of their key (``price_*`` NULL when unpaired)."""
    keyed = events.withColumn(SESSION_KEY, X.case_fold("sessionid"))
    cond = (keyed[SESSION_KEY] == prices[SESSION_KEY]) & (keyed["line_item"] == prices[LINE_ITEM_KEY])
    return keyed.join(prices, cond, "left").drop(prices[SESSION_KEY]).drop(LINE_ITEM_KEY).drop(SESSION_KEY)


def sums_at_mean_prices(events: DataFrame, prices: DataFrame, groups: list[Column], sums: list[Column]) -> DataFrame:
    """Events summed per group, with their ``price``; a group may come in several rows, which add up.

    Ad-server events count at the mean actual price of their impression key, all others at their own
    estimate.  Only events with a full key take part in the join: the others have nothing to be dealt by
    and would all go to one task.
    """
    keyed = X.gam_events("network") & F.col("sessionid").isNotNull() & F.col("line_item").isNotNull()
    own = events.filter(~F.coalesce(keyed, F.lit(False))).groupBy(*groups).agg(*sums, F.sum("cpm").alias("price"))
    per_key = events.filter(keyed).groupBy(*groups, X.case_fold("sessionid").alias("_session"), F.col("line_item").alias("_line_item")).agg(
        *sums, F.count(F.lit(1)).alias("_n"), F.sum("cpm").alias("_cpm")
    )
    same = (per_key["_session"] == prices[SESSION_KEY]) & (per_key["_line_item"] == prices[LINE_ITEM_KEY])
    paired = per_key.join(prices, same, "left").withColumn("price", F.coalesce(F.col("_n") * F.col("price_mean"), F.col("_cpm")))
    return own.unionByName(paired.select(*own.columns))


def gam_revenue_by_grain(graded_gam_events: DataFrame, prices: DataFrame, dedupe: bool = False) -> DataFrame:
    """Per grain group, revenue from actual prices, else the event's own estimate.

    Without ``dedupe`` an event whose key carries *m* price rows contributes
    all *m* prices (the ledger's historical behaviour); with ``dedupe`` it
    contributes the key's mean price once.  Events are first summed per
    (grain, key), which collapses a hot session such as the no-consent
    placeholder map-side before the join shuffles.  Also returns
    ``paired`` - whether any event of the group found a price.
    """
    session = X.case_fold("sessionid").alias(SESSION_KEY)
    if EVENTS in graded_gam_events.columns:  # condensed events are summed already
        per_key = graded_gam_events.select(*GRAIN, session, F.col("cpm").alias("_cpm_sum"), F.col(EVENTS).alias("_n"))
    else:
        per_key = graded_gam_events.groupBy(*GRAIN, session, "line_item").agg(F.sum("cpm").alias("_cpm_sum"), F.count(F.lit(1)).alias("_n"))
    cond = (per_key[SESSION_KEY] == prices[SESSION_KEY]) & (per_key["line_item"] == prices[LINE_ITEM_KEY])
    joined = per_key.join(prices, cond, "left")
    per_event = F.col("price_mean") if dedupe else F.col("price_sum")
    contribution = F.when(F.col("price_rows").isNotNull(), F.col("_n") * per_event).otherwise(F.col("_cpm_sum"))
    return joined.groupBy(*GRAIN).agg(
        X.cpm_to_revenue(F.sum(contribution)).alias("revenue"),
        F.max(F.col("price_rows").isNotNull()).alias("paired"),
    )


def gam_corrections(graded_events: DataFrame, actuals: DataFrame, start, end, dedupe: bool = False) -> DataFrame:
    """Corrections for ad-server ledger rows of ``[start, end]``.

    ``graded_events`` are events with grain columns (advertiser included);
    events and actuals are each restricted to the range on their own time.
    """
    gam = graded_events.filter(X.gam_events("network") & X.in_dates("date", start, end))
    return gam_revenue_by_grain(gam, actual_prices(actuals, start, end), dedupe)


# --- demand-partner allocation -------------------------------------------------------------


def payer_groups(graded_events: DataFrame, start=None, end=None) -> DataFrame:
    """Served partner-paid event groups at grain without advertiser, with their payer.

    The payer is the greatest non-NULL ``paying_entity`` in binary order;
    a group paid by several partners is credited wholly to that one.
    """
    served = graded_events.filter(X.partner_events("event", "network"))
    if start is not None:
        served = served.filter(X.in_dates("date", start, end))
    return greatest_payers(served, PAYER_GRAIN)


def greatest_payers(graded_events: DataFrame, columns: list[str] = GRAIN) -> DataFrame:
    """The greatest ``paying_entity`` per group of ``columns``, NULL if none is named.

    A greatest text needs sorted rows, so the events are first reduced to one row per group and payer by hashing,
    and these are sorted by the hash of their group.
    """
    named = graded_events.groupBy(F.xxhash64(*columns).alias("_group"), *columns, "paying_entity").agg(F.count(F.lit(1)).alias("_rows"))
    return named.groupBy("_group", *columns).agg(F.max("paying_entity").alias("payer")).drop("_group")


def summed_reports(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Partner reports summed per date, property, lower-cased geo and partner.

    Reports split by ad unit or repeated are added up, so each ledger row
    meets at most one report.
    """
    scoped = reports if start is None else reports.filter(X.in_dates("report_date", start, end))
    return scoped.groupBy(
        "report_date", "partner_name", "property_code", X.case_fold("geo").alias("geo")
    ).agg(F.sum("revenue_usd").alias("report_revenue"), F.count(F.lit(1)).alias("report_rows"))


def _pair_columns(conserve: bool) -> list[str]:
    folded = [c for c in FOLDED_GRAIN if c not in ("advertiser", "media_type")]
    return folded + ["media_type"] if conserve else folded


def partner_paid() -> Column:
    """Ledger rows that partner revenue can go to."""
    return (F.col("event") == "served") & ~X.blank_if_null("network").isin(list(X.PARTNER_EXCLUDED_NETWORKS))


def ledger_payer_pairs(ledger: DataFrame, payers: DataFrame, conserve: bool = False) -> DataFrame:
    """Ledger rows paired with the payer groups they match.

    The match is on grain without advertiser and media type (with media
    type when ``conserve``): the first four columns exactly, the rest with
    NULL read as ''.  A row may meet several payer groups; each pair counts.
    """
    folded = _pair_columns(conserve)
    candidates = ledger.filter(partner_paid())
    key = match_key(EXACT_GRAIN + folded)
    names = [f"_p_{c}" for c in ("hash", *EXACT_GRAIN, *folded)]
    groups = payers.select(*[part.alias(name) for part, name in zip(key, names)], "payer")
    return candidates.join(groups, [part == F.col(name) for part, name in zip(key, names)]).select(*GRAIN, "event_count", "payer")


def pairs_with_reports(pairs: DataFrame, reports_summed: DataFrame) -> DataFrame:
    """Pairs that meet a summed report on date, property, lower-cased country and payer.

    The summed reports are one row per key and small (partners x owned
    properties x geos x days); Spark broadcasts them by their size.
    """
    reports = reports_summed
    return pairs.join(
        reports,
        (pairs["date"] == reports["report_date"])
        & (pairs["organization_id"] == reports["property_code"])
        & (X.case_fold(pairs["country"]) == reports["geo"])
        & (pairs["payer"] == reports["partner_name"]),
        "inner",
    )


TOTAL_KEYS = ["date", "organization_id", "_country_key", "payer"]


def allocation_totals(matched: DataFrame, conserve: bool = False) -> DataFrame:
    """The allocation denominator: ``event_count`` summed per date, property, country and payer.

    Country compares exactly (lower-cased when ``conserve``).  Every pair of
    one denominator group meets the same report, so summing over the
    report-matched pairs gives the same totals as summing over all pairs.
    """
    country_key = X.case_fold("country") if conserve else F.col("country")
    return matched.withColumn("_country_key", country_key).groupBy(*TOTAL_KEYS).agg(
        F.sum("event_count").alias("total")
    )


def partner_allocations(
    ledger: DataFrame, payers: DataFrame, reports_summed: DataFrame, conserve: bool = False, stage=None
) -> DataFrame:
    """Each (ledger row, payer group) pair that meets a report, with its allocated revenue.

    A pair's revenue is ``report x event_count / total``.  Columns: the 13
    grain columns, event_count, payer, the report key, ``total`` and
    ``revenue``.  The denominators are an aggregate joined back (not a
    window), so a dominant property and partner never lands in one task;
    under adaptive execution the small totals side is broadcast.
    """
    matched = pairs_with_reports(ledger_payer_pairs(ledger, payers, conserve), reports_summed)
    if stage is not None:
        # The matched pairs feed both the totals and the join back; materialise them once.
        matched = stage(matched)
    country_key = X.case_fold("country") if conserve else F.col("country")
    keyed = matched.withColumn("_country_key", country_key)
    allocated = keyed.join(allocation_totals(matched, conserve), TOTAL_KEYS, "inner")
    return allocated.withColumn(
        "revenue", X.pro_rata_share(F.col("report_revenue"), F.col("event_count"), F.col("total"))
    ).drop("_country_key")


def partner_corrections(
    ledger: DataFrame, payers: DataFrame, reports_summed: DataFrame, conserve: bool = False, stage=None
) -> DataFrame:
    """Grain rows with partner-allocated revenue (one per allocated pair)."""
    return partner_allocations(ledger, payers, reports_summed, conserve, stage).select(*GRAIN, "revenue")
