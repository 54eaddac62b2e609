"""Reports that compare states of revenue, or split it by what the ledger does not record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import reconcile
from adtally.sources.schemas import GRAIN, SSP_EXTERNAL, SYNDICATION


def revenue_revision(at_deadline: DataFrame, final: DataFrame) -> DataFrame:
    """Per date and property: revenue in two states of the ledger, their ratio, and the events that came between."""
    hourly = F.when(F.col("rounded_hour").isNotNull(), F.col("event_count")).otherwise(0)
    sides = [
        ledger.select("date", "organization_id", F.lit(early).alias("early"), "revenue", hourly.alias("events"))
        for ledger, early in ((at_deadline, True), (final, False))
    ]

    def total(column: str, early: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("early") == early, F.col(column))), F.lit(0))

    sums = sides[0].unionByName(sides[1]).groupBy("date", "organization_id").agg(
        total("revenue", True).alias("deadline_revenue"),
        total("revenue", False).alias("final_revenue"),
        (total("events", False) - total("events", True)).alias("late_events"),
    )
    return sums.select(
        "date", "organization_id", "deadline_revenue", "final_revenue",
        F.try_divide("final_revenue", "deadline_revenue").alias("revision"), "late_events",
    )


def partner_rate_card_drift(events: DataFrame, partner_reports: DataFrame, days: int = 3) -> DataFrame:
    """Reported / estimated revenue per date, partner and property, against that of the ``days`` calendar days before.

    Only keys (date, partner, property, country) with both a report and events count, so a
    missing country is no price change.  A day without rows is not replaced by an older one.
    """
    estimates = (
        events.filter(X.partner_events("event", "network"))
        .groupBy(X.event_date("timestamp").alias("date"), "paying_entity", "organization_id", X.case_fold("country").alias("_country"))
        .agg(X.cpm_to_revenue(F.sum("cpm")).alias("estimate"))
    )
    reported = reconcile.summed_reports(partner_reports)
    same = (
        (estimates["date"] == reported["report_date"]) & (estimates["paying_entity"] == reported["partner_name"])
        & (estimates["organization_id"] == reported["property_code"]) & (estimates["_country"] == reported["geo"])
    )
    daily = estimates.join(reported, same).groupBy("date", "partner_name", "property_code").agg(
        F.sum("report_revenue").alias("reported_revenue"), F.sum("estimate").alias("estimated_revenue")
    )
    before = Window.partitionBy("partner_name", "property_code").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    return daily.withColumns(
        {
            "ratio": F.try_divide("reported_revenue", "estimated_revenue"),
            "baseline_ratio": F.try_divide(F.sum("reported_revenue").over(before), F.sum("estimated_revenue").over(before)),
        }
    ).withColumn("drift", F.try_divide("ratio", "baseline_ratio"))


def payer_daily_revenue(ledger: DataFrame, payers: DataFrame) -> DataFrame:
    """Ledger totals per date and payer; ``payers`` names the payer of each hourly grain group.

    External SSP rows are owed by the SSP and syndication rows by their partner.
    """
    p = payers.select(*[F.col(c).alias(f"_{c}") for c in GRAIN], "payer")
    hourly = ledger.filter(F.col("rounded_hour").isNotNull())
    named = hourly.join(p, [hourly[c].eqNullSafe(p[f"_{c}"]) for c in GRAIN], "left")
    owed = F.when(F.col("event") == SSP_EXTERNAL, F.lit(X.HOUSE_SSP_NETWORK)).when(F.col("event") == SYNDICATION, F.col("advertiser"))
    daily = ledger.filter(F.col("rounded_hour").isNull()).withColumn("payer", owed)
    columns = ["date", "payer", "revenue", "event_count"]
    return named.select(*columns).unionByName(daily.select(*columns)).groupBy("date", "payer").agg(
        F.sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count"), F.count(F.lit(1)).alias("ledger_rows")
    )


def page_of(url: str = "url") -> Column:
    """The URL without its scheme, query and fragment."""
    return F.regexp_extract(F.regexp_replace(url, "^[A-Za-z]+://", ""), "^[^?#]*", 0)


def page_daily_revenue(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Views, served ads and revenue per date, property and page; ad-server events count at their key's mean price.

    Events are summed per page and impression key before they meet the prices, so a common session is combined first.
    """
    groups = [X.event_date("timestamp").alias("date"), F.col("organization_id"), page_of().alias("page")]
    counts = [F.count_if(F.col("event") == "pageView").alias("page_views"), F.count_if(F.col("event") == "served").alias("served")]
    return reconcile.sums_at_mean_prices(events, prices, groups, counts).groupBy("date", "organization_id", "page").agg(
        F.sum("page_views").alias("page_views"), F.sum("served").alias("served"), X.cpm_to_revenue(F.sum("price")).alias("revenue")
    )


# Per source: its key columns under common names, and its revenue.
REPORT_KEYS = {
    "ssp_report": (
        {"report_date": "report_date", "organization_id": "publisher_id", "media_type": "placement_type", "site_type": "site_type", "country": "country_code"},
        "revenue_usd",
    ),
    "syndication_revenue": (
        {"report_date": "transaction_date", "organization_id": "content_property", "partner_name": "partner_name"}, "total_revenue",
    ),
    "demand_partner_reports": (
        {"report_date": "report_date", "organization_id": "property_code", "partner_name": "partner_name", "ad_unit": "ad_unit", "country": "geo"},
        "revenue_usd",
    ),
}
COMMON_KEYS = ["report_date", "organization_id", "partner_name", "media_type", "site_type", "ad_unit", "country"]


def report_repeated_keys(ssp: DataFrame, syndication: DataFrame, partner_reports: DataFrame) -> DataFrame:
    """Report keys with more than one row: how many, how many of them differ, and their revenue."""
    out = None
    for (source, (keys, revenue)), rows in zip(REPORT_KEYS.items(), (ssp, syndication, partner_reports)):
        different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        named = [(F.col(keys[k]) if k in keys else F.lit(None).cast("string")).alias(k) for k in COMMON_KEYS]
        each = different.select(F.lit(source).alias("source"), *named, "_copies", F.col(revenue).alias("_revenue"))
        out = each if out is None else out.unionByName(each)
    return out.groupBy("source", *COMMON_KEYS).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_copies") * F.col("_revenue")).alias("revenue"), F.min("_revenue").alias("min_revenue"), F.max("_revenue").alias("max_revenue"),
    ).filter("copies > 1")


def ssp_external_overlap(ssp: DataFrame, events: DataFrame) -> DataFrame:
    """Per date, property and placement: external SSP revenue that in-house SSP events may already carry.

    Event revenue beyond the reported revenue of own inventory may belong to inventory reported as external.
    """
    key = ["date", "organization_id", "placement"]
    external, own = X.external_inventory("site_type"), F.col("site_type").isin("own_site", "own_player")
    reported = ssp.filter(external | own).select(
        F.col("report_date").alias("date"), F.col("publisher_id").alias("organization_id"), F.col("placement_type").alias("placement"),
        F.when(external, F.col("revenue_usd")).alias("external"), F.when(own, F.col("revenue_usd")).alias("own"), F.lit(None).cast("double").alias("cpm"),
    )
    placement = F.when(F.col("media_type") == "banner", "display").otherwise(F.col("media_type"))
    served = events.filter((F.col("event") == "served") & (F.col("network") == X.HOUSE_SSP_NETWORK)).select(
        X.event_date("timestamp").alias("date"), "organization_id", placement.alias("placement"),
        F.lit(None).cast("double").alias("external"), F.lit(None).cast("double").alias("own"), "cpm",
    )
    sums = reported.unionByName(served).dropna(subset=key).groupBy(*key).agg(
        F.sum("external").alias("external_revenue"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("own_revenue"),
        X.cpm_to_revenue(F.sum("cpm")).alias("event_revenue"),
    )
    beyond = F.least(F.col("event_revenue") - F.col("own_revenue"), F.col("external_revenue"))
    return sums.dropna().withColumn("possible_double", F.greatest(beyond, F.lit(0.0)))
