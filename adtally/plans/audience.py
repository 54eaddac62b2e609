"""What sessions bring in and how often they see an advertiser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import reconcile
from adtally.plans.comparisons import page_of

# The session of visitors without consent; they can't be told apart.
NO_CONSENT = "not-set"


def landing_page_revenue(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Sessions, views, served ads and revenue by the property and page on which each session began.

    Rows without a session, and sessions without a page view, count under NULL.  Events are summed
    per session, page and impression key before the prices join, so the no-consent session stays small.
    """
    viewed = F.when((F.col("event") == "pageView") & F.col("url").isNotNull(), F.col("timestamp"))
    sums = [
        F.count_if(F.col("event") == "pageView").alias("page_views"), F.count_if(F.col("event") == "served").alias("served"),
        F.min(viewed).alias("_viewed"),
    ]
    groups = [F.col("sessionid"), F.col("organization_id"), page_of().alias("page")]
    identified = F.col("sessionid") != NO_CONSENT
    priced = reconcile.sums_at_mean_prices(events, prices, groups, sums).select(
        F.when(identified, F.col("sessionid")).alias("session"), "page_views", "served", "price",
        F.when(identified & F.col("_viewed").isNotNull(), F.struct("_viewed", "organization_id", "page")).alias("view"),
    )
    totals = [F.sum(c).alias(c) for c in ("page_views", "served", "price")]
    sessions = priced.groupBy("session").agg(*totals, F.min("view").alias("first"))
    return sessions.groupBy(F.col("first.organization_id").alias("organization_id"), F.col("first.page").alias("landing_page")).agg(
        F.count("session").alias("sessions"), F.sum("page_views").alias("page_views"), F.sum("served").alias("served"),
        X.cpm_to_revenue(F.sum("price")).alias("revenue"),
    )


def advertiser_reach_frequency(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per advertiser and frequency: the sessions that saw its ads so often, or at least so often, and what a cap there would prevent."""
    seen = events.filter((F.col("event") == "served") & (F.col("sessionid") != NO_CONSENT)).groupBy("sessionid", "line_item").agg(F.count(F.lit(1)).alias("n"))
    named = seen.join(mapping.distinct(), seen["line_item"] == mapping["line_item_id"])
    per_session = named.groupBy("advertiser", "sessionid").agg(F.sum("n").alias("frequency"))
    per_frequency = per_session.groupBy("advertiser", "frequency").agg(F.count(F.lit(1)).alias("sessions"))
    # An advertiser has few different frequencies: n of them take n * n / 2 impressions or more.
    upward = Window.partitionBy("advertiser").orderBy(F.desc("frequency")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_least, impressions = F.sum("sessions").over(upward), F.sum(F.col("sessions") * F.col("frequency")).over(upward)
    return per_frequency.select(
        "advertiser", "frequency", "sessions", at_least.alias("sessions_at_least"),
        (impressions - F.col("frequency") * at_least).alias("capped_impressions"),
    )
