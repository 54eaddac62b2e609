"""Declared schemas of the ledger's inputs and of the ledger itself.

Sources are always read under these schemas, never inferred.  Required
columns are listed separately because Parquet readers report every column as
nullable; :mod:`adtally.sources.validate` enforces them.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("event", T.StringType(), False),
        T.StructField("organization_id", T.StringType(), False),
        T.StructField("adunit", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("cpm", T.DoubleType(), False),
        T.StructField("sessionid", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("ad_deal_type", T.StringType()),
        T.StructField("demand_owner", T.StringType()),
        T.StructField("paying_entity", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

GAM_DATA_TRANSFER = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("line_item_id", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("impressions", T.LongType(), False),
        T.StructField("cpm_usd", T.DoubleType(), False),
    ]
)

SSP_REPORT = T.StructType(
    [
        T.StructField("report_date", T.DateType(), False),
        T.StructField("publisher_id", T.StringType(), False),
        T.StructField("placement_type", T.StringType(), False),
        T.StructField("site_type", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("impressions", T.LongType(), False),
        T.StructField("revenue_usd", T.DoubleType(), False),
    ]
)

DEMAND_PARTNER_REPORTS = T.StructType(
    [
        T.StructField("report_date", T.DateType(), False),
        T.StructField("partner_name", T.StringType(), False),
        T.StructField("property_code", T.StringType(), False),
        T.StructField("ad_unit", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("impressions", T.LongType(), False),
        T.StructField("revenue_usd", T.DoubleType(), False),
    ]
)

SYNDICATION_REVENUE = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), False),
        T.StructField("partner_name", T.StringType(), False),
        T.StructField("content_property", T.StringType(), False),
        T.StructField("article_count", T.LongType(), False),
        T.StructField("flat_fee", T.DoubleType(), False),
        T.StructField("revenue_share", T.DoubleType(), False),
        T.StructField("total_revenue", T.DoubleType(), False),
    ]
)

LINE_ITEMS_MAPPING = T.StructType(
    [
        T.StructField("line_item_id", T.StringType(), False),
        T.StructField("advertiser", T.StringType(), False),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("date", T.DateType(), False),
        T.StructField("rounded_hour", T.IntegerType()),
        T.StructField("event", T.StringType(), False),
        T.StructField("organization_id", T.StringType(), False),
        T.StructField("adunit", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("ad_deal_type", T.StringType()),
        T.StructField("demand_owner", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DoubleType(), False),
        T.StructField("event_count", T.LongType(), False),
    ]
)

# Source tables by their file name, with the columns that must never be NULL.
SOURCES: dict[str, T.StructType] = {
    "ad_events": AD_EVENTS,
    "gam_data_transfer": GAM_DATA_TRANSFER,
    "ssp_report": SSP_REPORT,
    "demand_partner_reports": DEMAND_PARTNER_REPORTS,
    "syndication_revenue": SYNDICATION_REVENUE,
    "line_items_mapping": LINE_ITEMS_MAPPING,
}

REQUIRED: dict[str, list[str]] = {
    "ad_events": ["timestamp", "event", "organization_id", "cpm"],
    "gam_data_transfer": ["timestamp", "session_id", "impressions", "cpm_usd"],
    "ssp_report": ["report_date", "publisher_id", "placement_type", "impressions", "revenue_usd"],
    "demand_partner_reports": ["report_date", "partner_name", "property_code", "impressions", "revenue_usd"],
    "syndication_revenue": [f.name for f in SYNDICATION_REVENUE.fields],
    "line_items_mapping": ["line_item_id", "advertiser"],
    "ledger": ["date", "event", "organization_id", "revenue", "event_count"],
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# The ledger grain: one hourly ledger row per distinct combination of these.
GRAIN = [
    "date",
    "rounded_hour",
    "event",
    "organization_id",
    "adunit",
    "media_type",
    "network",
    "domain",
    "line_item",
    "advertiser",
    "ad_deal_type",
    "demand_owner",
    "country",
]

# The revenue update matches the first four grain columns exactly and the
# other nine with NULL read as the empty string.
EXACT_GRAIN = GRAIN[:4]
FOLDED_GRAIN = GRAIN[4:]

# Payer groups are event groups at the grain without the advertiser.
PAYER_GRAIN = [c for c in GRAIN if c != "advertiser"]

# Daily revenue kinds written with a NULL hour.
SSP_EXTERNAL = "ssp_external"
SYNDICATION = "syndication"
DAILY_EVENTS = (SSP_EXTERNAL, SYNDICATION)
