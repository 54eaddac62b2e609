"""Daily revenue feeds mapped onto ledger rows: SSP external inventory and syndication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.sources.schemas import LEDGER, LEDGER_COLUMNS, SSP_EXTERNAL, SYNDICATION


def ledger_projection(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Select the 15 ledger columns from ``values``; any column not given is a typed NULL."""
    cols = []
    for field in LEDGER.fields:
        expr = values.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def ssp_external_rows(
    ssp: DataFrame,
    start,
    end,
    *,
    site_types: Iterable[str] = X.EXTERNAL_SITE_TYPES,
    network: str = X.HOUSE_SSP_NETWORK,
) -> tuple[DataFrame, DataFrame]:
    """Ledger rows for SSP inventory outside ad events, and the quarantined rows.

    One ledger row per report row, without aggregation, so repeated and
    restated rows stay separate.  Own-site rows are left out because ad
    events already carry them.  Rows with no publisher cannot become a
    ledger row (its organization) and are returned as the quarantine, with a
    ``reason`` column.
    """
    scoped = ssp.filter(X.in_dates("report_date", start, end) & X.external_inventory("site_type", site_types))
    quarantine = scoped.filter(F.col("publisher_id").isNull()).withColumn("reason", F.lit("null publisher_id"))
    rows = ledger_projection(
        scoped.filter(F.col("publisher_id").isNotNull()),
        {
            "date": F.col("report_date"),
            "event": F.lit(SSP_EXTERNAL),
            "organization_id": F.col("publisher_id"),
            "media_type": F.col("placement_type"),
            "network": F.lit(network),
            "country": F.col("country_code"),
            "revenue": F.col("revenue_usd"),
            "event_count": F.col("impressions"),
        },
    )
    return rows, quarantine


def syndication_rows(syndication: DataFrame, start, end) -> DataFrame:
    """Ledger rows for content-syndication revenue, one per input row.

    ``total_revenue`` is trusted as reported, even where it differs from the
    flat fee plus revenue share; the partner becomes the advertiser.
    """
    scoped = syndication.filter(X.in_dates("transaction_date", start, end))
    return ledger_projection(
        scoped,
        {
            "date": F.col("transaction_date"),
            "event": F.lit(SYNDICATION),
            "organization_id": F.col("content_property"),
            "advertiser": F.col("partner_name"),
            "revenue": F.col("total_revenue"),
            "event_count": F.col("article_count"),
        },
    ).select(*LEDGER_COLUMNS)
