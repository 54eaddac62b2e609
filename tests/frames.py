"""Small hand-built source tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtally.plans.build import LedgerInputs
from adtally.sources import schemas as S

UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0, month: int = 5, year: int = 2026) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def event(
    when,
    *,
    event="served",
    org="courtline",
    adunit="unit_a",
    media_type="banner",
    network="Prebid",
    cpm=1.0,
    session="sess1",
    url="courtline.test/a",
    line_item="100",
    deal="rtb",
    owner="SI",
    payer="Magnite",
    country="US",
    ingested=None,
):
    return (when, event, org, adunit, media_type, network, cpm, session, url, line_item, deal, owner, payer, country,
            ingested or when)


def inputs(
    spark: SparkSession,
    events=(),
    mapping=(("100", "Acme"), ("200", "Globex")),
    actuals=(),
    ssp=(),
    reports=(),
    syndication=(),
) -> LedgerInputs:
    def df(rows, schema) -> DataFrame:
        return spark.createDataFrame(list(rows), nullable(schema))

    return LedgerInputs(
        df(events, S.AD_EVENTS),
        df(mapping, S.LINE_ITEMS_MAPPING),
        df(actuals, S.GAM_DATA_TRANSFER),
        df(ssp, S.SSP_REPORT),
        df(reports, S.DEMAND_PARTNER_REPORTS),
        df(syndication, S.SYNDICATION_REVENUE),
    )


def nullable(schema: T.StructType) -> T.StructType:
    """The schema as files deliver it: every column may hold NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def actual(when, session, line_item, cpm_usd, impressions=1):
    return (when, session, "999", line_item, "United States", impressions, cpm_usd)


def report(day, partner, prop, geo, revenue, ad_unit=None, month=5):
    return (dt.date(2026, month, day), partner, prop, ad_unit, geo, 1, revenue)
