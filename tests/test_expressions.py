import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.functions import expressions as X


def test_url_domain_cases(spark):
    rows = [("a.com/x",), ("a.com",), ("/x",), (None,), ("https://a.com/x",), ("",), ("A.COM/x",)]
    df = spark.createDataFrame(rows, "url string")
    got = df.select(X.url_domain("url").alias("d"), X.url_domain_without_scheme("url").alias("s")).collect()
    assert [r.d for r in got] == ["a.com", "a.com", "", None, "https:", "", "A.COM"]
    assert [r.s for r in got] == ["a.com", "a.com", "", None, "a.com", "", "A.COM"]


def test_lookback_is_four_dates():
    start, end = X.lookback("2024-01-15")
    assert (start, end) == (dt.date(2024, 1, 12), dt.date(2024, 1, 15))
    assert len(X.date_span(start, end)) == 4


@pytest.mark.parametrize(
    "hour,cross,first,last",
    [(9, False, (16, 8), (16, 10)), (0, False, (16, 0), (16, 1)), (0, True, (15, 23), (16, 1))],
)
def test_hour_window(hour, cross, first, last):
    start, end = X.hour_window("2026-05-16", hour, cross)
    assert (start.day, start.hour) == first
    assert (end.day, end.hour) == last


def test_hour_window_rejects_bad_hour():
    with pytest.raises(ValueError):
        X.hour_window("2026-05-16", 24)


def test_pro_rata_share_zero_total_is_null(spark):
    df = spark.createDataFrame([(100.0, 1, 4), (100.0, 1, 0)], "a double, w bigint, t bigint")
    got = [r.v for r in df.select(X.pro_rata_share(F.col("a"), F.col("w"), F.col("t")).alias("v")).collect()]
    assert got == [25.0, None]


def test_partner_filter_drops_null_network(spark):
    df = spark.createDataFrame(
        [("served", "Prebid"), ("served", None), ("served", "GAM"), ("served", "HouseSSP"), ("served", ""), ("pageView", "Prebid")],
        "event string, network string",
    )
    kept = [r.network for r in df.filter(X.partner_events()).collect()]
    assert sorted(kept) == ["", "Prebid"]
