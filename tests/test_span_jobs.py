"""Jobs over other dates: building blocks find the span in the tables, dated jobs take theirs as arguments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.plans import blocks, jobs, upkeep_jobs
from adtally.sources.scan import read_source, source_path

from table_rows import TABLES, data_root

JOBS = [
    blocks.revenue_stream_union, blocks.payer_recovery_join, blocks.partner_report_join, blocks.pro_rata_share,
    blocks.grain_match, blocks.unreconciled_passthrough, blocks.partner_impression_totals,
]


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory):
    """The tables with every date and time moved back by 60 days."""
    folder = str(tmp_path_factory.mktemp("earlier"))
    for name in TABLES:
        rows = read_source(spark, f"{data_root()}/sf0.001", name)
        for column, kind in rows.dtypes:
            if kind in ("date", "timestamp"):
                rows = rows.withColumn(column, (F.col(column) - F.expr("INTERVAL 60 DAYS")).cast(kind))
        rows.write.parquet(source_path(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_other_months_give_the_same_rows(spark, earlier, job):
    rows = job(spark, earlier).count()
    assert rows == job(spark, f"{data_root()}/sf0.001").count() > 0


def test_span_can_be_narrowed(spark):
    day = dt.date(2026, 5, 6)
    rows = blocks.revenue_stream_union(spark, f"{data_root()}/sf0.001", day, "2026-05-07")
    assert {r.date for r in rows.select("date").distinct().collect()} == {day, dt.date(2026, 5, 7)}


# Jobs for one run date, and reports over a span, with the dates they take when none are given.
RUN, START, END = dt.date(2026, 5, 16), dt.date(2026, 5, 4), dt.date(2026, 5, 17)
DATED = [
    (blocks.lookback_filter, (RUN,)), (blocks.hour_window_filter, (RUN, 9)), (blocks.ledger_append, (RUN,)),
    (blocks.replace_hour_window, (RUN, 9)), (blocks.replace_ssp_window, (RUN,)), (blocks.update_revenue, (RUN,)),
    (jobs.daily_revenue_by_property, (START, END)), (jobs.ledger_freshness, (START, END)), (jobs.unreconciled_rows, (START, END)),
    (jobs.revenue_anomaly_flags, (START, END)), (jobs.partner_allocation_conservation, (START, END)),
]


@pytest.mark.parametrize("job, dates", DATED, ids=lambda value: getattr(value, "__name__", ""))
def test_dated_jobs_follow_their_dates(spark, earlier, job, dates):
    moved = [d - dt.timedelta(days=60) if isinstance(d, dt.date) else d for d in dates]
    rows = job(spark, earlier, *moved).count()
    assert rows == job(spark, f"{data_root()}/sf0.001").count() > 0


def test_deliveries_of_both_kinds_are_taken_in_by_date(spark, earlier):
    found = upkeep_jobs.actual_revenue_upkeep(spark, earlier)
    gam = read_source(spark, earlier, "ad_events").filter("network = 'GAM'").count()
    assert found.agg(F.sum("event_count")).first()[0] == gam
