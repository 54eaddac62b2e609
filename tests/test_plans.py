"""Physical-plan properties the ledger relies on at scale: pushdown, pruning, broadcast, partition pruning."""

import datetime as dt
import tempfile

import pytest

from adtally.plans import build, jobs
from adtally.sources.scan import Sources
from adtally.sources.store import LedgerTable

from table_rows import data_root

RUN = dt.date(2026, 5, 16)


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def inputs(spark):
    return build.LedgerInputs.from_sources(Sources(spark, f"{data_root()}/sf0.001"))


def test_hourly_rollup_pushes_time_range_and_prunes_columns(spark):
    text = formatted(build.hourly_rows(inputs(spark), RUN, 9))
    scan = text[text.index("Scan parquet"):]
    assert "GreaterThanOrEqual(timestamp,2026-05-16 08:00:00.0)" in scan
    assert "LessThan(timestamp,2026-05-16 10:00:00.0)" in scan
    events_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema") and "cpm" in line][0]
    for unused in ("sessionid", "paying_entity", "ingested_at"):
        assert unused not in events_schema
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text  # map-side combine before the shuffle


def test_gam_corrections_push_network_filter(spark):
    start, end = build.X.lookback(RUN)
    text = formatted(build.gam_corrections(inputs(spark), start, end))
    assert "EqualTo(network,GAM)" in text
    assert "IsNotNull(session_id), IsNotNull(line_item_id)" in text


def test_stored_ledger_reads_prune_partitions(spark):
    inp = inputs(spark)
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="plan-ledger-") + "/t")
    build.run_daily_loads(ledger, inp, RUN)
    text = formatted(ledger.read_dates(RUN, RUN, hourly_only=True))
    assert "PartitionFilters" in text
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")][0]
    assert "date" in filters and "slot" in filters


@pytest.mark.parametrize(
    "report, scans",
    [
        (jobs.daily_revenue_by_property, 1),
        (jobs.unreconciled_rows, 1),
        (jobs.hourly_revenue_series, 2),  # the second lists all properties, also those without events in the span
        (jobs.ledger_freshness, 1),
        (jobs.revenue_anomaly_flags, 1),
    ],
)
def test_reports_scan_events_few_times(spark, report, scans):
    text = formatted(report(spark, f"{data_root()}/sf0.001"))
    # Two more scans feed staged results: the hourly rows and the partner pairs.
    assert text.count("/ad_events.parquet]") <= scans
