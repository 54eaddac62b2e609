"""Stored-ledger behaviour: slot replacement, reruns, write modes, snapshots, backfill restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adtally.plans import blocks, build
from adtally.plans.progress import BackfillProgress
from adtally.sources.scan import Sources
from adtally.sources.schemas import SOURCES
from adtally.sources.store import LedgerTable, PartitionedTable
from adtally.sources.validate import ValidationError

from frames import actual, event, inputs, report, ts
from table_rows import data_root

RUN = dt.date(2026, 5, 16)


def new_ledger(spark):
    return LedgerTable(spark, tempfile.mkdtemp(prefix="ledger-", dir=tempfile.gettempdir()) + "/t")


def scenario(spark, ssp_rows=None):
    """One property's morning: events over two hours, an SSP external row, a partner report (made up)."""
    evs = [
        event(ts(16, 8), network="GAM", session="S1", cpm=1.0),
        event(ts(16, 9), network="Prebid", cpm=2.0),
        event(ts(16, 9, 30), event="pageView", cpm=0.0, network=None),
        event(ts(15, 10), network="Prebid", cpm=3.0),
    ]
    ssp = ssp_rows if ssp_rows is not None else [(RUN, "xpub-01", "display", "external", "USA", 100, 7.0)]
    synd = [(RUN, "Yahoo", "courtline", 10, 5.0, 1.0, 6.0)]
    return inputs(
        spark,
        evs,
        actuals=[actual(ts(16, 8), "s1", "100", 5.0)],
        ssp=ssp,
        reports=[report(16, "Magnite", "courtline", "us", 50.0)],
        syndication=synd,
    )


def total(ledger):
    r = ledger.read().agg(F.sum("revenue").alias("r"), F.sum("event_count").alias("c"), F.count("*").alias("n")).first()
    return round(r.r, 9), r.c, r.n


def test_build_then_rerun_is_idempotent(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    build.run_ledger_build(ledger, inp, RUN, 9)
    first = sorted(map(tuple, ledger.read().collect()), key=str)
    build.run_ledger_build(ledger, inp, RUN, 9)
    assert sorted(map(tuple, ledger.read().collect()), key=str) == first
    got = {(r.event, r.network): r.revenue for r in ledger.read().collect()}
    assert got[("served", "GAM")] == pytest.approx(0.005)  # actual price replaced the estimate
    assert got[("served", "Prebid")] == pytest.approx(50.0)  # the whole report lands on the one row
    assert got[("ssp_external", "HouseSSP")] == pytest.approx(7.0)


def test_hour_refresh_keeps_daily_rows(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    build.run_daily_loads(ledger, inp, RUN)
    build.run_hourly_rollup(ledger, inp, RUN, 9)
    events = sorted(r.event for r in ledger.read().collect())
    assert events.count("ssp_external") == 1 and events.count("syndication") == 1
    assert ledger.read().filter(F.col("rounded_hour").isNotNull()).count() == 3


def test_withdrawn_report_removes_rows(spark):
    ledger = new_ledger(spark)
    build.run_daily_loads(ledger, scenario(spark), RUN)
    build.run_daily_loads(ledger, scenario(spark, ssp_rows=[]), RUN)
    assert ledger.read().filter(F.col("event") == "ssp_external").count() == 0
    assert ledger.read().filter(F.col("event") == "syndication").count() == 1


def test_reconciliation_keeps_counts_and_rows(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    ledger.replace_hours(build.range_rows(inp, RUN, RUN), [(RUN, h) for h in range(24)])
    before = ledger.read().select("event_count").collect()
    build.run_reconciliation(ledger, inp, RUN - dt.timedelta(days=3), RUN)
    after = ledger.read().select("event_count").collect()
    assert sorted(before) == sorted(after)


def test_late_event_raises_revenue_not_count(spark):
    ledger = new_ledger(spark)
    early = scenario(spark)
    build.run_ledger_build(ledger, early, RUN, 9)
    late = build.LedgerInputs(
        early.events.unionByName(spark.createDataFrame([event(ts(16, 8, 45), network="GAM", session="S2", cpm=1.0)], early.events.schema)),
        early.mapping,
        early.actuals.unionByName(spark.createDataFrame([actual(ts(16, 8), "s2", "100", 3.0)], early.actuals.schema)),
        early.ssp,
        early.partner_reports,
        early.syndication,
    )
    build.run_reconciliation(ledger, late, RUN - dt.timedelta(days=3), RUN)
    gam = ledger.read().filter(F.col("network") == "GAM").collect()
    assert len(gam) == 1
    assert (gam[0].revenue, gam[0].event_count) == (pytest.approx(0.008), 1)


def test_remapped_advertiser_keeps_estimate(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    build.run_hourly_rollup(ledger, inp, RUN, 8)
    remapped = build.LedgerInputs(
        inp.events, spark.createDataFrame([("100", "Initech")], inp.mapping.schema), inp.actuals, inp.ssp,
        inp.partner_reports, inp.syndication,
    )
    build.run_reconciliation(ledger, remapped, RUN - dt.timedelta(days=3), RUN, kinds=("gam",))
    gam = ledger.read().filter(F.col("network") == "GAM").collect()
    assert gam[0].revenue == pytest.approx(0.001)


def test_validation_fails_before_any_write(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    bad_mapping = build.LedgerInputs(
        inp.events, spark.createDataFrame([("100", "A"), ("100", "B")], inp.mapping.schema), inp.actuals, inp.ssp,
        inp.partner_reports, inp.syndication,
    )
    with pytest.raises(ValidationError):
        build.run_ledger_build(ledger, bad_mapping, RUN, 9)
    bad_events = build.LedgerInputs(
        spark.createDataFrame([event(ts(16, 9), org=None)], inp.events.schema), inp.mapping, inp.actuals, inp.ssp,
        inp.partner_reports, inp.syndication,
    )
    with pytest.raises(ValidationError):
        build.run_ledger_build(ledger, bad_events, RUN, 9)
    assert ledger.read().count() == 0


def test_write_modes(spark):
    inp = scenario(spark)
    start, end = RUN - dt.timedelta(days=3), RUN
    for mode, expected in [("append", 2), ("replace", 1), ("fail", 1)]:
        ledger = new_ledger(spark)
        ledger.write(build.ssp_rows(inp, start, end), "append")
        if mode == "fail":
            with pytest.raises(FileExistsError):
                ledger.write(build.syndication_rows(inp, start, end), mode)
            assert {r.event for r in ledger.read().collect()} == {"ssp_external"}
        else:
            ledger.write(build.syndication_rows(inp, start, end), mode)
        assert ledger.read().count() == expected


def test_whole_copy_replace_and_empty(spark):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="copy-") + "/copy", SOURCES["ssp_report"], [], "copy")
    rows = scenario(spark).ssp
    table.replace_all(rows)
    assert table.read().count() == 1
    table.replace_all(rows.limit(0))
    assert table.read().count() == 0
    assert table.read().columns == [f.name for f in SOURCES["ssp_report"].fields]


def test_backfill_restart_skips_finished_dates(spark):
    ledger = new_ledger(spark)
    inp = scenario(spark)
    progress = BackfillProgress(spark, ledger.path + "_progress", "run-1")
    build.run_backfill(ledger, inp, RUN - dt.timedelta(days=1), RUN, progress=progress, dates_per_batch=1)
    first = sorted(map(tuple, ledger.read().collect()), key=str)
    assert progress.finished() == {RUN - dt.timedelta(days=1), RUN}
    marks = progress.table.read().count()
    build.run_backfill(ledger, inp, RUN - dt.timedelta(days=1), RUN, progress=progress, dates_per_batch=1)
    assert progress.table.read().count() == marks
    assert sorted(map(tuple, ledger.read().collect()), key=str) == first


def test_tables_are_created_once(spark):
    """A second call finds the tables with their rows."""
    tables = f"{data_root()}/sf0.001"
    root = tempfile.mkdtemp(prefix="tables-")
    first = blocks.table_create(spark, tables, root).collect()
    counts = {t: Sources(spark, tables).table(t).count() for t in SOURCES}
    assert {r.table: r.rows for r in first} | {"ssp_report": 0} == counts | {"ssot": 0, "ssp_report": 0}
    assert {r.table: r.partitioned_by for r in first}["ssot"] == "date,slot"
    assert all(r.columns >= len(SOURCES[r.table].fields) for r in first if r.table in SOURCES)
    assert sorted(blocks.table_create(spark, tables, root).collect()) == sorted(first)
