"""Hand-computed cases for the rollup and both reconciliations (all rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.operators import reconcile
from adtally.plans import build
from adtally.plans.build import Options

from frames import actual, event, inputs, report, ts

RUN = dt.date(2026, 5, 16)
START, END = RUN - dt.timedelta(days=3), RUN


def partner_result(spark, inp, opts=build.DEFAULT):
    hourly = build.range_rows(inp, START, END, opts)
    corr = build.partner_corrections(inp, hourly, START, END, opts)
    return reconcile.corrected_rows(hourly, corr)


def gam_result(spark, inp, opts=build.DEFAULT):
    hourly = build.range_rows(inp, START, END, opts)
    return reconcile.update_revenue(hourly, build.gam_corrections(inp, START, END, opts)).filter(
        F.col("network") == "GAM"
    )


def by(rows, col):
    return {r[col]: r for r in rows}


def test_allocation_by_event_share(spark):
    evs = [event(ts(16, 8), adunit="unit_a")] + [event(ts(16, 8, m), adunit="unit_b") for m in (1, 2, 3)]
    inp = inputs(spark, evs, reports=[report(16, "Magnite", "courtline", "us", 100.0)])
    got = by(partner_result(spark, inp).collect(), "adunit")
    assert got["unit_a"].revenue == pytest.approx(25.0)
    assert got["unit_b"].revenue == pytest.approx(75.0)
    assert got["unit_b"].event_count == 3


def test_split_report_is_summed(spark):
    inp = inputs(
        spark,
        [event(ts(16, 8))],
        reports=[report(16, "Magnite", "courtline", "US", 60.0, "slot_1"), report(16, "Magnite", "courtline", "us", 40.0, "slot_2")],
    )
    assert [r.revenue for r in partner_result(spark, inp).collect()] == [pytest.approx(100.0)]


def test_media_type_fan_out_and_conserve(spark):
    evs = [event(ts(16, 8), media_type="banner"), event(ts(16, 8), media_type="video")]
    inp = inputs(spark, evs, reports=[report(16, "Magnite", "courtline", "us", 100.0)])
    assert sorted(r.revenue for r in partner_result(spark, inp).collect()) == [pytest.approx(25.0)] * 2
    kept = partner_result(spark, inp, Options(conserve=True)).collect()
    assert sorted(r.revenue for r in kept) == [pytest.approx(50.0)] * 2


def test_country_case_doubling_and_conserve(spark):
    evs = [event(ts(16, 8), country="US"), event(ts(16, 8), country="us")]
    inp = inputs(spark, evs, reports=[report(16, "Magnite", "courtline", "US", 100.0)])
    assert sorted(r.revenue for r in partner_result(spark, inp).collect()) == [pytest.approx(100.0)] * 2
    kept = partner_result(spark, inp, Options(conserve=True)).collect()
    assert sorted(r.revenue for r in kept) == [pytest.approx(50.0)] * 2


def test_mixed_payers_credit_greatest(spark):
    evs = [event(ts(16, 8), payer="A"), event(ts(16, 8, 5), payer="B")]
    inp = inputs(spark, evs, reports=[report(16, "A", "courtline", "us", 10.0), report(16, "B", "courtline", "us", 20.0)])
    assert [r.revenue for r in partner_result(spark, inp).collect()] == [pytest.approx(20.0)]


@pytest.mark.parametrize("field", ["network", "country", "payer"])
def test_null_keys_keep_estimate(spark, field):
    e = event(ts(16, 8), **{field: None})
    inp = inputs(spark, [e], reports=[report(16, "Magnite", "courtline", "us", 100.0)])
    assert partner_result(spark, inp).count() == 0


def test_gam_no_actual_keeps_estimate(spark):
    inp = inputs(spark, [event(ts(16, 8), network="GAM", cpm=2.0)])
    assert [r.revenue for r in gam_result(spark, inp).collect()] == [pytest.approx(0.002)]


def test_duplicate_actuals_charge_twice_unless_deduped(spark):
    inp = inputs(
        spark,
        [event(ts(16, 8), network="GAM", cpm=1.0, session="Sess1")],
        actuals=[actual(ts(16, 8), "sess1", "100", 2.0), actual(ts(16, 9), "sess1", "100", 4.0)],
    )
    row = gam_result(spark, inp).collect()[0]
    assert (row.revenue, row.event_count) == (pytest.approx(0.006), 1)
    deduped = gam_result(spark, inp, Options(dedupe_actuals=True)).collect()[0]
    assert deduped.revenue == pytest.approx(0.003)


def test_null_and_empty_fold_together(spark):
    evs = [
        event(ts(16, 8), network="GAM", adunit=None, session="s1"),
        event(ts(16, 8), network="GAM", adunit="", session="s2"),
    ]
    inp = inputs(spark, evs, actuals=[actual(ts(16, 8), "s1", "100", 1.0), actual(ts(16, 8), "s2", "100", 2.0)])
    got = gam_result(spark, inp).collect()
    assert len(got) == 2
    assert [r.revenue for r in got] == [pytest.approx(0.002)] * 2


def test_actuals_outside_lookback_are_ignored(spark):
    inp = inputs(
        spark,
        [event(ts(16, 8), network="GAM", cpm=1.0)],
        actuals=[actual(ts(12, 8), "sess1", "100", 9.0)],
    )
    assert [r.revenue for r in gam_result(spark, inp).collect()] == [pytest.approx(0.001)]


def test_unmapped_line_item_gives_null_advertiser(spark):
    inp = inputs(spark, [event(ts(16, 8), line_item="300"), event(ts(16, 8), line_item=None), event(ts(16, 8))])
    got = {r.line_item: r.advertiser for r in build.range_rows(inp, START, END).collect()}
    assert got == {"300": None, None: None, "100": "Acme"}


def test_midnight_window(spark):
    inp = inputs(spark, [event(ts(15, 23, 30)), event(ts(16, 0, 10))])
    plain = build.hourly_rows(inp, RUN, 0).collect()
    assert [(r.date, r.rounded_hour) for r in plain] == [(RUN, 0)]
    crossed = build.hourly_rows(inp, RUN, 0, Options(cross_midnight=True)).collect()
    assert sorted((r.date, r.rounded_hour) for r in crossed) == [(RUN - dt.timedelta(days=1), 23), (RUN, 0)]


def test_lookback_keeps_four_dates(spark):
    ssp = [
        (dt.date(2024, 1, d), "pub", "display", "external", "USA", 10, 1.0) for d in (11, 12, 15, 16)
    ]
    inp = inputs(spark, ssp=ssp)
    start, end = build.X.lookback("2024-01-15")
    assert sorted(r.date.day for r in build.ssp_rows(inp, start, end).collect()) == [12, 15]


def test_ssp_load_keeps_rows_separate_and_quarantines(spark):
    ssp = [
        (RUN, "pub", "display", "external", "USA", 10, 5.0),
        (RUN, "pub", "display", "external", "USA", 10, 5.0),
        (RUN, "pub", "display", "External", "USA", 10, 5.0),
        (RUN, None, "video", "ext_player", "GBR", 3, 1.0),
        (RUN, "own", "display", "own_site", "USA", 10, 5.0),
    ]
    from adtally.operators import feeds

    rows, quarantine = feeds.ssp_external_rows(inputs(spark, ssp=ssp).ssp, START, END)
    assert rows.count() == 2 and quarantine.count() == 1
    assert {r.network for r in rows.collect()} == {"HouseSSP"}


def test_rollup_counts_every_row_and_type(spark):
    evs = [event(ts(16, 8)), event(ts(16, 8)), event(ts(16, 8), event="pageView", cpm=0.0), event(ts(16, 8), event="Served")]
    rows = build.range_rows(inputs(spark, evs), START, END).collect()
    assert sum(r.event_count for r in rows) == 4
    assert {r.event for r in rows} == {"served", "pageView", "Served"}
