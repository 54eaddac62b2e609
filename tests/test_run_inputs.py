"""What a run does before and beside its ledger write: input checks, quarantine, chosen steps. All rows are made up."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest

from adtally.plans import build, jobs
from adtally.sources.schemas import SSP_EXTERNAL, SYNDICATION
from adtally.sources.store import LedgerTable
from adtally.sources.validate import ValidationError

from frames import actual, event, inputs, report, ts

RUN = dt.date(2026, 5, 16)
SSP = [(RUN, "xpub-01", "display", "external", "USA", 100, 7.0), (RUN, None, "display", "external", "USA", 5, 1.0)]


def morning(spark):
    return inputs(
        spark, [event(ts(16, 9), cpm=2.0)], actuals=[actual(ts(16, 8), "s1", "100", 5.0)], ssp=SSP,
        reports=[report(16, "Magnite", "courtline", "us", 50.0)], syndication=[(RUN, "Yahoo", "courtline", 10, 5.0, 1.0, 6.0)],
    )


def kinds(ledger):
    return sorted(r.event for r in ledger.read().collect())


def test_each_bad_input_stops_the_run(spark):
    good = morning(spark)
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="checked-") + "/t")
    build.run_ledger_build(ledger, good, RUN, 9, steps=(SYNDICATION,))
    bad = {
        "events": [event(None, ingested=ts(16, 9))],
        "actuals": [actual(ts(15, 8), "s1", "100", None)],
        "ssp": [(None, "xpub-01", "display", "external", "USA", 100, 7.0)],
        "partner_reports": [report(14, None, "courtline", "us", 50.0)],
        "syndication": [(RUN, "Yahoo", "courtline", 10, 5.0, 1.0, None)],
        "mapping": [("100", "A"), ("100", "B")],
    }
    for name, rows in bad.items():
        broken = replace(good, **{name: spark.createDataFrame(rows, getattr(good, name).schema)})
        with pytest.raises(ValidationError):
            build.run_ledger_build(ledger, broken, RUN, 9)
    assert kinds(ledger) == [SYNDICATION]


def test_hours_with_nulls_are_not_published(spark):
    good = morning(spark)
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="watched-") + "/t")
    build.run_hourly_rollup(ledger, good, RUN, 9)
    for bad in ([event(ts(16, 9), cpm=9.0), event(ts(16, 3), org=None)], [event(None, ingested=ts(16, 9))]):
        with pytest.raises(ValidationError, match="ad_events"):
            build.run_hourly_rollup(ledger, replace(good, events=spark.createDataFrame(bad, good.events.schema)), RUN, 9)
        assert [r.revenue for r in ledger.read().collect()] == [0.002]
    build.run_hourly_rollup(ledger, replace(good, events=good.events.limit(0)), RUN, 9)
    assert ledger.read().count() == 0


def test_a_repeated_mapping_id_leaves_the_ledger_empty(spark, tmp_path, monkeypatch):
    data = replace(morning(spark), mapping=spark.createDataFrame([("100", "A"), ("100", "B")], "line_item_id string, advertiser string"))
    ledger = LedgerTable(spark, f"{tmp_path}/t")
    monkeypatch.setattr(jobs, "inputs_of", lambda *_: data)
    monkeypatch.setattr(jobs, "fresh_ledger", lambda *_: ledger)
    with pytest.raises(ValidationError):
        jobs.hourly_event_rollup(spark, "unused", RUN, 9)
    assert ledger.read().count() == 0


def test_rows_without_publisher_are_quarantined(spark):
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="quarantine-") + "/t")
    data = morning(spark)
    for _ in range(2):
        build.run_daily_loads(ledger, data, RUN)
        assert [(r.impressions, r.reason) for r in build.ssp_quarantine(ledger).read().collect()] == [(5, "null publisher_id")]
    assert kinds(ledger) == [SSP_EXTERNAL, SYNDICATION]
    build.run_daily_loads(ledger, replace(data, ssp=data.ssp.filter("publisher_id is not null")), RUN)
    assert build.ssp_quarantine(ledger).is_empty()


def test_steps_can_be_chosen(spark):
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="steps-") + "/t")
    data = morning(spark)
    build.run_ledger_build(ledger, data, RUN, 9, steps=("hours",))
    assert [(r.event, r.revenue) for r in ledger.read().collect()] == [("served", 0.002)]
    build.run_ledger_build(ledger, data, RUN, 9, steps=("partner",))
    assert [(r.event, r.revenue) for r in ledger.read().collect()] == [("served", 50.0)]
    with pytest.raises(ValueError, match="unknown steps"):
        build.run_ledger_build(ledger, data, RUN, 9, steps=("all",))
