"""Versions of the daily figures and the hourly schedule, on small made-up rows."""

import datetime as dt
import tempfile

import pytest

from adtally.plans import build
from adtally.plans.revisions import FigureHistory
from adtally.sources.schemas import LEDGER
from adtally.sources.store import LedgerTable

from frames import event, inputs, nullable, report, ts
from table_rows import assert_same_rows

DAYS = [dt.date(2026, 5, d) for d in range(10, 15)]


def ledger_rows(spark, *rows):
    """Rows of (date, property, revenue, event_count)."""
    empty = {f.name: None for f in LEDGER}
    full = [tuple((empty | {"date": d, "event": "served", "organization_id": o, "revenue": r, "event_count": n}).values()) for d, o, r, n in rows]
    return spark.createDataFrame(full, nullable(LEDGER))


def test_each_run_adds_only_what_changed(spark):
    history = FigureHistory(spark, tempfile.mkdtemp(prefix="history-") + "/t")
    day = DAYS[0]
    states = {
        DAYS[0]: [(day, "a", 1.0, 1), (day, "a", 2.0, 1), (day, "b", 5.0, 1)],
        DAYS[1]: [(day, "a", 3.0 + 1e-12, 2), (day, "b", 5.5, 1)],  # a differs by rounding only
        DAYS[2]: [(day, "a", 3.0, 2)],  # b has left the ledger
        DAYS[3]: [(day, "a", 3.0, 2), (day, "b", 5.5, 1), (day, None, 0.0, 0)],
    }
    for run, rows in states.items():
        for _ in range(2):
            history.record(ledger_rows(spark, *rows), run, day, day)
    versions = sorted((str(r.organization_id), r.valid_from.day, r.valid_to and r.valid_to.day, r.revenue) for r in history.read().collect())
    assert versions == [("None", 13, None, 0.0), ("a", 10, None, 3.0), ("b", 10, 11, 5.0), ("b", 11, 12, 5.5), ("b", 13, None, 5.5)]
    for run, rows in states.items():
        sums = {}
        for d, o, r, n in rows:
            old = sums.get((d, o, "served"), (0.0, 0))
            sums[d, o, "served"] = old[0] + r, old[1] + n
        assert_same_rows(history.as_of(run).collect(), [(*k, *v) for k, v in sums.items()])
    with pytest.raises(ValueError, match="already recorded"):
        history.record(ledger_rows(spark, (day, "a", 9.0, 2)), DAYS[3], day, day)


def test_steps_follow_the_schedule_or_the_caller(spark):
    run = dt.date(2026, 5, 16)
    assert [build.steps_due(h) for h in (0, 8, 9, 10, 16, 18)] == [
        ("hours",), ("hours", "ssp_external", "syndication"), ("hours", "ssp_external", "syndication", "partner"),
        ("hours", "partner"), ("hours", "gam"), ("hours",),
    ]
    data = inputs(spark, [event(ts(16, 8), cpm=1000.0), event(ts(16, 9), cpm=1000.0)], reports=[report(16, "Magnite", "courtline", "US", 8.0)],
                  syndication=[(run, "Yahoo", "courtline", 1, 1.0, 0.0, 1.0)])
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="schedule-") + "/t")

    def state():
        return sorted((-1 if r.rounded_hour is None else r.rounded_hour, r.revenue) for r in ledger.read().collect())

    build.run_scheduled_hour(ledger, data, run, 9, steps=())
    assert state() == []
    build.run_scheduled_hour(ledger, data, run, 9, steps=("hours",))
    assert state() == [(8, 1.0), (9, 1.0)]
    build.run_scheduled_hour(ledger, data, run, 9, steps=("partner",))
    assert state() == [(8, 4.0), (9, 4.0)]
    build.run_scheduled_hour(ledger, data, run, 10)
    # Hour 9 falls back to its estimate and takes its share again; syndication is not due.
    assert state() == [(8, 4.0), (9, 4.0)]
    build.run_scheduled_hour(ledger, data, run, 8, steps=("syndication",))
    assert state() == [(-1, 1.0), (8, 4.0), (9, 4.0)]
