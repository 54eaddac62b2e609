"""What a series of runs shares: events condensed once, and only dates with hourly rows reconciled (rows made up for the tests)."""

import datetime as dt
import tempfile

from adtally.functions import expressions as X
from adtally.plans import build
from adtally.sources.store import LedgerTable

from frames import actual, event, inputs, report, ts
from table_rows import assert_same_rows

DAY = dt.date(2026, 5, 16)


def sources(spark):
    events = [
        event(ts(16, 8, 5), network="GAM", session="AbC", cpm=2.0), event(ts(16, 8, 40), network="GAM", session="abc", cpm=3.0),
        event(ts(16, 8, 50), network="GAM", session=None, cpm=4.0), event(ts(16, 8, 10), payer="Magnite", url="courtline.test/b"),
        event(ts(16, 8, 20), payer="Quillex"), event(ts(16, 8, 30), payer="Zed", ingested=ts(16, 10)),
        event(ts(16, 8, 30), event="pageView", network=None, session="s1", cpm=0.0), event(ts(16, 8, 31), event="pageView", network=None, session="s2", cpm=0.0),
        event(ts(15, 8), payer="Quillex"),
    ]
    reports = [report(16, p, "courtline", "us", 10.0 * i) for i, p in enumerate(("Magnite", "Quillex", "Zed"), 1)]
    return inputs(spark, events, actuals=[actual(ts(16, 8), "abc", "100", 7.0), actual(ts(16, 8), "abc", "100", 9.0)], reports=reports)


def test_condensed_events_give_the_same_ledger(spark):
    raw = sources(spark)
    condensed = build.for_repeated_runs(raw, DAY, DAY, "hour")
    assert condensed.events.filter("event = 'pageView'").count() == 1
    for hour in (10, 11):
        ledgers = []
        for source in (raw, condensed):
            seen = source.arrived_before(X.utc_instant(DAY, hour))
            ledgers.append(build.reconciled(seen, build.range_rows(seen, DAY, DAY), DAY, DAY).collect())
        assert_same_rows(ledgers[1], ledgers[0])
        assert sum(r.event_count for r in ledgers[1]) == hour - 3


def test_only_dates_with_hourly_rows_are_reconciled(spark):
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="dates-") + "/ledger")
    assert build.hourly_dates(ledger, DAY) is None
    build.run_hourly_rollup(ledger, sources(spark), DAY - dt.timedelta(days=1), 8)
    assert build.hourly_dates(ledger, DAY) == (DAY - dt.timedelta(days=1),) * 2
    assert build.hourly_dates(ledger, DAY, [DAY]) == (DAY - dt.timedelta(days=1), DAY)
