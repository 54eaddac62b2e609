"""One complete hourly run over a small made-up morning; the expected totals are worked out in the comments."""

import datetime as dt
import tempfile

import pytest

from adtally.plans import build
from adtally.sources.store import LedgerTable

from frames import inputs

DAY = dt.date(2026, 5, 12)


def event(minute, kind, owner, network, cpm, line_item=None, session="s0", payer=None, country="NL"):
    time = dt.datetime(2026, 5, 12, 14, minute, tzinfo=dt.timezone.utc)
    page = f"{owner}.example/match/{minute}"
    return (time, kind, owner, "slot_top", "banner", network, cpm, session, page, line_item, "rtb", "open", payer, country, time)


def test_an_hourly_run_adds_up(spark):
    events = [
        event(3, "served", "courtline", "GAM", 2.0, "7000000001", "k1"),
        event(4, "served", "courtline", "GAM", 4.0, "7000000001", "k2"),
        event(9, "served", "pitchwire", "HouseSSP", 6.0),
        event(11, "served", "fanbench", "Prebid", 3.0, "7000000002", "k3", "Northbid"),
        event(12, "served", "fanbench", "Prebid", 5.0, "7000000002", "k4", "Northbid"),
        event(20, "pageView", "pitchwire", None, 0.0),
    ]
    price = (dt.datetime(2026, 5, 12, 14, 3), "k1", "55", "7000000001", "Netherlands", 1, 10.0)
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="hourly-run-") + "/ledger")
    build.run_ledger_build(
        ledger,
        inputs(
            spark,
            events,
            [("7000000001", "Bakery"), ("7000000002", "Ferry")],
            [price],
            [(DAY, "xpub-01-00001", "display", "external", "NLD", 900, 12.5), (DAY, "courtline", "display", "own_site", "NLD", 40, 3.0)],
            [(DAY, "Northbid", "fanbench", None, "nl", 2, 0.5)],
            [(DAY, "Wirehall", "pitchwire", 7, 20.0, 1.5, 21.5)],
        ),
        DAY,
        14,
    )
    rows = ledger.read().collect()
    revenue = {}
    for r in rows:
        revenue[r.network or r.event] = revenue.get(r.network or r.event, 0.0) + r.revenue
    # One of the two GAM impressions has a price of 10 per thousand; the other keeps its estimate of 4.
    assert revenue.pop("GAM") == pytest.approx(0.014)
    # The partner's reported 0.50 goes to its two impressions.
    assert revenue.pop("Prebid") == pytest.approx(0.5)
    # All else: a page view, the in-house impression at 6 per thousand, the external 12.50 and the syndicated 21.50.
    assert sum(revenue.values()) == pytest.approx(0.006 + 12.5 + 21.5)
    # Hourly rows count events, daily rows impressions and articles.
    assert sum(r.event_count for r in rows) == 6 + 900 + 7
