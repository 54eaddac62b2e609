"""Revenue by page, on small made-up rows."""

import pytest

from adtally.operators import reconcile
from adtally.plans import audience, comparisons

from frames import actual, event, inputs, ts

REPORTS = [audience.landing_page_revenue, comparisons.page_daily_revenue]


@pytest.mark.parametrize("report", REPORTS)
def test_only_events_with_an_impression_key_join_the_prices(spark, report, capsys):
    events = [
        event(ts(16, 8), network="GAM", session="A", cpm=1.0), event(ts(16, 8), network="GAM", session=None, cpm=2.0),
        event(ts(16, 8), network="GAM", line_item=None, cpm=4.0), event(ts(16, 8), network=None, cpm=8.0), event(ts(16, 8), cpm=16.0),
    ]
    data = inputs(spark, events, actuals=[actual(ts(16, 8), "a", "100", 32.0), actual(ts(16, 9), "a", "100", 96.0)])
    out = report(data.events, reconcile.actual_prices(data.actuals))
    assert sum(r.revenue for r in out.collect()) == pytest.approx((64 + 2 + 4 + 8 + 16) / 1000)
    assert sum(r.served for r in out.collect()) == 5
    out.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    events_in_join = plan[plan.index("Join LeftOuter"):]
    assert "(network#" in events_in_join and "isnotnull(sessionid#" in events_in_join and "isnotnull(line_item#" in events_in_join
