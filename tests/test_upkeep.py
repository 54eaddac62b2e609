"""Laws of the runs that keep revenue current, on small made-up rows."""

import datetime as dt
import random
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adtally.operators import reconcile, rollup
from adtally.plans import build, comparisons, upkeep
from adtally.sources.schemas import GRAIN
from adtally.sources.store import LedgerTable
from adtally.sources.validate import ValidationError

from frames import actual, event, inputs, report, ts
from table_rows import assert_same_rows

RUN = dt.date(2026, 5, 16)


def new_ledger(spark):
    return LedgerTable(spark, tempfile.mkdtemp(prefix="upkeep-") + "/t")


def test_late_events_rewrite_only_hours_that_gained(spark, monkeypatch):
    on_time = [event(ts(16, 8), network="HouseSSP"), event(ts(16, 9), network="HouseSSP"), event(ts(14, 3), network="GAM", session="A")]
    late = [event(ts(16, 8, 5), network="HouseSSP", ingested=ts(16, 20)), event(ts(15, 1), org="pitchwire", network="HouseSSP", ingested=ts(16, 21)),
            event(ts(10, 1), ingested=ts(16, 21))]
    data = inputs(spark, on_time + late, actuals=[actual(ts(14, 3), "a", "100", 9.0)], syndication=[(RUN, "Yahoo", "courtline", 1, 1.0, 0.0, 1.0)])
    ledger = new_ledger(spark)
    start, end = RUN - dt.timedelta(days=3), RUN
    ledger.write(upkeep.rolled_up_in_time(data, start, end), "append")
    build.run_daily_loads(ledger, data, RUN)
    written = []
    plain = LedgerTable.replace_hours
    monkeypatch.setattr(LedgerTable, "replace_hours", lambda self, rows, slots: (written.append(slots), plain(self, rows, slots)))
    assert upkeep.run_late_events(ledger, data, RUN) == [(dt.date(2026, 5, 15), 1), (RUN, 8)]
    # The hour with an actual price changes too; hour 9 stays as it is.
    assert written == [[(dt.date(2026, 5, 14), 3), (dt.date(2026, 5, 15), 1), (RUN, 8)]]
    rows = ledger.read().collect()
    assert sum(r.event_count for r in rows if r.rounded_hour is not None) == 5
    assert sum(r.event == "syndication" for r in rows) == 1
    assert next(r.revenue for r in rows if r.network == "GAM") == pytest.approx(0.009)
    assert upkeep.run_late_events(ledger, data, RUN) == [] and written[1:] == [[]]
    assert_same_rows(ledger.read().collect(), rows)
    # Raw events that have expired take nothing from the ledger.
    upkeep.run_late_events(ledger, replace(data, events=data.events.limit(0)), RUN)
    assert_same_rows(ledger.read().collect(), rows)


def test_reattribution_changes_names_only(spark):
    data = inputs(
        spark, [event(ts(16, 8), line_item=i, network="GAM") for i in ("100", "100", "200", "999", None)],
        syndication=[(RUN, "Yahoo", "courtline", 1, 1.0, 0.0, 1.0)] * 2,
    )
    ledger = new_ledger(spark)
    build.run_backfill(ledger, data, RUN, RUN)
    before = ledger.read().collect()
    corrected = spark.createDataFrame([("100", "Initech"), ("200", "")], data.mapping.schema)
    with pytest.raises(ValidationError):
        upkeep.run_reattribution(ledger, corrected.unionByName(corrected))
    assert_same_rows(ledger.read().collect(), before)
    names = {"100": "Initech", "200": ""}
    expected = [tuple(names.get(r.line_item, v) if c == "advertiser" else v for c, v in r.asDict().items()) for r in before]
    for _ in range(2):
        upkeep.run_reattribution(ledger, corrected)
        assert_same_rows(ledger.read().collect(), expected)


def test_deliveries_in_any_order_equal_one_computation(spark):
    rng = random.Random(3)
    events = [
        event(ts(rng.randint(10, 12), rng.randint(0, 3)), network=rng.choice(["GAM", "GAM", "Prebid"]), session=rng.choice(["A", "b", "C", None]),
              line_item=rng.choice(["100", "200", None]), cpm=rng.randint(1, 9) / 2, ingested=ts(rng.randint(12, 15), 0))
        for _ in range(60)
    ]
    prices = [actual(ts(rng.randint(11, 14), 5), rng.choice("abcd"), rng.choice(["100", "200", None]), rng.randint(1, 9) / 2) for _ in range(9)]
    data = inputs(spark, events, actuals=prices)
    graded = rollup.with_grain(data.events.filter("network = 'GAM'"), data.mapping)
    full = reconcile.gam_revenue_by_grain(graded, reconcile.actual_prices(data.actuals)).select(*GRAIN, "revenue").collect()
    revenue = upkeep.ActualRevenue(spark, tempfile.mkdtemp(prefix="actual-"))
    days = [dt.date(2026, 5, d) for d in (14, 12, 15, 13)]
    plain = revenue.entries.overwrite_partitions

    def deliver(day):
        events = data.events.filter(F.to_date("ingested_at") == F.lit(day))
        return revenue.deliver(day, events, data.actuals.filter(F.date_add(F.to_date("timestamp"), 1) == F.lit(day)), data.mapping)

    def stopped(*_):
        raise KeyboardInterrupt

    revenue.entries.overwrite_partitions = stopped
    with pytest.raises(KeyboardInterrupt):
        deliver(days[2])
    revenue.entries.overwrite_partitions = plain
    assert all(deliver(day) for day in days)
    assert not deliver(days[0])
    found = revenue.read()
    assert_same_rows(found.select(*GRAIN, "revenue").collect(), full)
    assert found.agg(F.sum("event_count")).first()[0] == data.events.filter("network = 'GAM'").count()


def test_deliveries_read_only_keys_of_earlier_events(spark, monkeypatch, capsys):
    """What is joined with new prices stays narrow, and without new prices earlier events are not read at all."""
    data = inputs(spark, [event(ts(d, 1), network="GAM", session=s) for d in (12, 13, 14) for s in "AB"], actuals=[actual(ts(12, 5), "a", "100", 7.0)])
    revenue = upkeep.ActualRevenue(spark, tempfile.mkdtemp(prefix="actual-"))
    plain, reads = revenue.entries.overwrite_partitions, {}

    def looked_at(rows, scope):
        capsys.readouterr()
        rows.explain("formatted")
        schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "cpm_sum" in line]
        days = {f.split("delivery=")[1][:10] for f in rows.inputFiles() if "/event_keys/" in f}
        reads[scope[0][0].day] = schemas, days
        plain(rows, scope)

    monkeypatch.setattr(revenue.entries, "overwrite_partitions", looked_at)
    for day in (dt.date(2026, 5, d) for d in (12, 13, 14)):
        prices = data.actuals.filter(F.date_add(F.to_date("timestamp"), 1) == F.lit(day))
        revenue.deliver(day, data.events.filter(F.to_date("ingested_at") == F.lit(day)), prices, data.mapping)
    assert {day: days for day, (_, days) in reads.items()} == {12: {"2026-05-12"}, 13: {"2026-05-12", "2026-05-13"}, 14: {"2026-05-14"}}
    assert all(schemas and not any("adunit" in s or "domain" in s for s in schemas) for schemas, _ in reads.values())
    assert sorted((r.date.day, r.event_count, r.priced_events, r.revenue) for r in revenue.read().collect()) == [
        (d, 2, 1, pytest.approx(0.008)) for d in (12, 13, 14)
    ]


def test_groups_of_blank_and_missing_texts_stay_apart(spark):
    texts = [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None), (None, "abc"), ("", "abc"), ("-", None), (None, "-"), (None, None), ("1:a", None)]
    day = dt.date(2026, 5, 12)
    data = inputs(spark, [event(ts(12, 1), network="GAM", adunit=a, media_type=m) for a, m in texts * 2])
    revenue = upkeep.ActualRevenue(spark, tempfile.mkdtemp(prefix="actual-"))
    revenue.deliver(day, data.events, data.actuals, data.mapping)
    assert_same_rows(revenue.read().select("adunit", "media_type", "event_count").collect(), [(a, m, 2) for a, m in texts])


def test_sketches_merge_over_days_and_deliveries(spark):
    days = [event(ts(d, 1), session=f"s{n % 700}") for d in (10, 11, 13) for n in range(300 * (d - 9))] + [event(ts(10, 2), org="quiet", session=None)]
    events = inputs(spark, days).events
    reach = upkeep.SessionReach(spark, tempfile.mkdtemp(prefix="reach-") + "/t")
    reach.add(events.filter(F.to_date("timestamp") < "2026-05-13"))
    reach.add(events.filter(F.hour("timestamp") == 1))
    found = {(r.date.day, r.organization_id): r.sessions for r in reach.over_days(dt.date(2026, 5, 10), dt.date(2026, 5, 15), 2).collect()}
    exact = {10: 300, 11: 600, 12: 600, 13: 700, 14: 700}
    assert set(found) == {(d, "courtline") for d in exact} | {(10, "quiet"), (11, "quiet")}
    assert all(found[d, "courtline"] == pytest.approx(n, rel=0.05) for d, n in exact.items())
    assert found[10, "quiet"] == 0


def test_rate_card_drift_looks_at_calendar_days(spark):
    """Reports on the 8th, 12th and 13th: the 12th has no row in the three days before it."""
    estimates = [event(ts(d, 1), cpm=1000.0) for d in (8, 12, 13)]
    data = inputs(spark, estimates, reports=[report(8, "Magnite", "courtline", "US", 2.0), report(12, "Magnite", "courtline", "us", 3.0),
                                             report(13, "Magnite", "courtline", "us", 6.0), report(13, "Magnite", "courtline", None, 99.0)])
    rows = {r.date.day: r for r in comparisons.partner_rate_card_drift(data.events, data.partner_reports).collect()}
    assert {d: (r.ratio, r.baseline_ratio, r.drift) for d, r in rows.items()} == {8: (2.0, None, None), 12: (3.0, None, None), 13: (6.0, 3.0, 2.0)}
