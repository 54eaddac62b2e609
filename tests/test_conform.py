"""One vocabulary for all sources, on small made-up rows."""

import datetime as dt
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from adtally.operators import conform
from adtally.plans import build
from adtally.sources.store import LedgerTable

from frames import event, inputs, report, ts
from table_rows import assert_same_rows

RUN = dt.date(2026, 5, 16)


def sources(spark):
    return inputs(
        spark,
        [event(ts(16, 1), event="page_view", org="Courtline Media", country="usa"), event(ts(16, 1), event="SERVED", org="courtline", country="Us"),
         event(ts(16, 2), event="click_out", org=" courtline", country="United States", payer="MAGNITE"), event(ts(16, 2), country=None)],
        ssp=[(RUN, "FanBench Network", "Display", "EXTERNAL", "DEU", 5, 2.0), (RUN, "pitchwire", "video", "own_site", "??", 5, 2.0)],
        reports=[report(16, "Magnite", "COURTLINE", "USA", 3.0)],
        syndication=[(RUN, "Yahoo", "Courtline Media", 1, 1.0, 0.0, 1.0)],
    )


def test_codes_are_the_iso_list(spark):
    codes = {r.code: r.alpha2 for r in conform.country_codes(spark).collect()}
    assert len(codes) == 2 * 249 and set(map(len, codes)) == {2, 3}
    assert {c: codes[c] for c in ("DE", "DEU", "GBR", "US")} == {"DE": "DE", "DEU": "DE", "GBR": "GB", "US": "US"}


def test_values_take_one_spelling(spark):
    codes = conform.country_codes(spark)
    found = conform.conformed(sources(spark), codes)
    rows = sorted(map(tuple, found.events.select("event", "organization_id", F.coalesce("country", F.lit("-")), "paying_entity").collect()))
    assert rows == [("click_out", " courtline", "-", "magnite"), ("pageView", "courtline", "US", "magnite"), ("served", "courtline", "-", "magnite"), ("served", "courtline", "US", "magnite")]
    assert sorted(r[1:5] for r in found.ssp.collect()) == [("fanbench", "banner", "external", "DE"), ("pitchwire", "video", "own_site", None)]
    assert found.partner_reports.select("partner_name", "property_code", "geo").collect() == [("magnite", "courtline", "US")]
    assert found.syndication.select("partner_name", "content_property").collect() == [("Yahoo", "courtline")]
    assert sorted(map(tuple, conform.unknown_countries(sources(spark), codes).collect())) == [("events", "United States", 1), ("ssp", "??", 1)]


def test_case_changes_nothing_in_the_ledger(spark):
    codes, plain = conform.country_codes(spark), sources(spark)
    loud = replace(
        plain,
        events=plain.events.withColumns({c: F.upper(c) for c in ("organization_id", "country", "paying_entity")}),
        ssp=plain.ssp.withColumns({c: F.upper(c) for c in ("publisher_id", "placement_type", "site_type", "country_code")}),
        partner_reports=plain.partner_reports.withColumns({c: F.upper(c) for c in ("partner_name", "property_code", "geo")}),
        syndication=plain.syndication.withColumn("content_property", F.upper("content_property")),
    )
    states = []
    for data in (plain, loud):
        ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="conformed-") + "/t")
        build.run_backfill(ledger, conform.conformed(data, codes), RUN, RUN)
        states.append(ledger.read().collect())
    assert_same_rows(*states)
    assert sum(r.event_count for r in states[0] if r.rounded_hour is not None) == 4
    # The report finds its event under the common names.
    assert any(r.event == "served" and r.country == "US" and r.revenue == 3.0 for r in states[0])
