"""Source deliveries: late rows add to earlier days, a redelivery replaces only itself. All rows are made up."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adtally.sources import ingest as loading
from adtally.sources.ingest import SourceTables, ingest, ingest_file
from adtally.sources.schemas import AD_EVENTS


def _events(spark, rows):
    full = [
        (time, "served", "courtline", "slot", "banner", "GAM", cpm, "s", url, None, "rtb", "open", None, "NL", seen)
        for time, seen, url, cpm in rows
    ]
    schema = AD_EVENTS.__class__([f.__class__(f.name, f.dataType, True) for f in AD_EVENTS.fields])
    return spark.createDataFrame(full, schema)


def at(day, hour=12):
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)


def test_deliveries_keep_each_other_and_replace_themselves(spark):
    tables = SourceTables(spark, "ad_events", tempfile.mkdtemp(prefix="deliveries-"))
    first = _events(spark, [(at(4), at(4), "a", 1.0), (at(4), at(4), "a", 1.0), (at(4), at(4), "bad", None)])
    late = _events(spark, [(at(4), at(5), "late", 2.0), (at(5), at(5), "b", 3.0)])
    urls = lambda table: sorted(r.url for r in table.read().collect())
    for delivery in (first, late, first, late):
        ingest(delivery, "ad_events", tables)
    assert urls(tables.table) == ["a", "a", "b", "late"]
    assert urls(tables.quarantine) == ["bad"]
    ingest(first.filter("cpm is not null"), "ad_events", tables)
    assert urls(tables.quarantine) == [] and len(urls(tables.table)) == 4
    ingest(late.drop("cpm"), "ad_events", tables)
    assert tables.table.read().filter(F.col("url") == "late").first()["cpm"] == 0.0


def test_repeated_deliveries_are_split_once_and_stored_once(spark, monkeypatch):
    tables = SourceTables(spark, "ad_events", tempfile.mkdtemp(prefix="deliveries-"))
    rows = _events(spark, [(at(4), at(4), "a", 1.0), (at(4), at(5), "late", 2.0), (at(5), at(5), "bad", None)])
    taken, split = [], loading.split_deliveries
    monkeypatch.setattr(loading, "ingest", lambda raw, *to: (taken.append(raw.count()), ingest(raw, *to)))
    monkeypatch.setattr(loading, "split_deliveries", lambda *args: (taken.append("split"), split(*args))[1])
    loading.deliver_in_turn(rows, tables, times=2)
    assert taken == ["split", 1, 2, 1, 2]
    assert sorted(r.url for r in tables.table.read().collect()) == ["a", "late"] and tables.quarantine.read().count() == 1


def test_measures_that_a_file_lacks_are_zero(spark):
    folder = tempfile.mkdtemp(prefix="partial-")
    report = spark.createDataFrame([(dt.date(2026, 5, 4), "pub", "display", 3)], "report_date date, publisher_id string, placement_type string, impressions bigint")
    report.write.parquet(f"{folder}/ssp_report.parquet")
    tables = ingest_file(spark, folder, "ssp_report", f"{folder}/stored")
    assert [(r.impressions, r.revenue_usd) for r in tables.table.read().collect()] == [(3, 0.0)]
    assert tables.quarantine.is_empty()
