"""The ledger's building blocks as runnable jobs over whole tables.

Each job applies one operator - a scan, filter, join, aggregate, scalar
expression or ledger write - to the full source tables with the ledger's
default parameters, calling the same function the composed runs call.
They let a data team inspect one step in isolation.  Jobs with ``start`` and
``end`` cover every date found in the tables unless these are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import expressions as X
from adtally.operators import feeds, reconcile, rollup
from adtally.operators import ledger as L
from adtally.plans import build
from adtally.plans.jobs import RUN_DATE, CURRENT_HOUR, fresh_ledger, inputs_of
from adtally.session import new_work_dir, use_utc
from adtally.sources import ingest, validate
from adtally.sources.scan import Sources
from adtally.sources.schemas import GRAIN, REQUIRED, SOURCES, SSP_EXTERNAL, SYNDICATION
from adtally.sources.store import LedgerTable, PartitionedTable


def _span(inputs: build.LedgerInputs, start=None, end=None) -> tuple[dt.date, dt.date]:
    """``start`` and ``end``; one that is None is the first or last date found in the dated tables."""
    if start is None or end is None:
        times = [rows.select(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")) for rows in (inputs.events, inputs.actuals)]
        found = times[0].unionByName(times[1]).select(X.event_date("lo").alias("lo"), X.event_date("hi").alias("hi"))
        for rows, day in ((inputs.ssp, "report_date"), (inputs.partner_reports, "report_date"), (inputs.syndication, "transaction_date")):
            found = found.unionByName(rows.select(F.min(day).alias("lo"), F.max(day).alias("hi")))
        first, last = found.agg(F.min("lo"), F.max("hi")).first()
        # Tables without any date give no rows, whatever the span.
        start, end = start or first or end or RUN_DATE, end or last or start or RUN_DATE
    return X.as_date(start), X.as_date(end)


# --- scans, tables and constraints ---------------------------------------------------------


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table read under its declared schema (never inferred)."""
    return Sources(spark, tables_dir).events


STORED = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("partitioned_by", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def table_create(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the five dated source tables and the ledger if absent, seed empty ones, list them with row counts."""
    use_utc(spark)
    root = root or new_work_dir(spark, "tables")
    src = Sources(spark, tables_dir)
    out = []
    for name in ingest.INGEST:
        tables = ingest.SourceTables(spark, name, root)
        if tables.table.is_empty():
            ingest.ingest(src.table(name), name, tables)
        out.append(
            tables.table.read()
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table"),
                F.lit(len(tables.table.schema.fields)).alias("columns"),
                F.lit(",".join(tables.table.partition_by)).alias("partitioned_by"),
                "rows",
            )
        )
    mapping = PartitionedTable(spark, f"{root}/line_items_mapping", SOURCES["line_items_mapping"], [], "mapping")
    if mapping.is_empty():
        mapping.replace_all(src.mapping)
    ledger = LedgerTable(spark, f"{root}/ledger")
    for stored, name, parts in [(mapping.read(), "line_items_mapping", ""), (ledger.read(), "ssot", "date,slot")]:
        out.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(len(stored.columns)).alias("columns"), F.lit(parts).alias("partitioned_by"), "rows"
            )
        )
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result.select([F.col(f.name).cast(f.dataType) for f in STORED.fields])


def table_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate and reload the stored copy of every source; returns the reloaded event copy."""
    src = Sources(spark, tables_dir)
    root = new_work_dir(spark, "reload")
    copies = {}
    for name in SOURCES:
        copies[name] = PartitionedTable(spark, f"{root}/{name}", SOURCES[name], [], "copy")
        copies[name].replace_all(src.table(name))
    return copies["ad_events"].read()


def schema_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in every required column of every source (0 everywhere means the load may proceed)."""
    src = Sources(spark, tables_dir)
    parts = [validate.null_counts(src.table(name), REQUIRED[name]).withColumn("table", F.lit(name)) for name in SOURCES]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.select("table", "column", "null_rows")


# --- ledger writes -------------------------------------------------------------------------


def ledger_append(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Append the LOOKBACK's hourly, SSP and syndication rows to an empty ledger."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.lookback(run_date)
    ledger = fresh_ledger(spark)
    for rows in (build.range_rows(inputs, start, end), build.ssp_rows(inputs, start, end), build.syndication_rows(inputs, start, end)):
        ledger.write(rows, "append")
    return ledger.read()


def replace_hour_window(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """A ledger holding run_date's daily rows and all its hours, after the two-hour refresh."""
    inputs = inputs_of(spark, tables_dir)
    day = X.as_date(run_date)
    ledger = fresh_ledger(spark)
    build.run_daily_loads(ledger, inputs, day)
    ledger.replace_hours(build.range_rows(inputs, day, day), [(day, h) for h in range(24)])
    build.run_hourly_rollup(ledger, inputs, day, current_hour)
    return ledger.read()


def _replace_daily(spark, tables_dir, run_date, kind) -> DataFrame:
    inputs = inputs_of(spark, tables_dir)
    day = X.as_date(run_date)
    ledger = fresh_ledger(spark)
    ledger.replace_hours(build.range_rows(inputs, day, day), [(day, h) for h in range(24)])
    build.run_daily_loads(ledger, inputs, day, kinds=(kind,))
    build.run_daily_loads(ledger, inputs, day, kinds=(kind,))  # a second load replaces, never adds
    return ledger.read()


def replace_ssp_window(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """A ledger after loading the LOOKBACK's SSP rows twice: each row once, hourly rows untouched."""
    return _replace_daily(spark, tables_dir, run_date, SSP_EXTERNAL)


def replace_syndication_window(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """A ledger after loading the LOOKBACK's syndication rows twice."""
    return _replace_daily(spark, tables_dir, run_date, SYNDICATION)


def update_revenue(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Every hourly ledger row of the LOOKBACK after both revenue updates (all rows kept)."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.lookback(run_date)
    return build.reconciled(inputs, build.span_hours(inputs, start, end), start, end, stage=build.stage_pairs)


# --- filters and projections ---------------------------------------------------------------


def hour_window_filter(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR) -> DataFrame:
    start, end = X.hour_window(run_date, current_hour)
    return rollup.events_in_window(inputs_of(spark, tables_dir).events, start, end)


def lookback_filter(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    start, end = X.lookback(run_date)
    return inputs_of(spark, tables_dir).events.filter(X.in_timestamp_dates("timestamp", start, end))


def gam_event_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs_of(spark, tables_dir).events.filter(X.gam_events("network"))


def partner_event_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs_of(spark, tables_dir).events.filter(X.partner_events("event", "network"))


def external_inventory_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs_of(spark, tables_dir).ssp.filter(X.external_inventory("site_type"))


def ledger_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SSP external and syndication row mapped onto ledger columns (all dates)."""
    inputs = inputs_of(spark, tables_dir)
    ssp, _ = feeds.ssp_external_rows(inputs.ssp, None, None)
    return ssp.unionByName(feeds.syndication_rows(inputs.syndication, None, None))


# --- joins ---------------------------------------------------------------------------------


def advertiser_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = inputs_of(spark, tables_dir)
    return rollup.advertiser_lookup(inputs.events, inputs.mapping)


def impression_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GAM event with the actual price of its impression key (NULL when unpaired)."""
    inputs = inputs_of(spark, tables_dir)
    gam = inputs.events.filter(X.gam_events("network"))
    return reconcile.pair_with_prices(gam, reconcile.actual_prices(inputs.actuals))


def _span_parts(spark, tables_dir, start, end):
    inputs = inputs_of(spark, tables_dir)
    start, end = _span(inputs, start, end)
    hourly = build.span_hours(inputs, start, end)
    payers = reconcile.payer_groups(build.scoped_events(inputs, start, end, mapping=False))
    summed = reconcile.summed_reports(inputs.partner_reports, start, end)
    return hourly, payers, summed


def _span_corrections(spark, tables_dir, start, end):
    inputs = inputs_of(spark, tables_dir)
    start, end = _span(inputs, start, end)
    hourly = build.span_hours(inputs, start, end)
    partner = build.partner_corrections(inputs, hourly, start, end, stage=build.stage_pairs)
    return hourly, build.gam_corrections(inputs, start, end).unionByName(partner)


def payer_recovery_join(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hourly ledger rows of the span paired with the payer groups they match."""
    hourly, payers, _ = _span_parts(spark, tables_dir, start, end)
    return reconcile.ledger_payer_pairs(hourly, payers)


def partner_report_join(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Ledger-payer pairs of the span that meet a summed partner report."""
    hourly, payers, summed = _span_parts(spark, tables_dir, start, end)
    return reconcile.pairs_with_reports(reconcile.ledger_payer_pairs(hourly, payers), summed)


def group_total_join(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Report-matched pairs with their allocation denominator and allocated revenue."""
    hourly, payers, summed = _span_parts(spark, tables_dir, start, end)
    return reconcile.partner_allocations(hourly, payers, summed, stage=build.stage_pairs)


def unreconciled_passthrough(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hourly rows of the span that neither reconciliation touches; they keep their estimate."""
    hourly, corrections = _span_corrections(spark, tables_dir, start, end)
    return reconcile.unreconciled(hourly, corrections)


def grain_match(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hourly rows of the span matched to a correction on the ledger key, with the new revenue."""
    hourly, corrections = _span_corrections(spark, tables_dir, start, end)
    return reconcile.corrected_rows(hourly, corrections)


# --- aggregates ----------------------------------------------------------------------------


def estimated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events (every date) rolled up to grain with estimated revenue."""
    inputs = inputs_of(spark, tables_dir)
    return rollup.estimated_revenue(rollup.with_grain(inputs.events, inputs.mapping))


def actual_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at actual prices per grain group of all GAM events, with whether any event paired."""
    inputs = inputs_of(spark, tables_dir)
    graded = rollup.with_grain(inputs.events, inputs.mapping)
    return reconcile.gam_revenue_by_grain(graded.filter(X.gam_events("network")), reconcile.actual_prices(inputs.actuals))


def paying_entity_by_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer groups of all served partner events (greatest payer per group)."""
    return reconcile.payer_groups(rollup.with_grain(inputs_of(spark, tables_dir).events, None))


def partner_impression_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Allocation denominators of the span: events per date, property, country and payer, reported or not."""
    hourly, payers, _ = _span_parts(spark, tables_dir, start, end)
    return reconcile.allocation_totals(reconcile.ledger_payer_pairs(hourly, payers))


def revenue_stream_union(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hourly, SSP and syndication rows of the span as one ledger, without deduplication."""
    inputs = inputs_of(spark, tables_dir)
    start, end = _span(inputs, start, end)
    return L.revenue_stream_union(
        build.range_rows(inputs, start, end),
        build.ssp_rows(inputs, start, end),
        build.syndication_rows(inputs, start, end),
    )


# --- scalar expressions --------------------------------------------------------------------


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs_of(spark, tables_dir).events.select("timestamp", X.event_date("timestamp").alias("date"))


def event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs_of(spark, tables_dir).events.select("timestamp", X.event_hour("timestamp").alias("rounded_hour"))


def date_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report date with the first date of the LOOKBACK it closes."""
    reports = inputs_of(spark, tables_dir).ssp
    return reports.select("report_date", F.date_sub("report_date", X.LOOKBACK_DAYS).alias("lookback_start"))


def url_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = inputs_of(spark, tables_dir).events
    return events.select("url", X.url_domain("url").alias("domain"), X.url_domain_without_scheme("url").alias("domain_without_scheme"))


def case_fold_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = inputs_of(spark, tables_dir).events
    return events.select("sessionid", X.case_fold("sessionid").alias("session_key"), "country", X.case_fold("country").alias("geo_key"))


def coalesce_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per GAM event, the price it contributes (actual sum, else its own CPM) and its NULL-as-'' keys."""
    paired = impression_match(spark, tables_dir)
    return paired.select(
        "timestamp",
        "sessionid",
        "line_item",
        "cpm",
        F.coalesce("price_sum", "cpm").alias("contribution"),
        *[X.blank_if_null(c).alias(f"{c}_key") for c in ("adunit", "media_type", "country")],
    )


def cpm_to_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = inputs_of(spark, tables_dir).events
    return events.select("cpm", X.cpm_to_revenue(F.col("cpm")).alias("revenue"))


def pro_rata_share(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The allocation arithmetic of the span: report revenue x event_count / total per pair."""
    alloc = group_total_join(spark, tables_dir, start, end)
    return alloc.select(*GRAIN, "report_revenue", "event_count", "total", "revenue")
