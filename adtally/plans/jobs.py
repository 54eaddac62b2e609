"""Ledger jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the source tables as ``<name>.parquet``.  Jobs that
write keep their tables in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored,
read back lazily.  Parameters default to the scenario the ledger is run
for; every job has a keyword-argument form for other dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import ledger as L
from adtally.operators import reconcile, rollup
from adtally.plans import build, models, reports
from adtally.plans.build import LedgerInputs, Options
from adtally.plans.progress import BackfillProgress
from adtally.session import checkpoint_root, new_work_dir, stage_table, use_utc
from adtally.sources import ingest, validate
from adtally.streaming import gam_match
from adtally.streaming import rollup as stream_rollup
from adtally.sources.scan import Sources
from adtally.sources.schemas import GRAIN as GRAIN_COLUMNS
from adtally.sources.schemas import LEDGER, LEDGER_COLUMNS, SSP_EXTERNAL, SYNDICATION
from adtally.sources.schemas import SOURCES as SOURCE_SCHEMAS
from adtally.sources.store import LedgerTable, PartitionedTable, hour_slot
from pyspark.sql import types as T

# The run the jobs default to, and the span of the event data.
RUN_DATE = dt.date(2026, 5, 16)
CURRENT_HOUR = 9
SPAN_START = dt.date(2026, 5, 4)
SPAN_END = dt.date(2026, 5, 17)


# The ledger at daily grain (hour dropped), as ledger_daily_rollup stores it.
DAILY_LEDGER = T.StructType([f for f in LEDGER.fields if f.name != "rounded_hour"])


def inputs_of(spark: SparkSession, tables_dir: str) -> LedgerInputs:
    use_utc(spark)
    return LedgerInputs.from_sources(Sources(spark, tables_dir))


def fresh_ledger(spark: SparkSession, label: str = "ledger") -> LedgerTable:
    return LedgerTable(spark, new_work_dir(spark, label))


def _slots_of(ledger: LedgerTable, slots: list[tuple[dt.date, int]]) -> DataFrame:
    days = [d for d, _ in slots]
    return ledger.read_dates(min(days), max(days), hourly_only=True).filter(L.in_hour_slots(slots))


# --- hourly rollup -------------------------------------------------------------------------


def hourly_event_rollup(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR, opts: Options = build.DEFAULT
) -> DataFrame:
    """Roll the latest two hours up to ledger grain and replace those hours in a ledger.

    The ledger first receives run_date's daily loads, so the replacement is
    seen to leave the date's NULL-hour rows alone.  Returns the hourly rows
    stored for the two slots.
    """
    inputs = inputs_of(spark, tables_dir)
    ledger = fresh_ledger(spark)
    build.validate_inputs(inputs, *X.lookback(run_date))
    build.run_daily_loads(ledger, inputs, run_date)
    build.run_hourly_rollup(ledger, inputs, run_date, current_hour, opts, validated=True)
    return _slots_of(ledger, rollup.window_slots(run_date, current_hour, opts.cross_midnight))


def hourly_rollup_cross_midnight(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Hourly rollup whose midnight run also refreshes the previous day's hour 23."""
    return hourly_event_rollup(spark, tables_dir, run_date, current_hour, Options(cross_midnight=True))


def hourly_rollup_strip_scheme(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Hourly rollup whose domain ignores a leading URL scheme."""
    return hourly_event_rollup(spark, tables_dir, run_date, current_hour, Options(strip_scheme=True))


# --- daily loads ---------------------------------------------------------------------------


def _daily_load(spark, tables_dir, run_date, kind) -> DataFrame:
    inputs = inputs_of(spark, tables_dir)
    ledger = fresh_ledger(spark)
    build.run_daily_loads(ledger, inputs, run_date, kinds=(kind,))
    start, end = X.lookback(run_date)
    return ledger.read_dates(start, end).filter(F.col("event") == kind)


def ssp_external_load(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """SSP external-inventory rows of run_date's LOOKBACK, as stored in the ledger."""
    return _daily_load(spark, tables_dir, run_date, SSP_EXTERNAL)


def syndication_load(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Syndication rows of run_date's LOOKBACK, as stored in the ledger."""
    return _daily_load(spark, tables_dir, run_date, SYNDICATION)


# --- reconciliation ------------------------------------------------------------------------


def _reconcile_job(spark, tables_dir, run_date, kind, opts) -> DataFrame:
    """Write every hour of the LOOKBACK, reconcile one kind in place with corrections computed once, return the changed rows."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.lookback(run_date)
    ledger = fresh_ledger(spark)
    before = build.range_rows(inputs, start, end, opts)
    ledger.replace_slots(before, [(d, hour_slot(h)) for d in X.date_span(start, end) for h in range(24)])
    stored_before = ledger.read_dates(start, end, hourly_only=True)
    if kind == "gam":
        corrections = build.gam_corrections(inputs, start, end, opts)
    else:
        corrections = build.partner_corrections(inputs, stored_before, start, end, opts, build.stage_pairs)
    corrections = stage_table(corrections.select(*GRAIN_COLUMNS, "revenue"), "corrections")
    ledger.rewrite(reconcile.update_revenue(stored_before, corrections))
    after = ledger.read_dates(start, end, hourly_only=True)
    if kind == "gam":
        return after.filter(X.gam_events("network"))
    # Only the rows the allocation reached.
    return reconcile.corrected_rows(after, corrections).select(*LEDGER_COLUMNS)


def gam_reconciliation(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Ad-server ledger rows of the LOOKBACK with revenue from actual prices."""
    return _reconcile_job(spark, tables_dir, run_date, "gam", build.DEFAULT)


def gam_reconciliation_dedupe(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """As gam_reconciliation, with repeated actuals of one key averaged first."""
    return _reconcile_job(spark, tables_dir, run_date, "gam", Options(dedupe_actuals=True))


def partner_reconciliation(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Ledger rows of the LOOKBACK that received partner-reported revenue."""
    return _reconcile_job(spark, tables_dir, run_date, "partner", build.DEFAULT)


def partner_reconciliation_conserve(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Partner allocation that places each report exactly once."""
    return _reconcile_job(spark, tables_dir, run_date, "partner", Options(conserve=True))


# --- composed runs -------------------------------------------------------------------------


def ledger_build(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, current_hour: int = CURRENT_HOUR, steps=build.HOURLY_STEPS
) -> DataFrame:
    """The hourly ledger run (or some of its steps) from an empty ledger; returns the stored ledger."""
    inputs = inputs_of(spark, tables_dir)
    ledger = fresh_ledger(spark)
    build.run_ledger_build(ledger, inputs, run_date, current_hour, steps=steps)
    return ledger.read()


def ledger_backfill(
    spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, run_id: str | None = None, ledger_path: str | None = None
) -> DataFrame:
    """Rebuild the ledger for ``[start, end]``; returns the stored ledger.

    With the ``ledger_path`` and ``run_id`` of a run that stopped, only its unfinished dates are done.
    """
    inputs = inputs_of(spark, tables_dir)
    ledger = LedgerTable(spark, ledger_path) if ledger_path else fresh_ledger(spark)
    progress = BackfillProgress(spark, ledger.path + "_progress", run_id or "backfill")
    build.run_backfill(ledger, inputs, start, end, progress=progress)
    return ledger.read()


def backfill_ledger(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The backfilled ledger of the span as a plan, for reports."""
    return build.backfill_frame(inputs_of(spark, tables_dir), start, end)


def late_data_restatement(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Restate run_date's LOOKBACK on a stored ledger; returns the ledger afterwards."""
    inputs = inputs_of(spark, tables_dir)
    ledger = restatement_start(spark, inputs, run_date)
    build.run_restatement(ledger, inputs, run_date)
    return ledger.read()


def restatement_start(spark: SparkSession, inputs: LedgerInputs, run_date) -> LedgerTable:
    """A stored ledger as a restatement finds it: the four prior dates backfilled, run_date's hours rolled up."""
    d = X.as_date(run_date)
    ledger = fresh_ledger(spark)
    build.run_backfill(ledger, inputs, d - dt.timedelta(days=4), d - dt.timedelta(days=1))
    ledger.replace_hours(build.range_rows(inputs, d, d), [(d, h) for h in range(24)])
    return ledger


def hourly_run_sequence(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Replay run_date's 24 hourly runs, each seeing only events that had arrived."""
    inputs = inputs_of(spark, tables_dir)
    ledger = fresh_ledger(spark)
    build.run_hourly_sequence(ledger, inputs, run_date)
    return ledger.read()


def rolling_restatement_backfill(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Replay the daily schedule over the span, each day restating its LOOKBACK."""
    inputs = inputs_of(spark, tables_dir)
    ledger = fresh_ledger(spark)
    build.run_rolling_restatement(ledger, inputs, start, end)
    return ledger.read()


# --- reports over the backfilled ledger ----------------------------------------------------


def _ledger_report(fn):
    def job(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
        return fn(backfill_ledger(spark, tables_dir, start, end))

    job.__name__ = fn.__name__
    job.__doc__ = f"{fn.__doc__ or fn.__name__} Over the backfilled ledger of the span."
    return job


daily_revenue_by_property = _ledger_report(reports.daily_revenue_by_property)
network_revenue_share = _ledger_report(reports.network_revenue_share)
advertiser_daily_revenue = _ledger_report(reports.advertiser_daily_revenue)
top_line_items_daily = _ledger_report(reports.top_line_items_daily)
domain_daily_revenue = _ledger_report(reports.domain_daily_revenue)
country_revenue_daily = _ledger_report(reports.country_revenue_daily)
revenue_rollup_grouping_sets = _ledger_report(reports.revenue_rollup_grouping_sets)
ledger_quality_checks = _ledger_report(reports.ledger_quality_checks)
grain_merge_conflicts = _ledger_report(reports.grain_merge_conflicts)
ledger_row_count = _ledger_report(reports.row_counts)


def hourly_revenue_series(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Gap-free hourly revenue per property over the span, with running totals."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.as_date(start), X.as_date(end)
    return reports.hourly_revenue_series(build.backfill_frame(inputs, start, end), inputs.events, start, end)


def ledger_control_totals(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Ledger totals per date and stream against the totals of their sources."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.as_date(start), X.as_date(end)
    ledger = build.backfill_frame(inputs, start, end)
    return reports.ledger_control_totals(ledger, inputs.events, inputs.ssp, inputs.syndication, start, end)


def ledger_daily_rollup(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Compact the backfilled ledger to daily grain and store it partitioned by date."""
    daily = reports.ledger_daily_rollup(backfill_ledger(spark, tables_dir, start, end))
    table = PartitionedTable(spark, new_work_dir(spark, "ledger-daily"), DAILY_LEDGER, ["date"], "daily")
    table.overwrite_partitions(daily)
    return table.read()


def restatement_diff(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Ledger figures a restatement of run_date changed, added or removed."""
    inputs = inputs_of(spark, tables_dir)
    checkpoint_root(spark)
    # Materialise the starting ledger once: both sides of the diff read it.
    before = build.restatement_before_frame(inputs, run_date).checkpoint(eager=True)
    after = build.restate_transition(before, inputs, run_date)
    return reports.restatement_diff(before, after)


def _span_gam_revenue(inputs: LedgerInputs, start: dt.date, end: dt.date) -> DataFrame:
    """Ad-server revenue of the span by grain, staged: reports read it more than once."""
    graded = build.scoped_events(inputs, start, end, mapping=True).filter(X.gam_events("network"))
    prices = reconcile.actual_prices(inputs.actuals, start, end)
    return stage_table(reconcile.gam_revenue_by_grain(graded, prices), "gam-revenue")


def unreconciled_rows(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Hourly rows of the backfilled ledger left at their estimate, with the reason."""
    inputs, start, end = inputs_of(spark, tables_dir), X.as_date(start), X.as_date(end)
    hourly = build.span_hours(inputs, start, end)
    gam = _span_gam_revenue(inputs, start, end)
    partner = build.partner_corrections(inputs, hourly, start, end, stage=build.stage_pairs)
    return reports.unreconciled_rows(hourly, gam, partner)


def partner_allocation_conservation(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """How much of each summed partner report the backfill allocates to ledger rows."""
    inputs, start, end = inputs_of(spark, tables_dir), X.as_date(start), X.as_date(end)
    hourly = build.span_hours(inputs, start, end)
    payers = reconcile.payer_groups(build.scoped_events(inputs, start, end, mapping=False))
    summed = reconcile.summed_reports(inputs.partner_reports, start, end)
    allocations = reconcile.partner_allocations(hourly, payers, summed, stage=build.stage_pairs)
    return reports.partner_allocation_conservation(hourly, allocations, summed)


def partner_report_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed partner report keys that no payer group (any date) can receive."""
    inputs = inputs_of(spark, tables_dir)
    payers = reconcile.payer_groups(rollup.with_grain(inputs.events, None))
    return reports.partner_report_unmatched(reconcile.summed_reports(inputs.partner_reports), payers)


def payer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner-paid event groups (all dates) paid by more than one partner."""
    inputs = inputs_of(spark, tables_dir)
    return reports.payer_conflicts(rollup.with_grain(inputs.events, None))


def _sources_report(fn, *names):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        src = Sources(spark, tables_dir)
        use_utc(spark)
        return fn(*[src.table(n) for n in names])

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


transfer_duplicate_keys = _sources_report(reports.transfer_duplicate_keys, "gam_data_transfer", "ad_events")
estimate_vs_actual_by_line_item = _sources_report(reports.estimate_vs_actual_by_line_item, "ad_events", "gam_data_transfer")
gam_match_coverage = _sources_report(reports.gam_match_coverage, "ad_events", "gam_data_transfer")
mapping_key_check = _sources_report(reports.mapping_key_check, "line_items_mapping")
advertiser_name_variants = _sources_report(reports.advertiser_name_variants, "line_items_mapping")
syndication_total_mismatch = _sources_report(reports.syndication_total_mismatch, "syndication_revenue")
ssp_own_inventory_check = _sources_report(reports.ssp_own_inventory_check, "ssp_report", "ad_events")
event_duplicates = _sources_report(reports.event_duplicates, "ad_events")
late_event_profile = _sources_report(reports.late_event_profile, "ad_events")
ads_per_pageview = _sources_report(reports.ads_per_pageview, "ad_events")
unmapped_line_items = _sources_report(reports.unmapped_line_items, "ad_events", "line_items_mapping")
session_summary = _sources_report(reports.session_summary, "ad_events")
approx_distinct_sessions = _sources_report(reports.approx_distinct_sessions, "ad_events")
approx_cpm_quantiles = _sources_report(reports.approx_cpm_quantiles, "ad_events")
sampled_revenue_estimate = _sources_report(reports.sampled_revenue_estimate, "ad_events")
heavy_hitter_line_items = _sources_report(reports.heavy_hitter_line_items, "ad_events")


def source_arrival_status(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Whether each source has data for run_date and its LOOKBACK."""
    use_utc(spark)
    src = Sources(spark, tables_dir)
    return reports.source_arrival_status(
        {
            "ad_events": (src.events, X.event_date("timestamp")),
            "gam_data_transfer": (src.actuals, X.event_date("timestamp")),
            "ssp_report": (src.ssp, F.col("report_date")),
            "demand_partner_reports": (src.partner_reports, F.col("report_date")),
            "syndication_revenue": (src.syndication, F.col("transaction_date")),
        },
        run_date,
    )


# --- loading and storage -------------------------------------------------------------------


def _ingest_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        tables = ingest.ingest_file(spark, tables_dir, name, new_work_dir(spark, f"ingest-{name}"))
        return tables.table.read().drop(ingest.DELIVERY_DATE)

    job.__name__ = f"{name}_ingest"
    job.__doc__ = f"Load {name} under its declared schema into a date-partitioned table; quarantine rule breakers."
    return job


events_ingest = _ingest_job("ad_events")


def event_delivery_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the events' deliveries one by one, and each of them a second time; every event is stored once per row."""
    use_utc(spark)
    tables = ingest.SourceTables(spark, "ad_events", new_work_dir(spark, "deliveries"))
    ingest.deliver_in_turn(Sources(spark, tables_dir).events, tables, times=2)
    return tables.table.read()


gam_transfer_ingest = _ingest_job("gam_data_transfer")
ssp_report_ingest = _ingest_job("ssp_report")
partner_report_ingest = _ingest_job("demand_partner_reports")
syndication_ingest = _ingest_job("syndication_revenue")


def line_item_mapping_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored advertiser mapping as a whole, refusing repeated ids or NULLs first."""
    mapping = Sources(spark, tables_dir).mapping
    stored = PartitionedTable(spark, new_work_dir(spark, "mapping"), SOURCE_SCHEMAS["line_items_mapping"], [], "mapping")
    validate.require_unique_mapping(mapping)
    stored.replace_all(mapping)
    return stored.read()


def source_table_reload(spark: SparkSession, tables_dir: str, name: str = "ssp_report") -> DataFrame:
    """Truncate and reload the stored copy of one source from its current input, atomically for readers."""
    src = Sources(spark, tables_dir).table(name)
    stored = PartitionedTable(spark, new_work_dir(spark, f"copy-{name}"), SOURCE_SCHEMAS[name], [], "copy")
    stored.replace_all(src.limit(0))  # an earlier, different copy: replaced below
    stored.replace_all(src)
    return stored.read()


def ledger_write_modes(spark: SparkSession, tables_dir: str, mode: str = "append", run_date=RUN_DATE) -> DataFrame:
    """Write syndication rows over a ledger holding SSP rows, by append, replace or fail."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.lookback(run_date)
    ledger = fresh_ledger(spark)
    ledger.write(build.ssp_rows(inputs, start, end), "append")
    try:
        ledger.write(build.syndication_rows(inputs, start, end), mode)
    except FileExistsError:
        if mode != "fail":
            raise
    return ledger.read()


# Ad-hoc report run when no statement is given: revenue and volume per date and kind.
DEFAULT_LEDGER_QUERY = """
SELECT date, event, sum(revenue) AS revenue, sum(event_count) AS event_count, count(*) AS ledger_rows
FROM ledger
WHERE date BETWEEN :start AND :end
GROUP BY date, event
"""


def parameterized_ledger_query(
    spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LEDGER_QUERY, params: dict | None = None, ledger_path: str | None = None,
    start=SPAN_START, end=SPAN_END,
) -> DataFrame:
    """Run caller SQL with named ``:markers`` over the ledger and the source tables (as views).

    The ledger is the stored one at ``ledger_path``; without a path it is built for the span.
    """
    inputs = inputs_of(spark, tables_dir)
    views = {
        "ledger": LedgerTable(spark, ledger_path).read() if ledger_path else build.backfill_frame(inputs, start, end),
        "ad_events": inputs.events,
        "line_items_mapping": inputs.mapping,
        "gam_data_transfer": inputs.actuals,
        "ssp_report": inputs.ssp,
        "demand_partner_reports": inputs.partner_reports,
        "syndication_revenue": inputs.syndication,
    }
    return run_query(spark, views, sql, params if params is not None else {"start": X.as_date(start), "end": X.as_date(end)})


def run_query(spark: SparkSession, views: dict[str, DataFrame], sql: str, params: dict) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql`` with named parameters bound."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params)


def event_retention_purge(spark: SparkSession, tables_dir: str, as_of=dt.date(2026, 5, 17), retention_days: int = 60) -> DataFrame:
    """Store events by date, then drop the date partitions older than the retention window."""
    use_utc(spark)
    tables = ingest.ingest_file(spark, tables_dir, "ad_events", new_work_dir(spark, "events"))
    cutoff = X.as_date(as_of) - dt.timedelta(days=retention_days - 1)
    ingest.purge_before(tables.table, cutoff)
    return tables.table.read().drop("event_date", ingest.DELIVERY_DATE)


# --- streaming -----------------------------------------------------------------------------

LATE_EVENTS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("dropped_events", T.LongType()),
        T.StructField("dropped_revenue", T.DoubleType()),
        T.StructField("max_delay_seconds", T.LongType()),
    ]
)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _table_pattern(tables_dir: str, name: str) -> str:
    """A pattern for one table's path: Spark streams a plain path only if it is a folder, a pattern also if it is a file."""
    return f"{tables_dir}/{name}.parque[t]"


def streaming_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ad events into hourly ledger rows (late arrivals to a side output); returns the ledger."""
    inputs = inputs_of(spark, tables_dir)
    work = new_work_dir(spark, "stream-rollup")
    ledger = LedgerTable(spark, f"{work}/ledger")
    events = stream_rollup.event_stream(spark, _table_pattern(tables_dir, "ad_events"))
    _await(stream_rollup.start_hourly_rollup(events, inputs.mapping, ledger, f"{work}/dropped", f"{work}/checkpoints"))
    return ledger.read()


def streaming_late_event_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ad events and count, per event hour, those too late for the streaming rollup."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-late")
    table = PartitionedTable(spark, f"{work}/late_events", LATE_EVENTS, [], "late")
    events = stream_rollup.event_stream(spark, _table_pattern(tables_dir, "ad_events"))
    _await([stream_rollup.start_late_event_monitor(events, table, f"{work}/checkpoint")])
    return table.read()


def streaming_gam_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the GAM event and price-transfer streams within one hour; one priced row per event."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-gam")
    events = stream_rollup.event_stream(spark, _table_pattern(tables_dir, "ad_events"))
    transfers = gam_match.transfer_stream(spark, _table_pattern(tables_dir, "gam_data_transfer"))
    pairs_path, events_path = f"{work}/pairs", f"{work}/events"
    _await(gam_match.start_gam_match(events, transfers, pairs_path, events_path, f"{work}/checkpoints"))
    stored_events = spark.read.schema(SOURCE_SCHEMAS["ad_events"]).parquet(events_path)
    stored_pairs = spark.read.schema(gam_match.PAIR_SCHEMA).parquet(pairs_path)
    late = gam_match.late_pairs(stored_events, Sources(spark, tables_dir).actuals)
    return gam_match.priced_events(stored_events, stored_pairs.unionByName(late))


# --- learned estimates ---------------------------------------------------------------------

HOLDOUT_START = dt.date(2026, 5, 16)


def actual_cpm_model(spark: SparkSession, tables_dir: str, holdout_start=HOLDOUT_START) -> DataFrame:
    """Predicted actual CPM for every GAM event, trained on priced events before the hold-out dates."""
    use_utc(spark)
    src = Sources(spark, tables_dir)
    return models.actual_cpm_model(src.events, src.actuals, X.as_date(holdout_start))


def partner_revenue_nowcast(spark: SparkSession, tables_dir: str, train_before=HOLDOUT_START) -> DataFrame:
    """Partner-reported revenue predicted from event estimates, with the report where it has arrived."""
    use_utc(spark)
    src = Sources(spark, tables_dir)
    return models.partner_revenue_nowcast(src.events, src.partner_reports, X.as_date(train_before))


def revenue_anomaly_flags(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Property-hours of the backfilled ledger whose revenue departs sharply from the usual level."""
    return models.revenue_anomaly_flags(stage_table(hourly_revenue_series(spark, tables_dir, start, end), "revenue-series"))


def ledger_freshness(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per date of the backfilled span: revenue at estimate versus backed by actual or reported figures."""
    inputs, start, end = inputs_of(spark, tables_dir), X.as_date(start), X.as_date(end)
    hourly = build.span_hours(inputs, start, end)
    gam = _span_gam_revenue(inputs, start, end)
    partner = build.partner_corrections(inputs, hourly, start, end, stage=build.stage_pairs)
    daily = build.ssp_rows(inputs, start, end).unionByName(build.syndication_rows(inputs, start, end))
    reconciled = reconcile.update_revenue(hourly, gam.select(*GRAIN_COLUMNS, "revenue").unionByName(partner))
    return reports.ledger_freshness(reconciled, daily, gam, partner)
