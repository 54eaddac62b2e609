"""Composed ledger runs, as pure DataFrame plans and as runs against a stored ledger.

The pure forms (``*_frame``) return the ledger a run produces without
a stored ledger; reports build on them.  The ``run_*`` forms apply the
same steps to a :class:`~adtally.sources.store.LedgerTable`, replacing only
the partitions each step owns, so every run can be repeated safely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import expressions as X
from adtally.operators import feeds, reconcile, rollup
from adtally.operators import ledger as L
from adtally.session import removed_staging, stage_table, tasks_for
from adtally.sources import validate
from adtally.sources.schemas import DAILY_EVENTS, GRAIN, REQUIRED, SSP_EXTERNAL, SSP_REPORT, SYNDICATION
from adtally.sources.store import LedgerTable, PartitionedTable, hour_slot


@dataclass(frozen=True)
class LedgerInputs:
    """The six source DataFrames a ledger run reads."""

    events: DataFrame
    mapping: DataFrame
    actuals: DataFrame
    ssp: DataFrame
    partner_reports: DataFrame
    syndication: DataFrame

    @classmethod
    def from_sources(cls, sources) -> "LedgerInputs":
        return cls(
            sources.events,
            sources.mapping,
            sources.actuals,
            sources.ssp,
            sources.partner_reports,
            sources.syndication,
        )

    def arrived_before(self, cutoff: dt.datetime) -> "LedgerInputs":
        """The same inputs with only the events ingested before ``cutoff``."""
        return replace(self, events=self.events.filter(F.col("ingested_at") < F.lit(cutoff)))

    def on_dates(self, start: dt.date, end: dt.date) -> "LedgerInputs":
        """The same inputs with only the events of ``[start, end]``, if they are staged by date: other dates are not opened."""
        staged = EVENT_DAY in self.events.columns
        return replace(self, events=self.events.filter(X.in_dates(EVENT_DAY, start, end))) if staged else self

    def known_on(self, day: dt.date) -> "LedgerInputs":
        """What has arrived by the end of ``day``: events ingested by then, prices and reports dated before ``day``."""
        return replace(
            self.arrived_before(X.utc_instant(day, 24)),
            actuals=self.actuals.filter(F.col("timestamp") < F.lit(X.utc_instant(day))),
            ssp=self.ssp.filter(F.col("report_date") < F.lit(day)),
            partner_reports=self.partner_reports.filter(F.col("report_date") < F.lit(day)),
            syndication=self.syndication.filter(F.col("transaction_date") < F.lit(day)),
        )


# The partition column of events staged for a series of runs.
EVENT_DAY = "event_day"


@dataclass(frozen=True)
class Options:
    """Opt-in corrections; the defaults reproduce the ledger's historical figures."""

    cross_midnight: bool = False
    strip_scheme: bool = False
    dedupe_actuals: bool = False
    conserve: bool = False


DEFAULT = Options()

# Reconciliation kinds, applied in this order by a ledger run.
RECONCILIATIONS = ("gam", "partner")

# What an hourly run does, in order; a schedule may leave some steps to certain hours.
REFRESH_HOURS = "hours"
HOURLY_STEPS = (REFRESH_HOURS, *DAILY_EVENTS, *RECONCILIATIONS)

# The hours at which each step's source is due: its arrival and one more, in case it is late.
SOURCE_SCHEDULE = {REFRESH_HOURS: range(24), SSP_EXTERNAL: (8, 9), SYNDICATION: (8, 9), "gam": (16, 17), "partner": (9, 10)}


# --- validation ----------------------------------------------------------------------------


def validate_inputs(inputs: LedgerInputs, start: dt.date, end: dt.date) -> None:
    """Checks run before any write: the mapping is unique, required columns are filled.

    Of each source only the rows dated ``[start, end]`` are checked, which are
    those a run reads, and rows without a time or date.  SSP rows without a
    publisher are no error; they go to quarantine.
    """
    validate.require_unique_mapping(inputs.mapping)
    dated = {
        "ad_events": (inputs.events, "timestamp"),
        "gam_data_transfer": (inputs.actuals, "timestamp"),
        "ssp_report": (inputs.ssp, "report_date"),
        "demand_partner_reports": (inputs.partner_reports, "report_date"),
        "syndication_revenue": (inputs.syndication, "transaction_date"),
    }
    checked = {}
    for name, (rows, column) in dated.items():
        within = X.in_timestamp_dates if column == "timestamp" else X.in_dates
        required = [c for c in REQUIRED[name] if (name, c) != ("ssp_report", "publisher_id")]
        checked[name] = (rows.filter(within(column, start, end) | F.col(column).isNull()), required)
    validate.require_not_null(checked)


def stage_pairs(df: DataFrame) -> DataFrame:
    return stage_table(df, "partner-pairs")


def span_hours(inputs: LedgerInputs, start: dt.date, end: dt.date, opts: Options = DEFAULT) -> DataFrame:
    """The hourly rows of ``[start, end]``, staged: the revenue update and the partner pairs both read them."""
    dealt = scoped_events(inputs, start, end, mapping=True, opts=opts).repartition(tasks_for(inputs.events), *GRAIN)
    return stage_table(rollup.estimated_revenue(dealt), "hourly")


def for_repeated_runs(inputs: LedgerInputs, start: dt.date, end: dt.date, arrival_unit: str, opts: Options = DEFAULT) -> LedgerInputs:
    """The inputs of a series of runs over ``[start, end]``, whose windows overlap: events condensed once and staged by date.

    Each run must see the events that came before a whole ``arrival_unit`` (``hour`` or ``day``).
    """
    within = inputs.events.filter(X.in_timestamp_dates("timestamp", start, end))
    events = rollup.condensed(within, arrival_unit, opts.strip_scheme, tasks_for(inputs.events))
    return replace(inputs, events=stage_table(events.withColumn(EVENT_DAY, X.event_date("timestamp")), "run-events", EVENT_DAY))


# --- pure plans ----------------------------------------------------------------------------


def hourly_rows(inputs: LedgerInputs, run_date, current_hour: int, opts: Options = DEFAULT) -> DataFrame:
    return rollup.hourly_rollup(
        inputs.events,
        inputs.mapping,
        run_date,
        current_hour,
        cross_midnight=opts.cross_midnight,
        strip_scheme=opts.strip_scheme,
    )


def range_rows(inputs: LedgerInputs, start: dt.date, end: dt.date, opts: Options = DEFAULT) -> DataFrame:
    return rollup.range_rollup(
        inputs.events, inputs.mapping, start, end, strip_scheme=opts.strip_scheme
    )


def ssp_rows(inputs: LedgerInputs, start: dt.date, end: dt.date) -> DataFrame:
    return feeds.ssp_external_rows(inputs.ssp, start, end)[0]


def syndication_rows(inputs: LedgerInputs, start: dt.date, end: dt.date) -> DataFrame:
    return feeds.syndication_rows(inputs.syndication, start, end)


def scoped_events(inputs: LedgerInputs, start: dt.date, end: dt.date, mapping: bool, opts: Options = DEFAULT):
    scoped = inputs.events.filter(X.in_timestamp_dates("timestamp", start, end))
    return rollup.with_grain(scoped, inputs.mapping if mapping else None, opts.strip_scheme)


def gam_corrections(
    inputs: LedgerInputs, start: dt.date, end: dt.date, opts: Options = DEFAULT, actuals_range=None
) -> DataFrame:
    """Actual-price corrections for ad-server rows dated ``[start, end]``.

    ``actuals_range`` widens the transfer rows considered (a backfill pairs
    events of one date with actuals of its whole range).
    """
    a_start, a_end = actuals_range or (start, end)
    graded = scoped_events(inputs, start, end, mapping=True, opts=opts).filter(X.gam_events("network"))
    prices = reconcile.actual_prices(inputs.actuals, a_start, a_end)
    return reconcile.gam_revenue_by_grain(graded, prices, opts.dedupe_actuals).select(
        *GRAIN, "revenue"
    )


def partner_corrections(
    inputs: LedgerInputs, ledger_hourly: DataFrame, start: dt.date, end: dt.date, opts: Options = DEFAULT, stage=None
) -> DataFrame:
    """Partner-report corrections for the hourly ledger rows given, dated ``[start, end]``."""
    payers = reconcile.payer_groups(scoped_events(inputs, start, end, mapping=False, opts=opts))
    reports = reconcile.summed_reports(inputs.partner_reports, start, end)
    scoped = ledger_hourly.filter(X.in_dates("date", start, end))
    return reconcile.partner_corrections(scoped, payers, reports, opts.conserve, stage)


def reconciled(
    inputs: LedgerInputs,
    ledger_hourly: DataFrame,
    start: dt.date,
    end: dt.date,
    opts: Options = DEFAULT,
    actuals_range=None,
    kinds=RECONCILIATIONS,
    stage=None,
) -> DataFrame:
    """Hourly ledger rows with GAM and partner revenue applied (rows and counts unchanged).

    The two corrections touch disjoint networks, so one revenue update
    applies both.  ``stage`` materialises intermediate results read more
    than once (runs against a stored ledger pass :func:`stage_table`).
    Rows of other networks and page views are passed on beside the join.
    """
    parts = []
    if "gam" in kinds:
        parts.append((X.gam_events("network"), gam_corrections(inputs, start, end, opts, actuals_range)))
    if "partner" in kinds:
        parts.append((reconcile.partner_paid(), partner_corrections(inputs, ledger_hourly, start, end, opts, stage)))
    reached, corrections = parts[0]
    for condition, more in parts[1:]:
        reached, corrections = reached | condition, corrections.unionByName(more)
    reached = F.coalesce(reached, F.lit(False))
    updated = reconcile.update_revenue(ledger_hourly.filter(reached), corrections)
    return updated.unionByName(ledger_hourly.filter(~reached).select(*updated.columns))


def backfill_frame(inputs: LedgerInputs, start, end, opts: Options = DEFAULT) -> DataFrame:
    """The ledger rebuilt for ``[start, end]`` from all sources; only intermediate results are written."""
    start, end = X.as_date(start), X.as_date(end)
    hourly = span_hours(inputs, start, end, opts)
    return (
        reconciled(inputs, hourly, start, end, opts, stage=stage_pairs)
        .unionByName(ssp_rows(inputs, start, end))
        .unionByName(syndication_rows(inputs, start, end))
    )


def restatement_before_frame(inputs: LedgerInputs, run_date, opts: Options = DEFAULT) -> DataFrame:
    """The ledger a restatement starts from: a backfill of the four prior dates plus run_date's hours."""
    d = X.as_date(run_date)
    prior = backfill_frame(inputs, d - dt.timedelta(days=4), d - dt.timedelta(days=1), opts)
    return prior.unionByName(range_rows(inputs, d, d, opts))


# --- ledger transitions (pure) ------------------------------------------------------------


def refresh_hours(ledger: DataFrame, inputs: LedgerInputs, run_date, current_hour: int, opts: Options = DEFAULT) -> DataFrame:
    """The ledger with the refresh window's two hours rolled up again."""
    rows = hourly_rows(inputs, run_date, current_hour, opts)
    return L.replace_hour_window(ledger, rows, rollup.window_slots(run_date, current_hour, opts.cross_midnight))


def reload_daily(ledger: DataFrame, inputs: LedgerInputs, run_date, kinds=(SSP_EXTERNAL, SYNDICATION)) -> DataFrame:
    """The ledger with run_date's LOOKBACK daily rows loaded again."""
    start, end = X.lookback(run_date)
    dates = X.date_span(start, end)
    out = ledger
    if SSP_EXTERNAL in kinds:
        out = L.replace_daily_window(out, ssp_rows(inputs, start, end), SSP_EXTERNAL, dates)
    if SYNDICATION in kinds:
        out = L.replace_daily_window(out, syndication_rows(inputs, start, end), SYNDICATION, dates)
    return out


def reconcile_window(
    ledger: DataFrame,
    inputs: LedgerInputs,
    start,
    end,
    opts: Options = DEFAULT,
    actuals_range=None,
    kinds=RECONCILIATIONS,
    stage=None,
) -> DataFrame:
    """The revenue update: hourly rows of ``[start, end]`` reconciled, everything else as it was."""
    in_scope = X.in_dates("date", start, end) & F.col("rounded_hour").isNotNull()
    untouched = ledger.filter(~F.coalesce(in_scope, F.lit(False)))
    hourly = ledger.filter(in_scope)
    return untouched.unionByName(reconciled(inputs, hourly, start, end, opts, actuals_range, kinds, stage))


def build_transition(
    ledger: DataFrame,
    inputs: LedgerInputs,
    run_date,
    current_hour: int,
    opts: Options = DEFAULT,
    stage=None,
    steps=HOURLY_STEPS,
    hourly_dates=None,
) -> DataFrame:
    """One hourly run: refresh two hours, reload daily rows, reconcile GAM then partners; or some of these steps.

    ``hourly_dates`` may name the first and last date with hourly rows, so that no others are reconciled.
    """
    if unknown := set(steps) - set(HOURLY_STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}, choose from {HOURLY_STEPS}")
    start, end = X.lookback(run_date)
    out = refresh_hours(ledger, inputs, run_date, current_hour, opts) if REFRESH_HOURS in steps else ledger
    out = reload_daily(out, inputs, run_date, [k for k in DAILY_EVENTS if k in steps])
    kinds = [k for k in RECONCILIATIONS if k in steps]
    return reconcile_window(out, inputs, *(hourly_dates or (start, end)), opts, (start, end), kinds, stage) if kinds else out


def restate_transition(ledger: DataFrame, inputs: LedgerInputs, run_date, opts: Options = DEFAULT, stage=None, hourly_dates=None) -> DataFrame:
    """A restatement: reload run_date's LOOKBACK daily rows and reconcile its hourly rows (of ``hourly_dates``, if others have none)."""
    start, end = X.lookback(run_date)
    return reconcile_window(reload_daily(ledger, inputs, run_date), inputs, *(hourly_dates or (start, end)), opts, (start, end), stage=stage)


# --- runs against a stored ledger ----------------------------------------------------------


def _slot_scope(dates) -> set[tuple[dt.date, str]]:
    return {(d, s) for d in dates for s in [hour_slot(h) for h in range(24)] + list(DAILY_EVENTS)}


def hourly_dates(ledger: LedgerTable, run_date, refreshed=()) -> tuple[dt.date, dt.date] | None:
    """First and last date of run_date's LOOKBACK with hourly rows, stored or about to be (``refreshed``); None without any."""
    dates = set(X.date_span(*X.lookback(run_date)))
    stored = {d for d, slot in ledger.table.existing_partitions("date", dates) if slot not in DAILY_EVENTS}
    found = stored | (dates & set(refreshed))
    return (min(found), max(found)) if found else None


def apply_to_dates(ledger: LedgerTable, dates, transition) -> None:
    """Read the stored rows of ``dates``, apply ``transition``, swap the result in.

    The new content of those dates is staged in full before any partition
    is replaced, so a failure part-way through the computation leaves the
    stored ledger as it was.
    """
    dates = sorted(set(dates))
    current = ledger.read_dates(dates[0], dates[-1]).filter(F.col("date").isin(dates))
    ledger.replace_slots(transition(current), _slot_scope(dates))


def ssp_quarantine(ledger: LedgerTable) -> PartitionedTable:
    """SSP report rows that could not enter the ledger, each with the reason, stored beside it by report date."""
    schema = T.StructType([*SSP_REPORT.fields, T.StructField("reason", T.StringType())])
    return PartitionedTable(ledger.spark, f"{ledger.path}_ssp_quarantine", schema, ["report_date"], "ssp_quarantine")


def quarantine_ssp(ledger: LedgerTable, inputs: LedgerInputs, start: dt.date, end: dt.date) -> None:
    """Replace the quarantined SSP rows dated ``[start, end]``."""
    rows = feeds.ssp_external_rows(inputs.ssp, start, end)[1]
    ssp_quarantine(ledger).overwrite_partitions(rows, [(d,) for d in X.date_span(start, end)])


def run_hourly_rollup(ledger: LedgerTable, inputs: LedgerInputs, run_date, current_hour: int, opts: Options = DEFAULT, validated: bool = False) -> None:
    """Replace the refresh window's two hourly slots.

    Unless the inputs are ``validated``, the events are checked in the same scan that rolls them up, and
    nothing is published if a required column holds a NULL.
    """
    slots = rollup.window_slots(run_date, current_hour, opts.cross_midnight)
    watch = validate.NullWatch()
    if not validated:
        validate.require_unique_mapping(inputs.mapping)
        days = [d for d, _ in slots]
        read = X.in_timestamp_dates("timestamp", min(days), max(days)) | F.col("timestamp").isNull()
        inputs = replace(inputs, events=watch.over("ad_events", inputs.events.filter(read), REQUIRED["ad_events"]))
    ledger.replace_hours(hourly_rows(inputs, run_date, current_hour, opts), slots, watch.check)


def run_daily_loads(ledger: LedgerTable, inputs: LedgerInputs, run_date, kinds=(SSP_EXTERNAL, SYNDICATION)) -> None:
    """Reload the daily SSP and syndication rows of run_date's LOOKBACK."""
    start, end = X.lookback(run_date)
    dates = X.date_span(start, end)
    rows = []
    if SSP_EXTERNAL in kinds:
        quarantine_ssp(ledger, inputs, start, end)
        rows.append(ssp_rows(inputs, start, end))
    if SYNDICATION in kinds:
        rows.append(syndication_rows(inputs, start, end))
    ledger.replace_slots(L.revenue_stream_union(*rows), [(d, k) for d in dates for k in kinds])


@removed_staging()
def run_reconciliation(
    ledger: LedgerTable, inputs: LedgerInputs, start, end, opts: Options = DEFAULT, actuals_range=None, kinds=RECONCILIATIONS
) -> None:
    """Reconcile the stored hourly rows of ``[start, end]`` in place of their estimates."""
    start, end = X.as_date(start), X.as_date(end)
    hourly = ledger.read_dates(start, end, hourly_only=True)
    ledger.rewrite(reconciled(inputs, hourly, start, end, opts, actuals_range, kinds, stage_pairs))


@removed_staging()
def run_ledger_build(
    ledger: LedgerTable,
    inputs: LedgerInputs,
    run_date,
    current_hour: int,
    opts: Options = DEFAULT,
    validated: bool = False,
    steps=HOURLY_STEPS,
) -> None:
    """The hourly run, or some of its ``steps``, written as one staged replacement of the dates it touches."""
    start, end = X.lookback(run_date)
    if not validated:
        validate_inputs(inputs, start, end)
    if SSP_EXTERNAL in steps:
        quarantine_ssp(ledger, inputs, start, end)
    refreshed = {d for d, _ in rollup.window_slots(run_date, current_hour, opts.cross_midnight)}
    dated = hourly_dates(ledger, run_date, refreshed if REFRESH_HOURS in steps else ())
    apply_to_dates(
        ledger, set(X.date_span(start, end)) | refreshed,
        lambda cur: build_transition(cur, inputs, run_date, current_hour, opts, stage_pairs, steps, dated),
    )


@removed_staging()
def run_restatement(ledger: LedgerTable, inputs: LedgerInputs, run_date, opts: Options = DEFAULT, validated: bool = False) -> None:
    """Restate run_date's LOOKBACK after late reports and actuals land."""
    start, end = X.lookback(run_date)
    if not validated:
        validate_inputs(inputs, start, end)
    quarantine_ssp(ledger, inputs, start, end)
    apply_to_dates(ledger, X.date_span(start, end), lambda cur: restate_transition(cur, inputs, run_date, opts, stage_pairs))


def run_backfill(
    ledger: LedgerTable,
    inputs: LedgerInputs,
    start,
    end,
    opts: Options = DEFAULT,
    progress=None,
    dates_per_batch: int = 7,
) -> None:
    """Rebuild ``[start, end]`` batch by batch, replacing only those dates.

    Each batch is exact on its own: hourly rows, daily rows and the partner
    allocation are per date, and actual prices are read for the whole range.
    With a :class:`~adtally.plans.progress.BackfillProgress`, finished dates
    are recorded after their write, and a restart redoes unfinished dates only.
    """
    start, end = X.as_date(start), X.as_date(end)
    validate_inputs(inputs, start, end)
    done = progress.finished() if progress is not None else set()
    todo = [d for d in X.date_span(start, end) if d not in done]
    batches: list[list[dt.date]] = []
    for d in todo:
        if batches and len(batches[-1]) < dates_per_batch and batches[-1][-1] + dt.timedelta(days=1) == d:
            batches[-1].append(d)
        else:
            batches.append([d])
    for batch in batches:
        b_start, b_end = batch[0], batch[-1]
        quarantine_ssp(ledger, inputs, b_start, b_end)
        with removed_staging():
            hourly = span_hours(inputs, b_start, b_end, opts)
            rows = (
                reconciled(inputs, hourly, b_start, b_end, opts, actuals_range=(start, end), stage=stage_pairs)
                .unionByName(ssp_rows(inputs, b_start, b_end))
                .unionByName(syndication_rows(inputs, b_start, b_end))
            )
            ledger.replace_slots(rows, _slot_scope(batch))
        if progress is not None:
            progress.mark(batch)


@removed_staging()
def run_hourly_sequence(ledger: LedgerTable, inputs: LedgerInputs, run_date, opts: Options = DEFAULT) -> None:
    """Replay run_date's hourly runs 0..23 in order; run h sees only events ingested before hour h+1 ends."""
    d = X.as_date(run_date)
    validate_inputs(inputs, *X.lookback(d))
    dated = hourly_dates(ledger, d, [d])
    inputs = for_repeated_runs(inputs, min(dated[0], d - dt.timedelta(days=int(opts.cross_midnight))), d, "hour", opts)
    for h in range(24):
        arrived = inputs.arrived_before(X.utc_instant(d, h + 1))
        run_ledger_build(ledger, arrived, d, h, opts, validated=True)


def steps_due(current_hour: int) -> tuple[str, ...]:
    """The steps of an hourly run whose sources are due at that hour."""
    return tuple(step for step in HOURLY_STEPS if current_hour in SOURCE_SCHEDULE[step])


def run_scheduled_hour(
    ledger: LedgerTable, inputs: LedgerInputs, run_date, current_hour: int, steps=None, opts: Options = DEFAULT, validated: bool = False
) -> None:
    """One hourly run with the given ``steps``, by default those due; a step left out changes nothing."""
    steps = steps_due(current_hour) if steps is None else tuple(steps)
    if steps == (REFRESH_HOURS,):
        run_hourly_rollup(ledger, inputs, run_date, current_hour, opts, validated)  # rewrites two hours, not four dates
    elif steps:
        run_ledger_build(ledger, inputs, run_date, current_hour, opts, validated, steps)


def run_scheduled_day(ledger: LedgerTable, inputs: LedgerInputs, run_date, opts: Options = DEFAULT) -> None:
    """run_date's 24 hourly runs, each with the steps due and the events ingested by its end."""
    d = X.as_date(run_date)
    validate_inputs(inputs, *X.lookback(d))
    for h in range(24):
        run_scheduled_hour(ledger, inputs.arrived_before(X.utc_instant(d, h + 1)), d, h, opts=opts, validated=True)


@removed_staging()
def run_daily_restatement(ledger: LedgerTable, inputs: LedgerInputs, run_date, opts: Options = DEFAULT) -> None:
    """run_date's 24 hours rolled up, then its LOOKBACK restated; the inputs have been validated."""
    d = X.as_date(run_date)
    dated = hourly_dates(ledger, d, [d])

    def transition(current: DataFrame) -> DataFrame:
        refreshed = L.replace_hour_window(current, range_rows(inputs.on_dates(d, d), d, d, opts), [(d, h) for h in range(24)])
        return restate_transition(refreshed, inputs.on_dates(*dated), d, opts, stage_pairs, dated)

    apply_to_dates(ledger, X.date_span(*X.lookback(d)), transition)


@removed_staging()
def run_rolling_restatement(ledger: LedgerTable, inputs: LedgerInputs, start, end, opts: Options = DEFAULT) -> None:
    """Replay the daily schedule: each date's 24 hours rolled up, then its LOOKBACK restated."""
    start, end = X.as_date(start), X.as_date(end)
    first = X.lookback(start)[0]
    validate_inputs(inputs, first, end)
    inputs = for_repeated_runs(inputs, first, end, "day", opts)
    for d in X.date_span(start, end):
        run_daily_restatement(ledger, inputs, d, opts)
