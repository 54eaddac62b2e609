"""Jobs that keep revenue current, compare its states or follow sessions; each takes ``(spark, tables_dir)``.

They work on the same terms as :mod:`adtally.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import conform, reconcile
from adtally.plans import audience, build, comparisons, models, upkeep
from adtally.plans.jobs import RUN_DATE, SPAN_END, SPAN_START, fresh_ledger, inputs_of
from adtally.plans.revisions import FigureHistory
from adtally.session import new_work_dir, removed_staging, use_utc
from adtally.sources import ingest
from adtally.sources.scan import Sources


def late_event_restatement(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Bring the hourly rows of run_date's LOOKBACK up to date with events that came after their hourly runs.

    The ledger starts as the hourly runs left it and sees the events ingested by the end of run_date.
    """
    day = X.as_date(run_date)
    inputs = inputs_of(spark, tables_dir).arrived_before(X.utc_instant(day, 24))
    start, end = X.lookback(day)
    ledger = fresh_ledger(spark)
    ledger.replace_hours(upkeep.rolled_up_in_time(inputs, start, end), [(d, h) for d in X.date_span(start, end) for h in range(24)])
    upkeep.run_late_events(ledger, inputs, day)
    return ledger.read_dates(start, end, hourly_only=True)


def reattributed_ledger(spark: SparkSession, tables_dir: str, mapping: DataFrame) -> DataFrame:
    """The backfilled ledger of the span after a corrected advertiser mapping has been applied to it."""
    ledger = fresh_ledger(spark)
    build.run_backfill(ledger, inputs_of(spark, tables_dir), SPAN_START, SPAN_END)
    upkeep.run_reattribution(ledger, mapping)
    return ledger.read()


def deadline_revenue_revision(
    spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, deadline_hour: int = 10
) -> DataFrame:
    """Each day's revenue per property as known at the next morning's deadline, beside its final figure.

    At the deadline ad-server rows still hold their estimate, because actual prices come later in the day.
    """
    inputs = inputs_of(spark, tables_dir)
    start, end = X.as_date(start), X.as_date(end)
    deadline = F.date_trunc("day", "timestamp") + F.expr(f"INTERVAL {24 + int(deadline_hour)} HOURS")
    known = replace(inputs, events=inputs.events.filter(F.col("ingested_at") < deadline))
    hourly = build.span_hours(known, start, end)
    at_deadline = (
        build.reconciled(known, hourly, start, end, kinds=("partner",), stage=build.stage_pairs)
        .unionByName(build.ssp_rows(inputs, start, end))
        .unionByName(build.syndication_rows(inputs, start, end))
    )
    return comparisons.revenue_revision(at_deadline, build.backfill_frame(inputs, start, end))


def actual_revenue_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-server revenue at actual prices after all daily deliveries of events and prices, taken in one by one.

    A delivery brings the events ingested on its date and the prices of the day before.
    """
    use_utc(spark)
    src = Sources(spark, tables_dir)
    revenue = upkeep.ActualRevenue(spark, new_work_dir(spark, "actual-revenue"))
    with removed_staging():
        events = ingest.split_deliveries(src.events, X.event_date("ingested_at"))
        prices = ingest.split_deliveries(src.actuals, F.date_add(X.event_date("timestamp"), 1))
        for day in ingest.delivery_dates(events, prices):
            revenue.deliver(day, ingest.one_delivery(events, day), ingest.one_delivery(prices, day), src.mapping)
    return revenue.read()


def rolling_session_reach(spark: SparkSession, tables_dir: str, days: int = 7, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Distinct sessions per property over the ``days`` up to each date, from stored daily sketches."""
    use_utc(spark)
    reach = upkeep.SessionReach(spark, new_work_dir(spark, "session-reach"))
    reach.add(Sources(spark, tables_dir).events)
    return reach.over_days(X.as_date(start), X.as_date(end), days)


def partner_rate_card_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against estimated revenue per partner, property and day, and its change against the three days before."""
    inputs = inputs_of(spark, tables_dir)
    return comparisons.partner_rate_card_drift(inputs.events, inputs.partner_reports)


def payer_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of the backfilled ledger by the party that owes it."""
    inputs = inputs_of(spark, tables_dir)
    graded = build.scoped_events(inputs, SPAN_START, SPAN_END, mapping=True)
    return comparisons.payer_daily_revenue(build.backfill_frame(inputs, SPAN_START, SPAN_END), reconcile.greatest_payers(graded))


def page_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views, served ads and revenue of every page, ad-server events at their mean actual price."""
    inputs = inputs_of(spark, tables_dir)
    return comparisons.page_daily_revenue(inputs.events, reconcile.actual_prices(inputs.actuals))


def report_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the daily reports that came in more than one row, each of which the ledger adds up."""
    src = Sources(spark, tables_dir)
    return comparisons.report_repeated_keys(src.ssp, src.syndication, src.partner_reports)


def scheduled_ledger_day(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The ledger after a day of hourly runs that take each source only at the hours when it is due.

    It starts with the hourly rows of the three dates before, from the events ingested by then.
    """
    day = X.as_date(run_date)
    inputs = inputs_of(spark, tables_dir)
    start, before = X.lookback(day)[0], day - dt.timedelta(days=1)
    ledger = fresh_ledger(spark)
    earlier = build.range_rows(inputs.arrived_before(X.utc_instant(day)), start, before)
    ledger.replace_hours(earlier, [(d, h) for d in X.date_span(start, before) for h in range(24)])
    build.run_scheduled_day(ledger, inputs, day)
    return ledger.read()


def ledger_revision_history(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Every version of the daily figures over a sequence of daily runs, each of which sees only what has arrived."""
    inputs = inputs_of(spark, tables_dir)
    start, end = X.as_date(start), X.as_date(end)
    first = X.lookback(start)[0]
    build.validate_inputs(inputs, first, end)
    ledger = fresh_ledger(spark)
    history = FigureHistory(spark, new_work_dir(spark, "figure-history"))
    with removed_staging():
        inputs = build.for_repeated_runs(inputs, first, end, "day")
        for day in X.date_span(start, end):
            build.run_daily_restatement(ledger, inputs.known_on(day), day)
            changed = X.lookback(day)
            history.record(ledger.read_dates(*changed), day, *changed)
    return history.read()


def conformed_ledger(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The ledger of the span from sources brought to one vocabulary.

    Country values without an ISO code are listed beside the ledger, in ``<ledger path>_unknown_countries``.
    """
    inputs = inputs_of(spark, tables_dir)
    codes = conform.country_codes(spark)
    ledger = fresh_ledger(spark)
    conform.unknown_countries(inputs, codes).write.parquet(f"{ledger.path}_unknown_countries")
    build.run_backfill(ledger, conform.conformed(inputs, codes), start, end)
    return ledger.read()


def deadline_revenue_projection(spark: SparkSession, tables_dir: str, start=SPAN_START + dt.timedelta(days=7), end=SPAN_END) -> DataFrame:
    """Each property's actual ad-server revenue, projected at the next morning's deadline, hours before its prices arrive."""
    inputs = inputs_of(spark, tables_dir)
    return models.deadline_projection(inputs.events, inputs.actuals, SPAN_START, X.as_date(start), X.as_date(end))


def ssp_external_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External SSP revenue that in-house SSP events may already carry, per date, property and placement."""
    inputs = inputs_of(spark, tables_dir)
    return comparisons.ssp_external_overlap(inputs.ssp, inputs.events)


def landing_page_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of whole sessions by the page on which they began."""
    inputs = inputs_of(spark, tables_dir)
    return audience.landing_page_revenue(inputs.events, reconcile.actual_prices(inputs.actuals))


def advertiser_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions saw each advertiser's ads how often."""
    inputs = inputs_of(spark, tables_dir)
    return audience.advertiser_reach_frequency(inputs.events, inputs.mapping)
