"""Hourly rollup of ad events to ledger grain with estimated revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.sources.schemas import GRAIN, LEDGER_COLUMNS


# In condensed events, how many events a row stands for.
EVENTS = "events"


def condensed(events: DataFrame, arrival_unit: str, strip_scheme: bool = False, tasks: int | None = None) -> DataFrame:
    """Events that no ledger run can tell apart summed into one row, for runs that read the same events again and again.

    The columns stay those of events, with their number added: ``timestamp`` is cut to the hour, ``ingested_at`` to the
    ``arrival_unit`` (runs must see what came before a whole such unit), ``url`` to the domain, and ``cpm`` is the sum.
    With ``tasks``, events are dealt over that many tasks before they are grouped.  Only ad-server events keep their session, by which they are priced, and only partner-paid ones their payer.
    """
    ad_server, partner = X.gam_events("network"), X.partner_events("event", "network")
    kept = {
        "timestamp": F.date_trunc("hour", "timestamp"),
        "ingested_at": F.date_trunc(arrival_unit, "ingested_at"),
        "url": X.url_domain_without_scheme("url") if strip_scheme else X.url_domain("url"),
        "sessionid": F.when(ad_server, X.case_fold("sessionid")),
        "paying_entity": F.when(partner, F.col("paying_entity")),
    }
    columns = [c for c in events.columns if c != "cpm"]
    rows = events.select(*[kept.get(c, F.col(c)).alias(c) for c in columns], "cpm")
    if tasks:
        rows = rows.repartition(tasks, *columns)
    return rows.groupBy(*columns).agg(F.sum("cpm").alias("cpm"), F.count(F.lit(1)).alias(EVENTS))


def advertiser_lookup(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``advertiser`` by a left join of the line item on the mapping.

    Unmapped and NULL line items give a NULL advertiser.  The mapping is a
    small ad-ops lookup, so Spark broadcasts it by its size and the event side
    is not shuffled; a mapping that outgrows the threshold gets a shuffle join.
    """
    lookup = mapping.select(F.col("line_item_id").alias("_mapped_line_item"), F.col("advertiser"))
    return events.join(lookup, events["line_item"] == F.col("_mapped_line_item"), "left").drop("_mapped_line_item")


def with_grain(
    events: DataFrame, mapping: DataFrame | None, strip_scheme: bool = False,
) -> DataFrame:
    """Events with the derived grain columns: date, rounded_hour, domain and advertiser.

    Without a mapping the advertiser is left out (payer groups do not use it).
    """
    domain = X.url_domain_without_scheme("url") if strip_scheme else X.url_domain("url")
    derived = events.withColumns(
        {
            "date": X.event_date("timestamp"),
            "rounded_hour": X.event_hour("timestamp"),
            "domain": domain,
        }
    )
    return derived if mapping is None else advertiser_lookup(derived, mapping)


def estimated_revenue(graded: DataFrame) -> DataFrame:
    """One ledger row per grain group: ``revenue = sum(cpm) / 1000``, ``event_count = rows``.

    Every event counts, repeated ones and all event types included.  The
    aggregate runs partial-then-final, so a hot group is combined map-side
    before the shuffle.
    """
    events = F.sum(EVENTS) if EVENTS in graded.columns else F.count(F.lit(1))
    return (
        graded.groupBy(*GRAIN)
        .agg(
            X.cpm_to_revenue(F.sum("cpm")).alias("revenue"),
            events.alias("event_count"),
        )
        .select(*LEDGER_COLUMNS)
    )


def events_in_window(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events with ``start <= timestamp < end``; the range reaches the Parquet scan."""
    return events.filter(X.in_hours("timestamp", start, end))


def hourly_rollup(
    events: DataFrame,
    mapping: DataFrame,
    run_date,
    current_hour: int,
    *,
    cross_midnight: bool = False,
    strip_scheme: bool = False,
) -> DataFrame:
    """Ledger rows for hours ``current_hour - 1`` and ``current_hour`` of ``run_date``."""
    start, end = X.hour_window(run_date, current_hour, cross_midnight)
    scoped = events_in_window(events, start, end)
    return estimated_revenue(with_grain(scoped, mapping, strip_scheme))


def range_rollup(
    events: DataFrame,
    mapping: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    strip_scheme: bool = False,
) -> DataFrame:
    """Ledger rows for every hour of the dates ``start`` to ``end`` (backfill)."""
    scoped = events.filter(X.in_timestamp_dates("timestamp", start, end))
    return estimated_revenue(with_grain(scoped, mapping, strip_scheme))


def window_slots(run_date, current_hour: int, cross_midnight: bool = False) -> list[tuple[dt.date, int]]:
    """The (date, hour) ledger slots an hourly refresh replaces."""
    start, end = X.hour_window(run_date, current_hour, cross_midnight)
    slots = []
    t = start
    while t < end:
        slots.append((t.date(), t.hour))
        t += dt.timedelta(hours=1)
    return slots
