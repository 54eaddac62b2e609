"""Ledger-level transforms: appends, window replacements and counts, as ``ledger -> ledger``.

Stored tables apply the result by replacing whole partitions
(:mod:`adtally.sources.store`); these functions say *what* the ledger
becomes, independent of how it is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.sources.schemas import LEDGER_COLUMNS


def append_rows(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... SELECT``: rows added as they are, without deduplication."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(rows.select(*LEDGER_COLUMNS))


def revenue_stream_union(*streams: DataFrame) -> DataFrame:
    """Hourly, SSP and syndication rows as one ledger (``UNION ALL``)."""
    out = streams[0].select(*LEDGER_COLUMNS)
    for more in streams[1:]:
        out = out.unionByName(more.select(*LEDGER_COLUMNS))
    return out


def hour_slot_key(date: Column, hour: Column) -> Column:
    """``YYYY-MM-DD/H`` text naming an hourly slot (NULL for daily rows)."""
    return F.concat(date.cast("string"), F.lit("/"), hour.cast("string"))


def in_hour_slots(slots: Iterable[tuple[dt.date, int]]) -> Column:
    """Rows of the given (date, hour) slots, as one flat ``IN`` list; NULL-hour rows never match."""
    keys = sorted({f"{d.isoformat()}/{int(h)}" for d, h in slots})
    return hour_slot_key(F.col("date"), F.col("rounded_hour")).isin(keys)


def in_daily_kind(event: str, dates: Iterable[dt.date]) -> Column:
    """Daily rows of one revenue kind on the given dates."""
    return (F.col("event") == F.lit(event)) & F.col("rounded_hour").isNull() & F.col("date").isin(list(dates))


def replace_where(ledger: DataFrame, scope: Column, rows: DataFrame) -> DataFrame:
    """Delete the rows in ``scope`` and insert ``rows``.

    ``scope`` may be NULL for some rows (a NULL hour compared with a number);
    those rows are kept, so a date's daily rows survive an hourly refresh.
    """
    kept = ledger.filter(~F.coalesce(scope, F.lit(False)))
    return append_rows(kept, rows)


def replace_hour_window(ledger: DataFrame, rows: DataFrame, slots: Iterable[tuple[dt.date, int]]) -> DataFrame:
    """Replace the hourly slots of a refresh window; other hours and daily rows stay."""
    return replace_where(ledger, in_hour_slots(list(slots)), rows)


def replace_daily_window(ledger: DataFrame, rows: DataFrame, event: str, dates: Iterable[dt.date]) -> DataFrame:
    """Replace one daily revenue kind on the given dates, even where ``rows`` has none for a date."""
    return replace_where(ledger, in_daily_kind(event, list(dates)), rows)


def row_counts(ledger: DataFrame) -> DataFrame:
    """Rows per event kind plus a total row (event NULL), in one grouping-sets aggregate."""
    return (
        ledger.rollup("event")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.col("event"), F.col("row_count").cast("bigint"))
    )
