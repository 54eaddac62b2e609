"""Column expressions and row filters shared by every ledger job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.  Time handling assumes a UTC
session time zone (see :func:`adtally.session.use_utc`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Networks whose revenue the partner reconciliation never touches: the ad
# server (reconciled from its own price transfer) and the in-house SSP (whose
# event-time CPM is already the real price).
AD_SERVER_NETWORK = "GAM"
HOUSE_SSP_NETWORK = "HouseSSP"
PARTNER_EXCLUDED_NETWORKS = (AD_SERVER_NETWORK, HOUSE_SSP_NETWORK)

# SSP site types for inventory that events never see.
EXTERNAL_SITE_TYPES = ("external", "ext_player")

# Days before the run date that daily loads and reconciliation restate.
LOOKBACK_DAYS = 3


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback(run_date: str | dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """The inclusive date range ``[run_date - days, run_date]`` (four dates by default)."""
    end = as_date(run_date)
    return end - dt.timedelta(days=days), end


def date_span(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def utc_instant(day: dt.date, hour: int = 0) -> dt.datetime:
    """Midnight of ``day`` plus ``hour`` hours, as an aware UTC datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(hours=hour)


def event_date(ts: str | Column = "timestamp") -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def event_hour(ts: str | Column = "timestamp") -> Column:
    """UTC hour of day, 0-23, truncated (the ledger's ``rounded_hour``)."""
    return F.hour(_col(ts)).cast("int")


def url_domain(url: str | Column = "url") -> Column:
    """Text before the first ``/``, the whole URL when it has none, NULL for NULL."""
    return F.substring_index(_col(url), "/", 1)


def url_domain_without_scheme(url: str | Column = "url") -> Column:
    """As :func:`url_domain`, after removing a leading ``letters://`` scheme (any case)."""
    return F.substring_index(F.regexp_replace(_col(url), r"^[A-Za-z]+://", ""), "/", 1)


def case_fold(c: str | Column) -> Column:
    """Lower-cased text for case-insensitive keys."""
    return F.lower(_col(c))


def blank_if_null(c: str | Column) -> Column:
    """NULL read as the empty string, as the ledger's revenue update compares keys."""
    return F.coalesce(_col(c), F.lit(""))


def digest(columns: Iterable[str]) -> Column:
    """A 16-byte digest that stands for the values of ``columns``; NULL, '' and texts split differently stay apart."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def cpm_to_revenue(cpm_sum: Column) -> Column:
    """USD from a sum of CPMs (price per thousand impressions)."""
    return cpm_sum / F.lit(1000.0)


def pro_rata_share(amount: Column, weight: Column, total: Column) -> Column:
    """``amount * weight / total`` in doubles; NULL instead of an error when total is 0."""
    return amount * F.try_divide(weight.cast("double"), total.cast("double"))


def in_dates(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date range on a DATE column (pushed down to Parquet); without ``start`` or ``end`` that side is open."""
    if start is None and end is None:
        return _col(c).isNotNull()
    if start is None:
        return _col(c) <= F.lit(end)
    return _col(c) >= F.lit(start) if end is None else _col(c).between(F.lit(start), F.lit(end))


def in_timestamp_dates(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """UTC date of ``ts`` in ``[start, end]``, written as a timestamp range so it reaches the scan."""
    return (_col(ts) >= F.lit(utc_instant(start))) & (
        _col(ts) < F.lit(utc_instant(end + dt.timedelta(days=1)))
    )


def in_hours(ts: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open timestamp range ``[start, end)``."""
    return (_col(ts) >= F.lit(start)) & (_col(ts) < F.lit(end))


def hour_window(
    run_date: str | dt.date, current_hour: int, cross_midnight: bool = False
) -> tuple[dt.datetime, dt.datetime]:
    """The hourly refresh window: hours ``current_hour - 1`` and ``current_hour`` of run_date.

    At hour 0 the window holds hour 0 only, unless ``cross_midnight`` also
    takes hour 23 of the previous day.
    """
    if not 0 <= int(current_hour) <= 23:
        raise ValueError(f"current_hour must be 0-23, got {current_hour}")
    day = as_date(run_date)
    first = int(current_hour) - 1
    if first < 0 and not cross_midnight:
        first = 0
    return utc_instant(day, first), utc_instant(day, int(current_hour) + 1)


def gam_events(network: str | Column = "network") -> Column:
    """Ad-server events: network exactly ``GAM`` (case-sensitive)."""
    return _col(network) == F.lit(AD_SERVER_NETWORK)


def partner_events(
    event: str | Column = "event",
    network: str | Column = "network",
    excluded: Iterable[str] = PARTNER_EXCLUDED_NETWORKS,
) -> Column:
    """Served events on networks paid by demand partners; NULL networks drop out."""
    return (_col(event) == F.lit("served")) & ~_col(network).isin(list(excluded))


def external_inventory(site_type: str | Column = "site_type", site_types: Iterable[str] = EXTERNAL_SITE_TYPES) -> Column:
    """SSP rows for inventory that events never see (exact, case-sensitive)."""
    return _col(site_type).isin(list(site_types))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
