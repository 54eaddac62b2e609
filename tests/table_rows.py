"""Test tables and row comparison that several test modules share."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

TABLES = [
    "ad_events",
    "gam_data_transfer",
    "ssp_report",
    "demand_partner_reports",
    "syndication_revenue",
    "line_items_mapping",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_over(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(actual_rows, expected_rows, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Multiset equality of two row lists, floats compared with a tolerance."""
    actual = sorted([tuple(_norm(v) for v in r) for r in actual_rows], key=_sort_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_sort_key)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    raw_a = sorted([tuple(r) for r in actual_rows], key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    raw_e = sorted([tuple(r) for r in expected_rows], key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    for a, e in zip(raw_a, raw_e):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, e)
            elif isinstance(x, list) or isinstance(y, list):
                assert list(x) == list(y), (a, e)
            else:
                assert _norm(x) == _norm(y), (a, e)
