"""Periodic runs against a search over all periods, on small made-up texts."""

import random

import numpy as np
import pytest

from adtally.llm import periodic


def _all_runs(words, min_words, min_repeats):
    """Stretches by their smallest period: for each period, the maximal stretches in which it holds."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(min_words, min_repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(7)
    for size in range(1, 90):
        yield [rng.choice("ab") for _ in range(size)]
        piece = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        yield [*rng.choices("abc", k=5), *(piece * 20)[:size], *rng.choices("abc", k=9), *(piece * 20)[: size // 2]]
    yield ["a"] * 300
    yield ["a", "b"] * 40 + ["a"] * 40 + ["b", "a"] * 40


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (6, 3), (9, 4), (1, 3)])
def test_runs_equal_a_search_over_all_periods(min_words, min_repeats):
    for words in _texts():
        codes = np.array([ord(w) for w in words])
        assert periodic.periodic_runs(codes, min_words, min_repeats) == _all_runs(words, min_words, min_repeats)


def test_documents_lose_all_periods_but_the_first(spark):
    rng = random.Random(3)
    plain = " ".join(str(rng.random()) for _ in range(60))
    long = " ".join(f"w{i}" for i in range(300_000)) + " end"
    rows = [
        (1, "start " + "left right\n" * 15 + "stop", "r"), (1, "start " + "left right\n" * 15 + "stop", "r"), (2, plain, "r"), (3, None, "r"),
        (4, " \t", "r"), (None, "no " * 23, "r"), (5, "é " * 24, "r"), (6, f"{long} {long}", "r"), (7, f"{long} " * 3, "r"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic.collapse_periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 30, 2)] and found[1].collapsed == "start left right stop"
    assert found[2].runs == [] and found[2].collapsed == plain
    assert (found[3].runs, found[3].collapsed, found[4].collapsed) == ([], "", "")
    assert found[None].runs == [] and len(found[None].collapsed.split()) == 23
    assert [tuple(r) for r in found[5].runs] == [(0, 24, 1)] and found[5].collapsed == "é"
    assert found[6].runs == [] and [tuple(r) for r in found[7].runs] == [(0, 900_003, 300_001)]
    assert found[7].collapsed == long
    report = {r.doc_id: r for r in periodic.periodic_run_report(docs).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 1, 30, 2, 15_000)
    assert (report[3].n_runs, report[3].start, report[3].exponent_milli) == (0, None, None)
    assert periodic.periodic_run_report(docs.limit(0)).count() == 0
