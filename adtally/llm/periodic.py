"""Periodic runs: stretches of words that repeat one after another, and texts without the repeats.

A run is a stretch in which words ``period`` apart are equal, at least
``min_repeats`` periods and ``min_words`` words long, and which no neighbouring
word extends.  Two occurrences of a string form a maximal pair if the words to their
left differ and so do those to their right.  The start of a run and the place
one period later are such a pair, and a maximal pair whose distance is small
against its length is a run as it stands: nothing has to be extended.

The suffixes of a text are sorted, and the intervals of suffixes with a common
prefix are walked from the longest prefix to the shortest.  Each interval lists its places in
order, with the class of the word to their left.  When a child joins, each place of the smaller
side is paired with its nearest neighbours of the other side, if the classes
differ.  Nearest is enough: an occurrence between the two would give the run a
smaller period.  Only prefixes long enough for a run count, and texts in which no such
string occurs twice are settled before any sorting.

Words are runs without ASCII white space.  Null and empty texts have no runs and
an empty rest.  A text is one piece of work, however long.  Repeated rows get
repeated answers, null ids stay null, and an empty table gives an empty result.
Other columns are not looked at, whatever their names.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import parts_by_size, utf8

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def shortest_pair(min_words: int, min_repeats: int) -> int:
    """The least length of the equal strings in a run's maximal pair."""
    return -(-min_words * (min_repeats - 1) // min_repeats)


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the one before (0 for the first)."""
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    order, width = np.argsort(ranks[0], kind="stable"), 1
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[: n - width] = ranks[-1][width:] + 1
        keys = ranks[-1] * np.int64(n + 1) + after
        order = np.argsort(keys, kind="stable")
        rank = np.empty(n, dtype=np.int32)
        rank[order] = np.append(0, np.cumsum(np.diff(keys[order]) > 0))
        ranks.append(rank)
        width *= 2
    shared = np.zeros(n, dtype=np.int64)
    a, b, common = order[:-1], order[1:], shared[1:]
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + common < n)
        same = ranks[level][a[inside] + common[inside]] == ranks[level][b[inside] + common[inside]]
        common[inside[same]] += 1 << level
    return order, shared


def periodic_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a sequence of word numbers, by start and period."""
    if min_repeats < 3:
        raise ValueError("a run needs three periods at least")
    least = shortest_pair(min_words, min_repeats)
    if len(codes) < min_words:
        return []
    order, shared = sorted_suffixes(codes)
    left = [-1, *codes[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def joined(a: list[int], b: list[int], depth: int) -> list[int]:
        """The places of two children of the interval with the given depth, whose maximal pairs are noted."""
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            at = bisect_left(a, place)
            for other in a[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                if left[place] != left[other] and (min_repeats - 1) * period <= depth and depth + period >= min_words:
                    run = min(place, other), depth + period
                    found[run] = min(found.get(run, period), period)
        if len(b) == 1:
            a.insert(bisect_left(a, b[0]), b[0])
            return a
        return sorted(a + b)

    # An interval stays open while suffixes with its prefix follow.
    close = np.append(shared[1:], 0)
    near = np.flatnonzero(np.maximum(shared, close) >= least)
    opened: list[tuple[int, list[int]]] = []
    for place, depth in zip(order[near].tolist(), close[near].tolist()):
        places = [place]
        while opened and opened[-1][0] >= max(depth, least):
            above, others = opened.pop()
            places = joined(others, places, above)
            if above == depth:
                break
        if depth >= least:
            opened.append((depth, places))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts(codes: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """The texts (numbers in ``owner``) in which some string of about ``least`` words occurs twice; a few others may be named."""
    hashes = (codes.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while 2 * width <= least and len(hashes) > width:
        hashes = (hashes[:-width] ^ hashes[:-width] >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) + hashes[width:]
        width *= 2
    if len(codes) < width:
        return owner[:0]
    whole = owner[: len(hashes)] == owner[width - 1 : width - 1 + len(hashes)]
    texts = owner[: len(hashes)][whole]
    keys = (hashes[whole] ^ hashes[whole] >> np.uint64(31)) * np.uint64(0x9FB21C651E98DF25) + texts.astype("u8")
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.unique(texts[order[1:][same]])


def _runs_of_texts(texts: list[bytes], min_words: int, min_repeats: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and remaining words of each text."""
    words = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], dtype=np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    suspects = set(repetitive_texts(codes, owner, shortest_pair(min_words, min_repeats)).tolist())
    for i, own in enumerate(words):
        runs = periodic_runs(codes[ends[i] - sizes[i] : ends[i]], min_words, min_repeats) if i in suspects else []
        if runs:
            again = np.zeros(len(own) + 1, dtype=np.int64)
            for start, length, period in runs:
                again[start + period] += 1
                again[start + length] -= 1
            own = [own[k] for k in np.flatnonzero(np.cumsum(again)[:-1] == 0).tolist()]
        yield runs, b" ".join(own)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per document: doc_id, runs (word numbers, by start and period) and collapsed.

    ``collapsed`` holds the words that no run repeats, joined by one space: of each run the first period stays.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            for part in parts_by_size(batch, "t"):
                found = list(_runs_of_texts(part["t"].to_pylist(), min_words, min_repeats))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(runs, kinds), pa.array([t.decode() for _, t in found], pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    part = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("t"))
    return part.mapInArrow(collapse, f"doc_id bigint, runs {RUNS}, collapsed string")


def periodic_run_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    The run with the greatest length / period counts; of equal ones the first, then the one with the smaller period.
    """
    found = collapse_periodic_runs(docs, text=text, doc_id=doc_id)

    def longer(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    def line(run: Column) -> Column:
        return F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))

    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return found.withColumn("best", F.aggregate("runs", nothing, longer)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
