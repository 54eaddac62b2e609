"""Repeated substrings: cut every byte that lies in a string of SPAN bytes found in more than one place.

Equal suffixes are brought together by a distributed merge sort that knows
common prefixes.  A suffix travels as its distinguishing part: its first bytes and a
64-bit digest of all SPAN bytes.  Each block of documents sorts the suffixes it
has to offer, equal ones once, and sends them as front-coded runs:
per suffix the length of the prefix shared with the one before, and the rest.
Runs go to ranges of the global order, cut at quantiles of a sample of beginnings; a
beginning so common that it fills several ranges is spread over them by digest.
A loser tree merges the runs of a range; it keeps for every waiting suffix how much it
shares with the last winner and compares only what lies behind that.

Most suffixes never travel.  The SPAN-byte window at every position is labelled with the
smallest hash of the shorter strings in it, so equal windows have equal
labels and a label that occurs once rules its windows out.  Windows that follow each other
with one label make a run of text; a whole run that is found again, by its 64-bit
digest, is repeated throughout.  Only the windows of runs that share a label but not all of their text are sorted,
which are those around the ends of repeated passages.

Strings are judged on the input, never across documents, and overlapping
occurrences count.  Null texts count as empty; texts under SPAN bytes are
never cut.  Rows that repeat are documents of their own, so long ones lose all
of their text.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import text_blocks, utf8
from adtally.session import stage_table

SPAN = 200
LABEL = 96  # bytes of the strings whose smallest hash labels a window
HEAD = 8  # bytes of a suffix that travel as they are
WIDTH = HEAD + 8  # with the digest that stands for all SPAN bytes
PIECE = 1 << 20  # longer texts are hashed piece by piece
WINDOW, RUN, SEARCHED = range(3)  # what a block is told: a repeated window, a repeated run, a run to look for repeated windows in
SAMPLE_EVERY = 64  # runs of windows per beginning that the ranges are cut by
MAX_RANGES = 1 << 16
_SPREAD = SPAN - LABEL + 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    if not _POWERS:
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(PIECE + SPAN + 1, factor, dtype="u8")
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values occur in ``wanted``, which ascends."""
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _signed(x: np.ndarray) -> np.ndarray:
    """Unsigned numbers as signed ones in the same order."""
    return (x ^ np.uint64(1 << 63)).view("i8")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Piece:
    """The hashes of one piece of a text: windows, labels and runs of windows with one label."""

    def __init__(self, data: np.ndarray):
        powers, inverses = _powers()
        self.data, self.windows = data, len(data) - SPAN + 1
        self.sums = np.zeros(len(data) + 1, dtype="u8")
        np.cumsum((data.astype("u8") + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])
        self.hashes = short = _mix((self.sums[LABEL:] - self.sums[:-LABEL]) * inverses[: len(data) - LABEL + 1])
        width = 1
        while 2 * width <= _SPREAD:
            short = np.minimum(short[:-width], short[width:])
            width *= 2
        gap = _SPREAD - width
        labels = np.minimum(short[: self.windows], short[gap : gap + self.windows])
        self.first = np.concatenate([[0], np.flatnonzero(labels[1:] != labels[:-1]) + 1])
        self.count = np.diff(np.append(self.first, self.windows))
        self.labels = labels[self.first].view("i8")
        size = self.count + SPAN - 1
        text = (self.sums[self.first + size] - self.sums[self.first]) * inverses[self.first]
        self.runs = _mix(text + size.astype("u8") * _INVERSE).view("i8")

    @cached_property
    def again(self) -> np.ndarray:
        """Which runs may hold equal windows themselves: those whose first window and last have the label in different places."""
        near, last = np.arange(_SPREAD), self.first + self.count - 1
        left = self.first + self.hashes[self.first[:, None] + near].argmin(axis=1)
        right = last + _SPREAD - 1 - self.hashes[last[:, None] + near[::-1]].argmin(axis=1)
        return left != right

    def places(self, runs: np.ndarray) -> np.ndarray:
        """The places of all windows in the runs with the given numbers, which ascend."""
        first, count = self.first[runs], self.count[runs]
        return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())

    def heads(self, at: np.ndarray) -> np.ndarray:
        """The first HEAD bytes of the windows at the given places, as numbers that sort alike."""
        out = np.zeros(len(at), dtype="u8")
        for k in range(HEAD):
            out = out << np.uint64(8) | self.data[at + k].astype("u8")
        return out

    def sampled_heads(self) -> pa.Array:
        """The beginnings of a few runs, picked by label, and null for the others."""
        left_out = self.labels % SAMPLE_EVERY != 0
        heads = np.zeros(len(left_out), dtype="i8")
        heads[~left_out] = _signed(self.heads(self.first[~left_out]))
        return pa.array(heads, mask=left_out)

    def digests(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows at the given places."""
        return _mix((self.sums[at + SPAN] - self.sums[at]) * _powers()[1][at]).view("i8")


def pieces(text: bytes) -> Iterator[tuple[int, Piece]]:
    """(offset, piece) so that every window lies in exactly one piece."""
    data = np.frombuffer(text, "u1")
    for at in range(0, len(data) - SPAN + 1, PIECE):
        yield at, Piece(data[at : at + PIECE + SPAN - 1])


def distinct_suffixes(heads: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct suffixes as rows of WIDTH bytes, and which of them came more than once."""
    order = np.lexsort((digests, heads))
    heads, digests = heads[order], digests[order]
    new = np.ones(len(heads), dtype=bool)
    new[1:] = (heads[1:] != heads[:-1]) | (digests[1:] != digests[:-1])
    first = np.flatnonzero(new)
    table = np.stack([heads[first], digests[first]], axis=1).astype(">u8").view("u1").reshape(-1, WIDTH)
    return table, np.diff(np.append(first, len(heads))) > 1


def front_code(table: np.ndarray) -> tuple[bytes, bytes]:
    """Shared prefix lengths and the rests, one after another, of sorted distinct rows."""
    shared = np.zeros(len(table), dtype="u1")
    shared[1:] = (table[1:] != table[:-1]).argmax(axis=1)
    return shared.tobytes(), table[np.arange(WIDTH) >= shared[:, None]].tobytes()


def read_run(shared: list[int], rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each with what it shares with the one before."""
    last, at = b"", 0
    for n in shared:
        end = at + WIDTH - n
        last = last[:n] + rest[at:end]
        at = end
        yield last, n


def _shared_from(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, which is at least ``known``."""
    if a[known:] == b[known:]:
        return len(a)
    low, high = known, len(a) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """(run, string, prefix shared with the string before) of all strings in ascending order, by a loser tree.

    Each waiting string carries its common prefix with the last winner.  Of two
    strings the one that shares more is smaller; only at equal lengths are
    bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    done = (None, 0)
    heads = [next(r, done) for r in runs] + [done] * (size - len(runs))
    text, shared = [h[0] for h in heads], [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared prefix becomes the one with the winner."""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = _shared_from(text[a], text[b], shared[a])
        winner, loser = (a, b) if n == WIDTH or text[a][n] < text[b][n] else (b, a)
        shared[loser] = n
        return winner, loser

    def first(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1) if size > 1 else 0
    while text[winner] is not None:
        yield winner, text[winner], shared[winner]
        text[winner], shared[winner] = next(runs[winner], done)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _label_rows(docs: DataFrame) -> DataFrame:
    """A row per run of windows: label, run, block, again, and for a sample of them head."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [(b, p) for b, t in zip(part["block"].to_pylist(), part["t"].to_pylist()) for _, p in pieces(t)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([p.labels for _, p in found])),
                            pa.array(np.concatenate([p.runs for _, p in found])),
                            pa.array(np.repeat([b for b, _ in found], [len(p.runs) for _, p in found]).astype(np.int32)),
                            pa.array(np.concatenate([p.again for _, p in found])),
                            pa.concat_arrays([p.sampled_heads() for _, p in found]),
                        ],
                        ["label", "run", "block", "again", "head"],
                    )

    return docs.select("block", "t").mapInArrow(label, "label bigint, run bigint, block int, again boolean, head bigint")


def _suspects(rows: DataFrame) -> DataFrame:
    """Per block and run with a repeated label: is the whole run repeated, and must its windows be sorted?"""
    labels = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.max("again").alias("any_again"), F.min("run").alias("low"), F.max("run").alias("high")
    ).filter("n > 1 or any_again").select("label", (F.col("any_again") | (F.col("low") != F.col("high"))).alias("mixed"))
    near = rows.join(labels, "label")
    runs = near.groupBy("label", "run").agg(F.count(F.lit(1)).alias("n"), F.min("block").alias("sender"))
    alone = runs.withColumnsRenamed({"label": "l", "run": "r"})
    return (
        near.groupBy("label", "run", "block").agg(F.max("mixed").alias("mixed"))
        .join(alone, (F.col("label") == F.col("l")) & (F.col("run") == F.col("r")))
        .select("block", "run", (F.col("n") > 1).alias("repeated"), (F.col("mixed") & (F.col("block") == F.col("sender"))).alias("sorted"))
    )


def _range_cuts(rows: DataFrame, ranges: int) -> np.ndarray:
    """The beginnings at which the ranges of the sorted order meet; very common ones come up repeatedly."""
    steps = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("head", steps, 10 * ranges)).first()[0] if steps else None
    return np.array(cuts or [], dtype="i8")


def range_of(heads: np.ndarray, digests: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The range of each suffix; ascends with (head, digest)."""
    first, last = np.searchsorted(cuts, _signed(heads), "left"), np.searchsorted(cuts, _signed(heads), "right")
    return first + ((digests >> np.uint64(32)) * (last - first + 1).astype("u8") >> np.uint64(32)).astype(np.int64)


def _send_runs(texts: pa.Table, suspects: pa.Table, cuts: np.ndarray) -> Iterator[dict]:
    """The block's front-coded runs, one per range; equal suffixes share a range."""
    wanted = np.unique(suspects["run"].to_numpy())
    heads, digests = [], []
    for text in texts["t"].to_pylist() if len(wanted) else ():
        for _, piece in pieces(text):
            at = np.flatnonzero(_among(piece.runs, wanted))
            if len(at):
                places = piece.places(at)
                heads.append(piece.heads(places))
                digests.append(piece.digests(places).view("u8"))
    if not heads:
        return
    table, twice = distinct_suffixes(np.concatenate(heads), np.concatenate(digests))
    heads, digests = table.view(">u8").astype("u8").T
    bucket = range_of(heads, digests, cuts)
    for k in np.unique(bucket):
        mine = bucket == k
        shared, rest = front_code(table[mine])
        yield {"bucket": int(k), "block": texts["block"][0].as_py(), "shared": shared, "rest": rest, "twice": twice[mine].tobytes()}


def _merge_bucket(group: pa.Table) -> pa.Table:
    """Digests of the suffixes that more than one place has, for each block that sent them."""
    rows = group.to_pylist()
    hits = [bytearray(r["twice"]) for r in rows]
    found: list[list[bytes]] = [[] for _ in rows]
    at = [-1] * len(rows)
    same: list[int] = []
    last = b""

    def settle() -> None:
        """Report the last string to all that sent it, if it has more than one place."""
        if len(same) > 1 or same and hits[same[0]][at[same[0]]]:
            for run in same:
                found[run].append(last[HEAD:])

    for run, text, shared in merge_runs([read_run(list(r["shared"]), r["rest"]) for r in rows]):
        if shared < WIDTH:
            settle()
            same, last = [], text
        at[run] += 1
        same.append(run)
    settle()
    keys = [np.frombuffer(b"".join(f), ">i8").astype(np.int64) for f in found]
    return pa.table({
        "block": pa.array(np.repeat([r["block"] for r in rows], [len(k) for k in keys]).astype(np.int32)),
        "key": np.concatenate(keys), "kind": np.full(sum(map(len, keys)), WINDOW, dtype=np.int32),
    })


def repeated_spans(text: bytes, runs: np.ndarray, searched: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Rows (start, end) of the maximal repeated stretches, given repeated runs, runs to search and repeated windows (all ascending)."""
    covered = np.zeros(len(text) + 1, dtype=np.int32)
    for at, piece in pieces(text):
        hit = np.repeat(_among(piece.runs, runs), piece.count)
        partly = np.flatnonzero(_among(piece.runs, searched)) if len(windows) else ()
        if len(partly):
            places = piece.places(partly)
            hit[places] |= _among(piece.digests(places), windows)
        starts = np.flatnonzero(hit) + at
        covered[starts] += 1
        covered[starts + SPAN] -= 1
    inside = np.cumsum(covered)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def _cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
    keys, kinds = answers["key"].to_numpy(), answers["kind"].to_numpy()
    runs, searched, windows = (np.unique(keys[kinds == kind]) for kind in (RUN, SEARCHED, WINDOW))
    removed, kept = [], []
    for text in texts["t"].to_pylist():
        spans = repeated_spans(text, runs, searched, windows) if len(keys) and len(text) >= SPAN else np.zeros((0, 2), np.int64)
        removed.append([{"start": a, "end": b} for a, b in spans.tolist()])
        edges = [0, *spans.ravel().tolist(), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({
        "doc_id": texts["doc_id"], "n_bytes": pa.array([len(t) for t in texts["t"].to_pylist()], pa.int64()),
        "removed": pa.array(removed, spans_type), "kept": pa.array(kept, pa.binary()),
    })


def remove_repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_bytes, removed (spans of the UTF-8 bytes) and kept (the bytes that stay)."""
    blocks = text_blocks(docs, text)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        utf8(text).alias("t"),
        F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).cast("int").alias("block"),
    )
    labels = stage_table(_label_rows(rows), "text-labels")
    suspects = stage_table(_suspects(labels.drop("head")), "suspect-runs")
    cuts = _range_cuts(labels, min(2 * blocks, MAX_RANGES))

    def send(texts: pa.Table, found: pa.Table) -> pa.Table:
        kinds = [("bucket", pa.int32()), ("block", pa.int32()), *((c, pa.binary()) for c in ("shared", "rest", "twice"))]
        return pa.Table.from_pylist(list(_send_runs(texts, found, cuts)), schema=pa.schema(kinds))

    # Both times whole rows are grouped, so that Spark deals the texts once and reads them twice.
    sent = rows.groupBy("block").cogroup(suspects.filter("sorted").groupBy("block")).applyInArrow(
        send, "bucket int, block int, shared binary, rest binary, twice binary"
    )
    windows = sent.groupBy("bucket").applyInArrow(_merge_bucket, "block int, key bigint, kind int")
    # A run that occurs once was sorted by its own block, so only there can single windows be repeated.
    kind = F.when(F.col("repeated"), RUN).otherwise(SEARCHED)
    runs = suspects.filter("repeated or sorted").select("block", F.col("run").alias("key"), kind.alias("kind"))
    return rows.groupBy("block").cogroup(windows.unionByName(runs).groupBy("block")).applyInArrow(
        _cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
