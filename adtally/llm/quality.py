"""Quality rules: rule statistics per text, fixed limits, and an isolation forest over the statistics.

The forest is grown on labelled good documents.  Random splits isolate a
document with unusual statistics after few steps, so a short mean path marks
it as an anomaly.  The threshold comes from labelled rows that the trees have
not seen: it is the score cut with the least cost, where losing a good
document counts ``good_weight`` times as much as keeping a bad one.  At most
``sample`` labelled documents are used (those with the smallest id hash);
every document is scored.

Words are runs without ASCII white space.  Null and empty texts have no words
and fail the fixed limits.  Without any labelled good document, only the fixed
limits decide; a single one both grows the forest and sets its threshold.  Repeated rows get repeated answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, utf8

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
_SPACE_AND_TAILS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one UTF-8 text."""
    words = text.split()
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line and not line.isspace():
            seen.add(line)
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_TAILS)),
        len(text.translate(None, _NOT_SYMBOLS)),
        repeated,
        _words_in_repeats(words),
    )


def _words_in_repeats(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds more than once."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    often = np.zeros(len(windows), dtype=bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(windows)] |= often
    return int(covered.sum())


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def features(stats: np.ndarray) -> np.ndarray:
    """What the forest splits on: the statistics per word, so that length alone is no anomaly."""
    words = np.maximum(stats[:, 0], 1).astype(float)
    return np.column_stack([stats[:, 1] / words, stats[:, 2] / words, np.sqrt(stats[:, 2] / words), stats[:, 4] / words])


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class IsolationForest:
    """Trees as flat arrays; node i's children are ``child[i]`` and ``child[i] + 1``, a leaf has child 0."""

    trees: int = 100
    rows_per_tree: int = 256
    seed: int = 5
    nodes: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    norm: float = 1.0

    def fit(self, x: np.ndarray) -> IsolationForest:
        rng = np.random.default_rng(self.seed)
        size = min(self.rows_per_tree, len(x))
        self.norm = max(_expected_path(size), 1.0)
        limit = math.ceil(math.log2(max(size, 2))) + 2
        self.nodes = [self._grow(x[rng.choice(len(x), size, replace=False)], limit, rng) for _ in range(self.trees)]
        return self

    def _grow(self, x: np.ndarray, limit: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        column, cut, child, path = [0], [0.0], [0], [0.0]
        todo = [(0, x, 0)]
        while todo:
            node, rows, depth = todo.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            open_columns = np.flatnonzero(high > low)
            # The range is widened to both sides, so that values beyond all training rows part from them too.
            path[node] = depth + _expected_path(len(rows))
            if depth >= limit or not len(open_columns) or len(rows) < 2:
                continue
            c = int(rng.choice(open_columns))
            margin = 0.5 * (high[c] - low[c])
            at = rng.uniform(low[c] - margin, high[c] + margin)
            left = rows[:, c] < at
            column[node], cut[node], child[node] = c, at, len(column)
            for part in (rows[left], rows[~left]):
                column.append(0), cut.append(0.0), child.append(0), path.append(float(depth + 1))
                if len(part):
                    todo.append((len(column) - 1, part, depth + 1))
        return np.array(column), np.array(cut), np.array(child), np.array(path)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1]: near 1 for documents that few splits isolate."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for column, cut, child, path in self.nodes:
            at = np.zeros(len(x), dtype=np.int64)
            while (inner := child[at] > 0).any():
                step = child[at] + (x[rows, column[at]] >= cut[at])
                at = np.where(inner, step, at)
            total += path[at]
        return 2.0 ** (-total / max(len(self.nodes), 1) / self.norm)


@dataclass
class QualityModel:
    """A fitted forest and the score above which a document is rejected."""

    forest: IsolationForest | None
    threshold: float

    def reject(self, stats: np.ndarray) -> np.ndarray:
        if self.forest is None or not len(stats):
            return np.zeros(len(stats), dtype=bool)
        return self.forest.score(features(stats)) > self.threshold


def calibrate(stats: np.ndarray, good: np.ndarray, good_weight: float = 10.0, seed: int = 5) -> QualityModel:
    """Grow the forest on half of the good rows and set the threshold on all other labelled rows."""
    usable = ~base_failed(stats[:, 0], stats[:, 4])
    stats, good = stats[usable], good[usable]
    rows = np.flatnonzero(good)
    if not len(rows):
        return QualityModel(None, 1.0)
    rows = np.random.default_rng(seed).permutation(rows)
    forest = IsolationForest(seed=seed).fit(features(stats[rows[::2]]))
    unseen = rows[1::2] if len(rows) > 1 else rows
    rest = np.concatenate([unseen, np.flatnonzero(~good)])
    scores, is_good = forest.score(features(stats[rest])), good[rest]
    order = np.argsort(-scores, kind="stable")
    # Cost of rejecting the first k rows, for every k that does not part equal scores.
    cost = np.concatenate([[0.0], np.cumsum(np.where(is_good[order], good_weight, -1.0))])
    # A threshold that rejects every good row tells nothing apart.
    ends = np.concatenate([[True], np.diff(scores[order]) < 0, [False]])
    k = int(np.flatnonzero(ends)[np.argmin(cost[ends])])
    if k == 0:
        return QualityModel(forest, 1.0)
    below = scores[order[k]] if k < len(order) else 0.0
    return QualityModel(forest, float((scores[order[k - 1]] + below) / 2))


def _statistics_frame(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the statistics of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch.column(0).to_pylist()], dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, rows.T)], [*keep, *STATISTICS])

    part = docs.select(utf8(text).alias("text_bytes"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in part.schema.fields[1:])
    return part.mapInArrow(measure, ", ".join([schema, *(f"{c} bigint" for c in STATISTICS)]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 10_000, good_weight: float = 10.0, seed: int = 5,
    text: str = "text", doc_id: str = "doc_id",
) -> QualityModel:
    """Calibrate on at most ``sample`` labelled documents (``labels``: doc_id, quality 1 or 0)."""
    picked = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("quality").alias("is_good"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(sample)
    )
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(picked), F.col("id") == F.col("labelled_id")
    )
    rows = _statistics_frame(chosen, "text", ["id", "is_good"]).orderBy("id", *STATISTICS).limit(sample).collect()
    table = np.array([[r[c] for c in STATISTICS] for r in rows], dtype=np.int64).reshape(-1, len(STATISTICS))
    return calibrate(table, np.array([r["is_good"] == 1 for r in rows], dtype=bool), good_weight, seed)


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, the statistics, base_failed and kept."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([text_statistics(t) for t in batch.column(1).to_pylist()], dtype=np.int64).reshape(-1, 5)
            failed = base_failed(stats[:, 0], stats[:, 4])
            kept = ~failed & ~model.reject(stats)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, stats.T), pa.array(failed), pa.array(kept)],
                ["doc_id", *STATISTICS, "base_failed", "kept"],
            )

    part = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text_bytes"))
    schema = ", ".join([f"doc_id {dict(part.dtypes)['doc_id']}", *(f"{c} bigint" for c in STATISTICS)])
    return part.mapInArrow(judge, f"{schema}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs``; texts are judged in place, without a join."""
    flag = free_name(docs, "kept")
    names = [*docs.columns, flag]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() if t else b"" for t in batch.column(docs_text).to_pylist()]
            stats = np.array([text_statistics(t) for t in texts], dtype=np.int64).reshape(-1, 5)
            kept = ~base_failed(stats[:, 0], stats[:, 4]) & ~model.reject(stats)
            yield batch.filter(pa.array(kept))

    docs_text = names.index(text)
    return docs.mapInArrow(judge, docs.schema)
