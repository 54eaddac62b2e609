"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts of up to ``ORDER`` bytes.  A byte's
probability comes from the longest context that has seen it.  A context that
has not seen it is left with an escape probability, which is the number of
different bytes seen there against their count, and the bytes it has seen are
excluded from the shorter contexts.  Past the empty context all remaining byte
values are equally likely.  A text's score is the log10 probability of its
bytes and of its end.

The trie is never in one place.  Documents are dealt into blocks; each block
sends its distinct (context, byte) pairs and words once, sorted and packed into
one row per receiving task.  Tasks that each own
the contexts with certain last three bytes add up the counts, work out the
probabilities and return them to the blocks that asked.  Only the counts of
contexts of up to two bytes, at most 2**24 numbers, are broadcast.

Words of the base score are runs without ASCII white space, with A-Z in lower
case, and one end per text; they are matched by 64-bit hash.  Null and empty
texts are a lone end.  Repeated rows get repeated answers.  Without training
texts every byte value is equally likely.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import text_blocks, utf8
from adtally.session import stage_table

ORDER = 5
SHARED_ORDER = 2
END = 0xFF  # no UTF-8 text holds this byte
BLOCK_BYTES = 16 << 20
_CHUNK = 1 << 19
_WORD = -(1 << 63)  # word keys are negative, pair keys are not


def pair_keys(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all (context, byte) pairs, and where each text's begin.

    The context's last byte is the highest byte of the key, the predicted
    byte the lowest.
    """
    gap = bytes([END]) * order
    data = np.frombuffer(gap + gap.join(texts) + gap, "u1")
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    n = len(data) - order
    keys = data[order : order + n].astype(np.int64)
    for k in range(1, order + 1):
        keys |= data[order - k : order - k + n].astype(np.int64) << (8 * (order + 1 - k))
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    if order > 1:
        # Between two texts only the first end mark is predicted.
        use = np.ones(n, dtype=bool)
        ends = starts + np.arange(len(texts)) * (order - 1) + sizes
        for k in range(order - 1):
            use[ends + k] = False
        keys = keys[use]
    return keys, starts


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def _count(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts."""
    codes, found = pd.factorize(keys)
    return found, np.bincount(codes, weights, len(found)).astype(np.int64)


def _word_key(word: bytes) -> int:
    return _WORD | xxhash.xxh64_intdigest(word) & ~_WORD


def words(text: bytes) -> list[bytes]:
    """The words of a text and its end, which is no word that a text can hold."""
    return [*text.lower().split(), b" "]


def pair_scores(keys: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray], order: int = ORDER) -> np.ndarray:
    """log10 probability of each pair; ``counts`` are those of training, zero for pairs only asked for.

    ``keys`` are distinct and complete for the contexts that share their last
    SHARED_ORDER + 1 bytes; ``short`` holds all pairs of SHARED_ORDER bytes of
    context with their counts.
    """
    symbol = keys & 0xFF
    score = np.zeros(len(keys))
    done = np.zeros(len(keys), dtype=bool)
    short_keys, short_counts = short
    # Excluded so far, for the next shorter context: the bytes that the longer one has seen.
    longer = None
    for j in range(order, -1, -1):
        if j > SHARED_ORDER:
            base, base_counts, wanted = keys, counts, keys
        else:
            base, base_counts, wanted = short_keys, short_counts, keys >> 8 * (order - SHARED_ORDER) & ~0xFF | symbol
        width = order if j > SHARED_ORDER else SHARED_ORDER
        level = (base >> 8 * (width + 1 - j) << 8 if j else np.zeros_like(base)) | base & 0xFF
        nodes, node_counts = _count(level, base_counts)
        rank = np.argsort(nodes)
        nodes, node_counts = nodes[rank], node_counts[rank]
        total = _group_sums(nodes >> 8, node_counts, node_counts > 0)
        asked = (wanted >> 8 * (width + 1 - j) << 8 if j else np.zeros_like(wanted)) | symbol
        own = _look_up(nodes, node_counts, asked)
        n, kinds = (_look_up(total[0], t, asked >> 8) for t in total[1:])
        if longer is not None:
            # Of the longer context's bytes: what they count here, and how many they are.
            long_nodes, long_counts = longer
            parents = _parent(long_nodes, j)
            here = _look_up(nodes, node_counts, parents)
            gone = _group_sums(long_nodes >> 8, np.where(long_counts > 0, here, 0), long_counts > 0)
            context = _asked_context(keys, j + 1, order)
            n = n - _look_up(gone[0], gone[1], context)
            kinds = kinds - _look_up(gone[0], gone[2], context)
        found = ~done & (own > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            score[found] += np.log10(own[found] / (n + kinds)[found])
            escape = ~done & ~found & (n > 0)
            # A context that has seen every byte value left needs no escape, and none is asked for.
            score[escape] += np.log10(np.maximum(kinds[escape], 1) / (n + np.maximum(kinds, 1))[escape])
        done |= found
        longer = nodes, node_counts
    left = 256 - int((longer[1] > 0).sum())
    score[~done] -= np.log10(max(left, 1))
    return score


def _asked_context(keys: np.ndarray, j: int, order: int) -> np.ndarray:
    return keys >> 8 * (order + 1 - j) if j else np.zeros_like(keys)


def _parent(nodes: np.ndarray, j: int) -> np.ndarray:
    """The (context, byte) nodes one context byte shorter, of ``j`` bytes of context."""
    return (nodes >> 16 << 8 if j else np.zeros_like(nodes)) | nodes & 0xFF


def _group_sums(groups: np.ndarray, values: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct groups in ascending order, the sum of values and the number of seen rows in each; groups come sorted."""
    if not len(groups):
        return groups, values, values
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    return groups[first], np.add.reduceat(values, first), np.add.reduceat(seen.astype(np.int64), first)


def _look_up(sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values by key, zero where the key is missing."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, values[at], 0)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, first all their lowest bytes, then the next: the high ones, mostly alike, compress well."""
    return values.view("u1").reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as packed differences."""
    return _pack(np.diff(keys, prepend=np.int64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<i8"))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The task that owns each key: pairs go by the last three bytes of their context, words by their hash."""
    owned = np.where(keys >= 0, keys >> 8 * (ORDER - SHARED_ORDER), keys >> 32).view("u8")
    return ((owned * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def _short_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all (two-byte context, byte) pairs of the training texts: at most 2**24 rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 24, dtype=np.int64)
        for batch in batches:
            for part in _chunks(batch.column(0).to_pylist()):
                found, n = _count(pair_keys(part, SHARED_ORDER)[0])
                total[found] += n
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[keys])], ["key", "n"])

    parts = docs.filter(~F.col("held_out")).select("t").mapInArrow(count, "key bigint, n bigint")
    table = parts.groupBy("key").agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    return table["key"].to_numpy(np.int64), table["n"].to_numpy(np.int64)


def _block_keys(group: pa.Table, shards: int) -> pa.Table:
    """A block's distinct pairs and words with their training counts, one row per shard."""
    block, texts, held = group["block"][0].as_py(), group["t"].to_pylist(), group["held_out"].to_pylist()
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    known: Counter[bytes] = Counter()
    for use in (False, True):
        for part in _chunks([t for t, h in zip(texts, held) if h == use]):
            found, n = _count(pair_keys(part)[0])
            pairs.append(np.stack([found, n * (not use)]))
            if len(pairs) > 16:
                pairs = [np.stack(_count(*np.concatenate(pairs, axis=1)))]
            for text in part:
                if use:
                    for word in words(text):
                        known.setdefault(word, 0)
                else:
                    known.update(words(text))
    keys, n = _count(*np.concatenate(pairs, axis=1))
    tokens = np.fromiter(map(_word_key, known), np.int64, len(known)) if known else np.zeros(0, np.int64)
    keys = np.concatenate([keys, tokens])
    n = np.concatenate([n, np.fromiter(known.values(), np.int64, len(known))])
    shard = _shard(keys, shards)
    order = np.lexsort((keys, shard))
    keys, n, shard = keys[order], n[order], shard[order]
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    pa.default_memory_pool().release_unused()
    return pa.table({
        "shard": shard[edges[:-1]], "block": pa.array([block] * len(spans), pa.int32()),
        "keys": pa.array([_pack_keys(keys[at]) for at in spans], pa.binary()),
        "n": pa.array([_pack(n[at].astype("<u4")) for at in spans], pa.binary()),
    })


def _answer(group: pa.Table, short: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """For each block that asked: its keys, their counts if words, else their scores.

    The first row also says how many different words of training this shard has, and how many in all.
    """
    asked = [_unpack_keys(k) for k in group["keys"].to_pylist()]
    codes, found = pd.factorize(np.concatenate(asked))
    n = np.concatenate([_unpack(c, "<u4") for c in group["n"].to_pylist()])
    counts = np.bincount(codes, n, len(found)).astype(np.int64)
    pairs = found >= 0
    scores = np.zeros(len(found), dtype="<f4")
    scores[pairs] = pair_scores(found[pairs], counts[pairs], short)
    learned = counts[~pairs & (counts > 0)]
    rows, at = [], 0
    for keys in asked:
        mine, n_words = codes[at : at + len(keys)], int(np.searchsorted(keys, 0))
        rows.append((_pack(counts[mine[:n_words]]), _pack(scores[mine[n_words:]])))
        at += len(keys)
    rest = [0] * (len(rows) - 1)
    return pa.table({
        "block": group["block"], "keys": group["keys"],
        "counts": pa.array([r[0] for r in rows], pa.binary()), "scores": pa.array([r[1] for r in rows], pa.binary()),
        "vocabulary": pa.array([len(learned), *rest], pa.int64()), "train_tokens": pa.array([int(learned.sum()), *rest], pa.int64()),
    })


def _answered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys in ascending order, and the count or score of each."""
    keys = [_unpack_keys(k) for k in answers["keys"].to_pylist()]
    values = [
        np.concatenate([_unpack(c, "<i8"), _unpack(s, "<f4")])
        for c, s in zip(answers["counts"].to_pylist(), answers["scores"].to_pylist())
    ]
    every, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(every)
    return every[order], value[order]


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes.

    ``held_out`` marks the documents that the model must not learn from.
    """
    blocks = text_blocks(docs, text, BLOCK_BYTES)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        utf8(text).alias("t"),
        F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).cast("int").alias("block"),
    )
    short = docs.sparkSession.sparkContext.broadcast(_short_counts(rows))
    shards = 2 * blocks
    asked = rows.groupBy("block").applyInArrow(lambda texts: _block_keys(texts, shards), "shard int, block int, keys binary, n binary")
    answers = asked.groupBy("shard").applyInArrow(
        lambda group: _answer(group, short.value),
        "block int, keys binary, counts binary, scores binary, vocabulary bigint, train_tokens bigint",
    )
    names = ["doc_id", "held_out", "n_tokens", "n_known", "known_score", "score", "n_bytes", "vocabulary", "train_tokens"]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, value = _answered(answers)
        # The first row carries the words of training that this block was told of.
        seen = sum(answers["vocabulary"].to_pylist()), sum(answers["train_tokens"].to_pylist())
        out = []
        cache: dict[bytes, float] = {}
        ids, held = texts["doc_id"].to_pylist(), texts["held_out"].to_pylist()
        at = 0
        for part in _chunks(texts["t"].to_pylist()):
            pairs, starts = pair_keys(part)
            codes, found = pd.factorize(pairs)
            sums = np.add.reduceat(value[np.searchsorted(keys, found)][codes], starts)
            split = [words(t) for t in part]
            if len(cache) > 100_000:
                cache.clear()
            fresh = list({w for doc in split for w in doc if w not in cache})
            hashed = np.fromiter(map(_word_key, fresh), np.int64, len(fresh))
            cache.update(zip(fresh, value[np.searchsorted(keys, hashed)].tolist()))
            for doc, total, text in zip(split, sums.tolist(), part):
                n = np.array([cache[w] for w in doc])
                out.append((ids[at], held[at], len(doc), int((n > 0).sum()), float(np.log10(n + 1).sum()), total, len(text), *seen))
                seen = 0, 0
                at += 1
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
    scored = stage_table(
        rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            score,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, known_score double, score double, "
            "n_bytes bigint, vocabulary bigint, train_tokens bigint",
        ),
        "text-scores",
    )
    words_seen = scored.agg(F.sum("vocabulary").alias("v"), F.sum("train_tokens").alias("n")).first()
    n, v = words_seen["n"] or 0, words_seen["v"] or 0
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        "score", "n_bytes",
    )
