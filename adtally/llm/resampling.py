"""Importance resampling towards a target distribution of hashed word runs.

Features are all runs of one to three words, joined by one space.  A feature's
CRC-32, modulo ``buckets``, picks its bucket.  A bucket gains a document as much
as the bucket is more frequent in the target texts than in the corpus; the sum
of gains plus Gumbel noise is the document's score, and the highest scores are
drawn without replacement.

CRC-32 is linear: a byte contributes a number that depends on the byte and its
distance from the end, and the contributions are combined by exclusive or, with a
constant for the length.  All features that end with one word share those
distances, so one table lookup per byte and one ``bitwise_xor.reduceat`` over the words of the span
give all of them.  Spans longer than the table are folded block by block.

Texts are used whole: A-Z are lower-cased, and words are runs of digits, letters
a-z and non-ASCII characters.  Null and empty texts have no features: weight 0,
never drawn.  A null id counts as empty in the noise and ranks last among equal
scores.  Repeated rows are documents of their own, with equal scores.  Without
target texts or documents the result is defined by the same formulas.  Other
columns are not looked at, whatever their names.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import parts_by_size, utf8
from adtally.session import stage_table

BUCKETS = 10_000
MIN_WORDS = 20
FEATURE_WORDS = 3

BLOCK = 64  # distances from the end that the table holds
_WORDS_AT_ONCE = 1 << 16
# A contribution is what remains of the CRC when that of equally many zero bytes is taken out.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype="u4")
TABLE = np.array(
    [[zlib.crc32(bytes([b]) + bytes(d)) ^ int(ZEROS[d + 1]) for b in range(256)] for d in range(BLOCK)], dtype="u4"
)
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def crc_by_blocks(span: np.ndarray) -> int:
    """CRC-32 of a span of any length."""
    size = len(span)
    starts = np.arange(size % BLOCK or BLOCK, size, BLOCK)
    from_end = (size - 1 - np.arange(size)) % BLOCK
    crc = 0
    for part in np.bitwise_xor.reduceat(TABLE[from_end, span], np.append(0, starts)).tolist():
        # The CRC so far moves BLOCK bytes further from the end: its four bytes act as the block's first ones.
        moved = [int(TABLE[BLOCK - 1 - k, crc >> 8 * k & 255]) for k in range(4)]
        crc = moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ part
    return crc ^ zlib.crc32(bytes(size))


class Words:
    """The words of some texts as one byte array, a space after each."""

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        raw = np.frombuffer((b" ".join(texts) + b" ").translate(_LETTERS), "u1")
        inside = raw != 32
        closing = ~inside
        closing[1:] &= inside[:-1]
        closing[0] = False
        self.data = raw[inside | closing]
        self.ends = np.flatnonzero(self.data == 32)
        self.starts = np.append(0, self.ends[:-1] + 1) if len(self.ends) else self.ends
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        upto = np.searchsorted(np.flatnonzero(closing), text_ends)
        self.counts = np.diff(upto, prepend=0)
        place = np.arange(len(self.ends)) - np.repeat(upto - self.counts, self.counts)
        self.reach = np.minimum(place + 1, FEATURE_WORDS)

    def feature_crcs(self, first: int, last: int) -> np.ndarray:
        """A row per word in [first, last): the CRC-32 of the features of one, two and three words that end with it.

        Where a text has fewer words up to there, the number means nothing.
        """
        words = np.arange(first, last)
        begin = self.starts[words - self.reach[first:last] + 1]
        out = np.zeros((len(words), FEATURE_WORDS), dtype="u4")
        fits = self.ends[first:last] - begin <= BLOCK
        for i in words[~fits].tolist():
            for k in range(self.reach[i]):
                out[i - first, k] = crc_by_blocks(self.data[self.starts[i - k] : self.ends[i]])
        words, begin = words[fits], begin[fits]
        if not len(words):
            return out
        ends, reach = self.ends[words], self.reach[words]
        size = ends - begin
        at = np.cumsum(size) - size
        from_end = np.repeat(at + size, size) - 1 - np.arange(size.sum())
        given = TABLE.ravel()[256 * from_end + self.data[np.repeat(ends, size) - 1 - from_end]]
        # One part per word of the span, the space after it included.
        part = np.cumsum(reach) - reach
        word = np.repeat(words - reach + 1 - part, reach) + np.arange(reach.sum())
        parts = np.bitwise_xor.reduceat(given, np.repeat(at - begin, reach) + self.starts[word])
        crc = np.zeros(len(words), dtype="u4")
        for k in range(FEATURE_WORDS):
            has = np.flatnonzero(reach > k)
            crc[has] ^= parts[part[has] + reach[has] - 1 - k]
            out[words[has] - first, k] = crc[has] ^ ZEROS[ends[has] - self.starts[words[has] - k]]
        return out

    def buckets(self, buckets: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(words, bucket per word and feature length, which of them are features), some words at a time."""
        for at in range(0, len(self.ends), _WORDS_AT_ONCE):
            some = slice(at, min(at + _WORDS_AT_ONCE, len(self.ends)))
            real = self.reach[some, None] > np.arange(FEATURE_WORDS)
            yield some, self.feature_crcs(some.start, some.stop) % np.uint32(buckets), real


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in parts_by_size(batch, "t"):
                for _, codes, real in Words(part["t"].to_pylist()).buckets(buckets):
                    total += np.bincount(codes[real], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(utf8(text).alias("t")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows.collect():  # at most ``buckets`` rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    size = len(corpus)
    ours, theirs = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs))) for s, t in zip(corpus, target)])


def score_documents(
    docs: DataFrame, gains: np.ndarray, seed: int = 42, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score (weight and noise)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "t"):
                found = Words(part["t"].to_pylist())
                per_word = np.zeros(len(found.ends) + 1, dtype=np.int64)
                for some, codes, real in found.buckets(len(gains)):
                    per_word[some.start + 1 : some.stop + 1] = np.where(real, gains[codes], 0).sum(axis=1)
                upto = np.append(0, np.cumsum(found.counts))
                features = np.append(0, np.cumsum(found.reach))[upto]
                columns = [found.counts, np.diff(features), np.diff(np.cumsum(per_word)[upto])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"]
                )

    part = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("t"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    return part.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint").withColumn(
        "score", F.col("weight") + noise
    )


def rank_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the drawn share of documents with enough words, null for the others.

    Rows are dealt to partitions by ranges of the order, so no task sorts more than its range.
    """
    scored = stage_table(scored, "document-scores")
    able = F.col("n_words") >= min_words
    order = [able.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stage_table(placed, "ranked-documents")
    # The upper bits of the place are the partition, the lower ones count its rows.
    partition = F.shiftright("place", 33)
    parts = placed.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n"), F.count_if(able).alias("able")).orderBy("p").collect()
    draw, before, offsets = percent * sum(r["able"] for r in parts) // 100, 0, []
    for row in parts:
        offsets.append((row["p"], before))
        before += row["n"]
    earlier = scored.sparkSession.createDataFrame(offsets, "p bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (
        placed.withColumn("p", partition).join(earlier, "p")
        .withColumn("rank", F.when(rank <= draw, rank)).drop("p", "before", "place")
    )


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = 42,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score and rank (null where it is not drawn)."""
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    return rank_highest(score_documents(docs, gains, seed, text, doc_id), percent, min_words)
