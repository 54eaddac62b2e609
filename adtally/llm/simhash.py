"""Near-duplicates by SimHash fingerprints, found through pigeonring filtering.

A fingerprint has 64 bits; a bit is set when more than half of the text's
shingle hashes have it.  Two texts are linked when their fingerprints differ
in at most three bits, and linked texts form groups.

The 64 bits lie on a ring of four segments.  If two fingerprints differ in at
most three bits, some segment starts a chain whose first k segments differ in
at most 3k/4 bits together, for every k: none in the first, one in the first
two, two in the first three.  The join key is therefore a whole segment plus
the next one with at most one bit turned, 32 bits in all; the longer chain is
checked before the full distance.  Fingerprints are made distinct first, so
copies never meet each other in the join.  All joins are sort-merge joins, since
both sides grow with the documents and a broadcast would pass through the driver.

Null and empty texts have fingerprint zero, which is linked like any other.
A null id ranks last.  Repeated rows share their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.components import component_roots
from adtally.llm.frames import free_name, parts_by_size, utf8
from adtally.session import stage_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 4
_WIDTH = 64 // SEGMENTS
_BYTE_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype(float)
_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], 42) for a, b in zip((ends - sizes).tolist(), ends[shingle_words - 1 :].tolist())]
    # Count the values of each of the eight byte places, then the bits that those values set.
    places = np.array(hashes, "<u8").view("u1").reshape(-1, 8) + _PLACES
    values = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (values @ _BYTE_BITS).ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, text_hash and fingerprint of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for part in parts_by_size(batch, "t") for t in part["t"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"]
            )

    part = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(utf8(text)).alias("text_hash"), utf8(text).alias("t"))
    return part.mapInArrow(measure, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _segment(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, _WIDTH * (i % SEGMENTS)).bitwiseAND((1 << _WIDTH) - 1)


def _distance(a: Column, b: Column, segments: list[int] | None = None) -> Column:
    """Differing bits, in all or in the given segments."""
    differing = a.bitwiseXOR(b)
    if segments is not None:
        mask = sum(((1 << _WIDTH) - 1) << (_WIDTH * (s % SEGMENTS)) for s in segments)
        differing = differing.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))
    return F.bit_count(differing)


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most three bits apart; a pair may come up more than once."""

    def keys(turned: bool) -> DataFrame:
        value = F.col("fingerprint")
        rows = []
        for i in range(SEGMENTS):
            start, after = F.shiftleft(_segment(value, i), _WIDTH), _segment(value, i + 1)
            turns = [0, *(1 << k for k in range(_WIDTH))] if turned else [0]
            rows += [F.struct(F.lit(i).alias("start"), start.bitwiseOR(after.bitwiseXOR(F.lit(t).cast("long"))).alias("chain")) for t in turns]
        return prints.select(value, F.explode(F.array(*rows)).alias("key")).select("fingerprint", "key.start", "key.chain")

    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    third = F.lit(False)
    for i in range(SEGMENTS):
        third = third | ((F.col("a.start") == i) & (_distance(a, b, [i, i + 1, i + 2]) <= 2))
    return (
        keys(False).hint("merge").alias("a")
        .join(keys(True).alias("b"), (F.col("a.start") == F.col("b.start")) & (F.col("a.chain") == F.col("b.chain")) & (a < b))
        .filter(third)
        .filter(_distance(a, b) <= MAX_BITS)
        .select(a.alias("a"), b.alias("b"))
    )


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, text_hash, fingerprint (number) and root, the same number for all of its group."""
    prints = stage_table(fingerprints(docs, shingle_words, text, doc_id), "fingerprints")
    # Each fingerprint gives 72 join keys; dealing them out first spreads that work over all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roots = component_roots(near_pairs(prints.select("fingerprint").distinct().repartition(tasks)))
    linked = prints.join(roots.hint("merge"), prints["fingerprint"] == roots["node"], "left")
    return linked.select("doc_id", "text_hash", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_report(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id of its group."""
    groups = stage_table(near_groups(docs, shingle_words, text, doc_id), "near-groups")
    least = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least.hint("merge"), "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group, with the columns of ``docs``."""
    groups = near_groups(docs, shingle_words, text, doc_id)
    # Nulls last: a null id stays only where its group has no other.
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = (
        groups.groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash", "n"), rank).alias("k"))
        .select(F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash"), F.col("k.n").alias("n_rows"))
    )
    copies = free_name(docs, "n_rows")
    kept = docs.alias("d").join(
        first.hint("merge").alias("k"),
        F.col(f"d.{doc_id}").eqNullSafe(F.col("k.kept_id")) & (F.xxhash64(F.coalesce(F.col(f"d.{text}"), F.lit("")).cast("binary")) == F.col("k.kept_hash")),
    ).select("d.*", F.col("k.n_rows").alias(copies))
    once, again = kept.filter(F.col(copies) == 1), kept.filter(F.col(copies) > 1)
    return once.unionByName(again.dropDuplicates([doc_id, text])).select(*docs.columns)
