"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's SHA-256.  A batch is first reduced to one row per digest,
so a text that fills a third of the batch is a single row before any join; a
sort-merge anti-join then finds the digests that the index lacks, and those
are appended.  Only DataFrame and SQL functions run on the executors.

Null text counts as empty.  Texts are equal when their bytes are.  Within a
batch the largest id stays; a text that an earlier batch brought in stays with
that batch's id.  Running a batch again gives the same answer, because its own
ids are then the ones in the index.  Rows that repeat both id and text are one
document: they share one answer, and :func:`drop_duplicates` keeps one of them.
A null id ranks below every other.  An empty batch gives an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, utf8
from adtally.session import stage_table


def text_digest(text: str) -> Column:
    return F.unhex(F.sha2(utf8(text), 256))


class DigestIndex:
    """The stored digests: ``digest``, and the ``owner`` id whose row stays."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.name = f"digests_{hashlib.sha1(self.path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, owner BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        """Add digests; dealing them by bucket number gives at most one file per bucket, whatever the number of tasks."""
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        entries.select("digest", "owner").repartition(self.buckets, bucket).write.insertInto(self.name)


def text_ids(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its text's digest and its id."""
    return docs.select(text_digest(text).alias("digest"), F.col(doc_id).cast("long").alias("id"))


def match_groups(ids: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per digest of ``ids``: digest, keep_id, group_size, n_keep (rows with the kept id).

    New digests are appended to ``index``.
    """
    groups = stage_table(
        ids.groupBy("digest", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("digest")
        .agg(F.max(F.struct("id", "n")).alias("last"), F.sum("n").alias("group_size")),
        "text-groups",
    )
    new = groups.join(index.read().hint("merge"), "digest", "left_anti")
    index.append(new.select("digest", F.col("last.id").alias("owner")))
    return groups.join(index.read().hint("merge"), "digest").select(
        "digest",
        F.col("owner").alias("keep_id"),
        "group_size",
        F.when(F.col("owner").eqNullSafe(F.col("last.id")), F.col("last.n")).otherwise(F.lit(1)).alias("n_keep"),
    )


def index_in_batches(ids: DataFrame, index: DigestIndex, batches: int) -> None:
    """Bring ``ids`` into the index in ranges of falling ids, so that of each new text the largest id stays."""
    cuts = ids.approxQuantile("id", [i / batches for i in range(1, batches)], 0.01)
    above = F.lit(False)
    for cut in sorted({int(c) for c in cuts}, reverse=True):
        reached = F.coalesce(F.col("id") >= cut, F.lit(False))
        match_groups(ids.filter(reached & ~above), index)
        above = reached
    match_groups(ids.filter(~above), index)


def duplicate_report(
    docs: DataFrame, index: DigestIndex, batches: int = 1, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256.

    With several ``batches`` the documents first enter the index in ranges of falling ids.  Texts are hashed once.
    """
    ids = stage_table(text_ids(docs, text, doc_id), "text-digests")
    if batches > 1:
        index_in_batches(ids, index, batches)
    groups = stage_table(match_groups(ids, index), "text-owners")
    return ids.join(groups, "digest").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with the columns of ``docs``."""
    groups = stage_table(match_groups(text_ids(docs, text, doc_id), index), "text-owners")
    digest, repeats = free_name(docs, "digest"), free_name(docs, "n_keep")
    owners = groups.select(F.col("digest").alias("owner_digest"), "keep_id", F.col("n_keep").alias("owner_rows"))
    marked = docs.withColumn(digest, text_digest(text)).alias("d")
    kept = marked.join(
        owners.alias("o"),
        (F.col(f"d.{digest}") == F.col("o.owner_digest")) & F.col(f"d.{doc_id}").eqNullSafe(F.col("o.keep_id")),
    ).select("d.*", F.col("o.owner_rows").alias(repeats))
    once = kept.filter(F.col(repeats) == 1)
    again = kept.filter(F.col(repeats) > 1).dropDuplicates([doc_id, digest])
    return once.unionByName(again).select(*docs.columns)
