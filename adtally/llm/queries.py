"""The text jobs over whole tables: each is a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import (
    exact_dedup, line_dedup, mixing, packing, personal_data, ppm, quality, resampling, simhash, suffix_dedup, token_files, url_filter,
)
from adtally.llm.tokens import tokenizer_path
from adtally.session import new_work_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# One source may hold a third of the corpus; in the mix it gets a fifth of the text.
SOURCE_SHARES = {"src0": 0.2}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines and sentences that an earlier document or place already has."""
    return line_dedup.remove_repeated_units(_table(spark, tables_dir, "documents"))


def repeated_spans_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what it loses to strings of 200 bytes found elsewhere, and a digest of the rest."""
    cut = suffix_dedup.remove_repeated_spans(_table(spark, tables_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a byte model and a word model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ppm.score_texts(_table(spark, tables_dir, "documents"), held_out)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicate_report(_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url with the host rule that decides about it."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated to the target shares of their sources, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_SHARES)


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, matched through a digest index filled in batches."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return exact_dedup.duplicate_report(_table(spark, tables_dir, "documents"), index, batches=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.fit_quality(docs, _table(spark, tables_dir, "labels")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path()).drop("ids")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files, read back from them after writing."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's word runs, and the rank of those drawn."""
    return resampling.resample_to_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's email addresses, IP addresses, card numbers and phone numbers, by place."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))
