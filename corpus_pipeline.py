"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  It is
written as a table in the shared checkpoint folder and read again before the
next stage, so a lost executor repeats part of one stage at most.  All stages
but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import exact_dedup, mixing, packing, quality, simhash
from adtally.llm.queries import SOURCE_SHARES
from adtally.llm.tokens import tokenizer_path
from adtally.session import new_work_dir, stage_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources get their target shares, in random order."""
    return mixing.mix_sources(docs, SOURCE_SHARES, copy="mix_copy").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_one_of_each_text),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
