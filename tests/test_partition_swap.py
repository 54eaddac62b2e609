"""How stored partitions are replaced: in full, by folder, and readable by a later session. All rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sources.store import PartitionedTable

SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()), T.StructField("n", T.LongType())]
)
A, B = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


def new_table(spark):
    return PartitionedTable(spark, tempfile.mkdtemp(prefix="swap-") + "/t", SCHEMA, ["day", "kind"], "swap")


def stored(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_failed_swap_leaves_whole_partitions(spark, monkeypatch):
    table = new_table(spark)
    old = [(A, "x", 1), (A, "y", 2), (B, "x", 3)]
    table.overwrite_partitions(spark.createDataFrame(old, SCHEMA))
    new = spark.createDataFrame([(day, kind, n + 10) for day, kind, n in old], SCHEMA)

    broken = new.withColumn("n", F.when(F.col("n") == 13, F.raise_error("made-up fault")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made-up fault"):
        table.overwrite_partitions(broken)
    assert stored(table) == old

    # The first partition is switched, then the run stops.
    spec, calls = table._spec, []

    def stopping(values):
        calls.append(values)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return spec(values)

    monkeypatch.setattr(table, "_spec", stopping)
    with pytest.raises(KeyboardInterrupt):
        table.overwrite_partitions(new)
    monkeypatch.undo()
    assert len(stored(table)) == 3 and {r[2] % 10 for r in stored(table)} == {1, 2, 3}
    table.overwrite_partitions(new)
    assert [r[2] for r in stored(table)] == [11, 12, 13]


def test_null_and_odd_partition_values(spark):
    table = new_table(spark)
    rows = [(None, "a b/c=d%", 1), (A, None, 2), (A, "it's", 3)]
    for _ in range(2):
        table.overwrite_partitions(spark.createDataFrame(rows, SCHEMA), owned=("day", {None, A}))
        assert sorted(r[2] for r in stored(table)) == [1, 2, 3]
    table.overwrite_partitions(spark.createDataFrame([], SCHEMA), owned=("day", {None}))
    assert sorted(r[2] for r in stored(table)) == [2, 3]


def test_later_session_finds_the_latest_rows(spark):
    table = new_table(spark)
    table.append(spark.createDataFrame([(A, "x", 1), (B, "x", 2)], SCHEMA))
    table.append(spark.createDataFrame([(A, "x", 3), (A, "y", 4)], SCHEMA))
    table.overwrite_partitions(spark.createDataFrame([], SCHEMA), scope=[(B, "x")])
    expected = [(A, "x", 1), (A, "x", 3), (A, "y", 4)]
    assert stored(table) == expected
    again = PartitionedTable(spark.newSession(), table.path, SCHEMA, ["day", "kind"], "swap")
    assert stored(again) == expected
    again.empty_partitions([(A, "x")])
    assert stored(again) == [(A, "y", 4)]
    again.replace_all(spark.createDataFrame([(B, "z", 9)], SCHEMA))
    assert stored(again) == [(B, "z", 9)]
    spark.sql(f"DROP TABLE {table.name}")  # as with a catalog that never knew it
    with pytest.raises(RuntimeError, match="catalog"):
        PartitionedTable(spark, table.path, SCHEMA, ["day", "kind"], "swap")


def test_failed_reload_leaves_the_previous_copy(spark):
    copy = PartitionedTable(spark, tempfile.mkdtemp(prefix="copy-") + "/t", SCHEMA, [], "copy")
    copy.replace_all(spark.createDataFrame([(A, "x", 1)], SCHEMA))
    broken = spark.createDataFrame([(A, "y", 2)], SCHEMA).withColumn("n", F.raise_error("made-up fault").cast("long"))
    with pytest.raises(Exception, match="made-up fault"):
        copy.replace_all(broken)
    assert stored(copy) == [(A, "x", 1)]


def test_large_partition_is_written_by_several_tasks(spark):
    table = new_table(spark)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(200_000).select(F.lit(A).alias("day"), F.lit("x").alias("kind"), F.xxhash64("id").alias("n"))
        table.overwrite_partitions(rows)
    finally:
        spark.conf.set(size, before)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 200_000
