"""A streamed table may be one file or a folder of part files."""

import tempfile

from adtally.plans import jobs

from table_rows import assert_same_rows, data_root


def test_late_event_monitor_reads_files_and_folders_alike(spark):
    tables = f"{data_root()}/sf0.001"
    parts = tempfile.mkdtemp(prefix="stream-parts-")
    spark.read.parquet(f"{tables}/ad_events.parquet").repartition(3).write.parquet(f"{parts}/ad_events.parquet")
    expected = jobs.streaming_late_event_monitor(spark, tables).collect()
    assert expected
    assert_same_rows(jobs.streaming_late_event_monitor(spark, parts).collect(), expected)
