"""Staged tables: runs remove their own once the result is stored, and nothing else."""

import datetime as dt
import os
import tempfile

import pytest

from adtally.plans import build, upkeep
from adtally.session import checkpoint_root, removed_staging, stage_table
from adtally.sources.scan import Sources
from adtally.sources.store import LedgerTable

from table_rows import data_root

RUN = dt.date(2026, 5, 16)


def staged(spark):
    folder = f"{checkpoint_root(spark)}/adtally-staging"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_tables_of_the_block_go(spark):
    kept = stage_table(spark.range(3), "outside")
    before = staged(spark)
    with removed_staging():
        assert stage_table(spark.range(5).selectExpr("id", "id AS part"), "inside", "part").filter("id = 4").count() == 1
        with removed_staging():
            stage_table(spark.range(2), "nested")
        assert len(staged(spark)) == len(before) + 1
    with pytest.raises(ZeroDivisionError), removed_staging():
        stage_table(spark.range(5), "failed")
        1 / 0
    assert staged(spark) == before and kept.count() == 3


def test_stored_runs_leave_no_staged_tables(spark):
    inputs = build.LedgerInputs.from_sources(Sources(spark, f"{data_root()}/sf0.001"))
    ledger = LedgerTable(spark, tempfile.mkdtemp(prefix="staging-") + "/ledger")
    before = staged(spark)
    build.run_backfill(ledger, inputs, RUN - dt.timedelta(days=1), RUN)
    build.run_ledger_build(ledger, inputs, RUN, 9)
    build.run_restatement(ledger, inputs, RUN)
    upkeep.run_late_events(ledger, inputs, RUN)
    assert staged(spark) == before
    assert ledger.row_count() > 0
