"""Reports checked against the ledger they summarise."""

from pyspark.sql import functions as F

from adtally.plans import jobs

from table_rows import data_root


def test_ledger_freshness_accounts_for_every_row_and_dollar(spark):
    tables = f"{data_root()}/sf0.001"
    fresh = jobs.ledger_freshness(spark, tables)
    ledger = jobs.backfill_ledger(spark, tables)
    per_date = {r.date: (r.n, r.rev) for r in ledger.groupBy("date").agg(F.count("*").alias("n"), F.sum("revenue").alias("rev")).collect()}
    got = {r.date: (r.n, r.rev) for r in fresh.groupBy("date").agg(F.sum("ledger_rows").alias("n"), F.sum("revenue").alias("rev")).collect()}
    assert set(got) == set(per_date)
    for d, (n, rev) in per_date.items():
        assert got[d][0] == n
        assert abs(got[d][1] - rev) <= 1e-6 * max(1.0, abs(rev))
    statuses = {r.status for r in fresh.select("status").distinct().collect()}
    assert statuses <= {"daily_report", "actual_price", "partner_reported", "house_price", "estimate"}
    # Rows left at their estimate by reconciliation are exactly the estimate rows on reconcilable networks.
    unreconciled = jobs.unreconciled_rows(spark, tables).count()
    estimate_rows = fresh.filter("status = 'estimate'").agg(F.sum("ledger_rows")).first()[0]
    assert estimate_rows >= unreconciled
