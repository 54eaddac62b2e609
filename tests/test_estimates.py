"""Approximate and learned queries checked against exact brute-force answers and held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from adtally.plans import jobs, models, reports
from adtally.sources.scan import Sources

from table_rows import data_root


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, f"{data_root()}/sf0.01")


def test_approx_distinct_sessions_within_five_percent(spark, src):
    got = reports.approx_distinct_sessions(src.events)
    exact = src.events.groupBy(F.to_date("timestamp").alias("date"), "organization_id").agg(
        F.countDistinct("sessionid").alias("exact")
    )
    rows = got.join(exact, ["date", "organization_id"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.sessions is not None and r.exact is not None
        assert abs(r.sessions - r.exact) <= 0.05 * max(r.exact, 1) + 1e-9


def test_approx_cpm_quantiles_rank_error(spark, src):
    got = reports.approx_cpm_quantiles(src.events).collect()
    served = src.events.filter(F.col("event") == "served").withColumn("date", F.to_date("timestamp"))
    groups = {}
    for r in served.select("date", "network", "cpm").collect():
        groups.setdefault((r.date, r.network), []).append(r.cpm)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.date, r.network)])
        n = len(values)
        assert r.served == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= tol


def test_sampled_revenue_within_bound(spark):
    """Exact group sizes, a 1% overall keep rate, and an error bound that holds for groups of any size."""
    f = 0.01
    src = Sources(spark, f"{data_root()}/sf0.1")
    got = reports.sampled_revenue_estimate(src.events, f, seed=11)
    exact = src.events.groupBy(F.to_date("timestamp").alias("date"), "organization_id").agg(
        F.count("*").alias("n"), (F.sum("cpm") / 1000).alias("exact"), F.sum((F.col("cpm") / 1000) ** 2).alias("s"),
        (F.max(F.abs("cpm")) / 1000).alias("m"),
    )
    rows = got.join(exact, ["date", "organization_id"], "full_outer").collect()
    assert all(r.rows == r.n for r in rows)
    total = sum(r.n for r in rows)
    kept = sum(r.sampled_rows for r in rows)
    assert abs(kept - f * total) <= 5 * math.sqrt(total * f * (1 - f))
    bound = {r: 5 * math.sqrt((1 - f) / f * r.s) + 2 * (1 - f) / f * r.m for r in rows}
    assert sum(abs(r.estimate - r.exact) > most for r, most in bound.items()) <= len(rows) // 1000


def test_heavy_hitters_meet_bounds(spark, src):
    got = {r.line_item: r.approx_events for r in reports.heavy_hitter_line_items(src.events).collect()}
    counts = {r.line_item: r["count"] for r in src.events.filter("line_item IS NOT NULL").groupBy("line_item").count().collect()}
    n = sum(counts.values())
    for x, c in counts.items():
        if c >= 0.01 * n:
            assert x in got
        if c < 0.009 * n:
            assert x not in got
    for x, a in got.items():
        assert counts[x] <= a <= counts[x] + 0.001 * n


def test_actual_cpm_model_beats_estimate_on_held_out_dates(spark, src):
    examples = models.cpm_examples(src.events, src.actuals)
    scored = models.predict_cpm(examples, models.fit_cpm_model(examples, jobs.HOLDOUT_START))
    held = scored.filter(F.col("label").isNotNull() & (F.col("date") >= F.lit(jobs.HOLDOUT_START)))
    r = held.agg(
        F.avg(F.abs(F.col("predicted_cpm") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.col("cpm") - F.col("label"))).alias("estimate"),
    ).first()
    assert r.model <= 0.95 * r.estimate
    out = jobs.actual_cpm_model(spark, f"{data_root()}/sf0.01")
    assert out.filter(F.col("predicted_cpm").isNull() | (F.col("predicted_cpm") < 0)).count() == 0
    assert out.count() == src.events.filter(F.col("network") == "GAM").count()


def test_partner_nowcast_no_worse_than_raw_estimates(spark, src):
    """The validated model choice does not lose to the raw event estimate on held-out days."""
    out = models.partner_revenue_nowcast(src.events, src.partner_reports, jobs.HOLDOUT_START)
    assert {r.model for r in out.select("model").distinct().collect()} <= set(models.NOWCAST_CANDIDATES)
    held = out.filter("held_out AND reported_revenue IS NOT NULL")
    r = held.agg(
        F.avg(F.abs(F.col("predicted_revenue") - F.col("reported_revenue"))).alias("model"),
        F.avg(F.abs(F.col("estimated_revenue") - F.col("reported_revenue"))).alias("raw"),
        F.count("*").alias("n"),
    ).first()
    assert r.n > 0
    assert r.model <= r.raw + 1e-9
