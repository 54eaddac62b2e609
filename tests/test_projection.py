"""The projection at the deadline comes nearer to actual revenue than the estimate, and sees nothing later."""

import datetime as dt

from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import reconcile
from adtally.plans import models
from adtally.plans.jobs import SPAN_END, SPAN_START, inputs_of

from table_rows import assert_same_rows, data_root

START = dt.date(2026, 5, 11)


def project(events, actuals, end=SPAN_END):
    return models.deadline_projection(events, actuals, SPAN_START, START, end)


def test_projection_is_nearer_than_the_estimate(spark):
    inputs = inputs_of(spark, f"{data_root()}/sf0.01")
    gam = inputs.events.filter(X.gam_events("network")).withColumn("date", X.event_date("timestamp"))
    paired = reconcile.pair_with_prices(gam, reconcile.actual_prices(inputs.actuals, SPAN_START, SPAN_END))
    final = paired.groupBy("date", "organization_id").agg((F.sum(F.coalesce("price_sum", "cpm")) / 1000).alias("final"))
    rows = project(inputs.events, inputs.actuals).join(final, ["date", "organization_id"]).collect()

    def error(column):
        return sum(r.events * abs(r[column] - r.final) / (max(r[column], r.final) or 1) for r in rows)

    assert {r.date for r in rows} == set(X.date_span(START, SPAN_END))
    assert error("projected_revenue") < 0.6 * error("estimated_revenue")


def test_later_events_and_prices_change_nothing(spark):
    inputs = inputs_of(spark, f"{data_root()}/sf0.001")
    day = dt.date(2026, 5, 13)
    known_events = inputs.events.filter(F.col("ingested_at") < F.lit(X.utc_instant(day, 34)))
    known_prices = inputs.actuals.filter(F.col("timestamp") < F.lit(X.utc_instant(day)))
    full = project(inputs.events, inputs.actuals).filter(F.col("date") == F.lit(day))
    assert_same_rows(project(known_events, known_prices, day).filter(F.col("date") == F.lit(day)).collect(), full.collect())
