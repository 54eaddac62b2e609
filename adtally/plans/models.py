"""Learned estimates: actual ad-server prices and revenue, partner revenue before reports, revenue anomalies.

All are fitted with grouped aggregates - medians and ratio estimators
per segment, drawn towards coarser segments where rows are few - so training is a couple of
distributed aggregations and scoring a join against small model tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions import expressions as X
from adtally.operators import reconcile
from adtally.session import stage_table

MEDIAN_ACCURACY = 10_000


def _median(c) -> F.Column:
    return F.percentile_approx(c, 0.5, MEDIAN_ACCURACY)


# --- actual ad-server CPM ------------------------------------------------------------------


def cpm_examples(events: DataFrame, actuals: DataFrame) -> DataFrame:
    """GAM events with their pairing: ``pairs`` and ``label`` (the single actual CPM, when exactly one)."""
    gam = events.filter(X.gam_events("network"))
    paired = reconcile.pair_with_prices(gam, reconcile.actual_prices(actuals))
    return paired.withColumns(
        {
            "pairs": F.coalesce(F.col("price_rows"), F.lit(0)),
            "label": F.when(F.col("price_rows") == 1, F.col("price_sum")),
            "date": X.event_date("timestamp"),
            "hour": X.event_hour("timestamp"),
        }
    )


# Segments from finest to coarsest; each learns the median ratio actual / estimate.
# The ad unit carries the most signal; line items are too sparse and overfit.
CPM_SEGMENTS = [["adunit"], ["organization_id", "media_type"], ["media_type"]]


def fit_cpm_model(examples: DataFrame, train_before: dt.date) -> dict[str, DataFrame]:
    """Median actual/estimate ratio per segment, over examples dated before ``train_before``."""
    train = examples.filter(
        F.col("label").isNotNull() & (F.col("date") < F.lit(train_before)) & (F.col("cpm") > 0)
    ).withColumn("ratio", F.col("label") / F.col("cpm"))
    model = {}
    for i, seg in enumerate(CPM_SEGMENTS):
        model[f"seg{i}"] = (
            train.groupBy(*seg)
            .agg(_median("ratio").alias(f"ratio{i}"), F.count(F.lit(1)).alias(f"n{i}"))
        )
    model["global"] = train.agg(_median("ratio").alias("ratio_all"), _median("label").alias("label_all"))
    return model


def predict_cpm(examples: DataFrame, model: dict[str, DataFrame], parent_weight: int = 10) -> DataFrame:
    """Estimate times learned ratio; a coarser segment's ratio counts as ``parent_weight`` rows of the finer one."""
    scored = examples
    for i, seg in enumerate(CPM_SEGMENTS):
        scored = scored.join(model[f"seg{i}"], seg, "left")
    glob = model["global"].first()
    ratio = F.lit(glob["ratio_all"] or 1.0)
    for i in reversed(range(len(CPM_SEGMENTS))):
        own = F.coalesce(F.col(f"ratio{i}") * F.col(f"n{i}"), F.lit(0.0))
        ratio = (own + parent_weight * ratio) / (F.coalesce(f"n{i}", F.lit(0)) + parent_weight)
    predicted = F.when(F.col("cpm") > 0, F.col("cpm") * ratio).otherwise(F.lit(glob["label_all"] or 0.0))
    return scored.withColumn("predicted_cpm", F.greatest(predicted, F.lit(0.0)))


def actual_cpm_model(events: DataFrame, actuals: DataFrame, holdout_start: dt.date) -> DataFrame:
    """Predicted actual CPM for every GAM event, from a model trained before ``holdout_start``."""
    used = ["timestamp", "sessionid", "line_item", "organization_id", "cpm", "adunit", "media_type", "date", "label"]
    examples = stage_table(cpm_examples(events, actuals).select(*used), "cpm-examples")
    model = fit_cpm_model(examples, holdout_start)
    return predict_cpm(examples, model).select(
        "timestamp", "sessionid", "line_item", "organization_id", "cpm", "predicted_cpm"
    )


# --- partner revenue nowcast ---------------------------------------------------------------


def partner_estimates(events: DataFrame) -> DataFrame:
    """Event-time revenue per date, property, geo and paying partner (served partner events)."""
    served = events.filter(X.partner_events("event", "network") & F.col("paying_entity").isNotNull())
    return served.groupBy(
        X.event_date("timestamp").alias("report_date"),
        F.col("paying_entity").alias("partner_name"),
        F.col("organization_id").alias("property_code"),
        X.case_fold("country").alias("geo"),
    ).agg(F.count(F.lit(1)).alias("events"), X.cpm_to_revenue(F.sum("cpm")).alias("estimated_revenue"))


NOWCAST_CANDIDATES = {
    "estimate": None,
    "partner_property": ["partner_name", "property_code"],
    "partner": ["partner_name"],
    "overall": [],
}


def _ratio_model(train: DataFrame, keys: list[str] | None):
    """Reported / estimated revenue per ``keys`` (None: the raw estimate, ratio 1)."""
    if keys is None:
        return None
    ratio = F.try_divide(F.sum("reported_revenue"), F.sum("estimated_revenue")).alias("_ratio")
    return train.groupBy(*keys).agg(ratio) if keys else train.agg(ratio)


def _apply_ratio(df: DataFrame, keys: list[str] | None, model, name: str = "_ratio") -> DataFrame:
    if keys is None:
        return df.withColumn(name, F.lit(1.0))
    if not keys:
        value = model.first()["_ratio"]
        return df.withColumn(name, F.lit(value if value is not None else 1.0))
    model = model.withColumnRenamed("_ratio", name)
    return df.join(model, keys, "left").withColumn(name, F.coalesce(name, F.lit(1.0)))


def partner_revenue_nowcast(
    events: DataFrame, reports: DataFrame, train_before: dt.date, validation_days: int = 2
) -> DataFrame:
    """Predicted partner-reported revenue per day, partner, property and geo.

    Candidates are the raw event estimate and reported/estimated ratio
    estimators per partner and property, per partner, and overall.  Each is
    fitted on report days before the last ``validation_days`` training days
    and scored on those; the one with the lowest mean absolute error is
    refitted on every day before ``train_before``.  Rows carry the report
    where it has arrived, so the nowcast's error can be read off directly.
    """
    keys = ["report_date", "partner_name", "property_code", "geo"]
    est = partner_estimates(events)
    rep = reconcile.summed_reports(reports).select(*keys, F.col("report_revenue").alias("reported_revenue"))
    both = stage_table(est.join(rep, keys, "left"), "partner-examples")
    reported = F.col("reported_revenue").isNotNull()
    train = both.filter(reported & (F.col("report_date") < F.lit(train_before)))
    split = train_before - dt.timedelta(days=validation_days)
    fit, check = train.filter(F.col("report_date") < F.lit(split)), train.filter(F.col("report_date") >= F.lit(split))

    for name, cand in NOWCAST_CANDIDATES.items():
        check = _apply_ratio(check, cand, _ratio_model(fit, cand), f"_{name}")
    errors = check.agg(
        *[F.avg(F.abs(F.col(f"_{n}") * F.col("estimated_revenue") - F.col("reported_revenue"))).alias(n) for n in NOWCAST_CANDIDATES]
    ).first()
    chosen = min(NOWCAST_CANDIDATES, key=lambda name: float("inf") if errors[name] is None else errors[name])
    cand = NOWCAST_CANDIDATES[chosen]
    scored = _apply_ratio(both, cand, _ratio_model(train, cand))
    return scored.select(
        *keys,
        "events",
        "estimated_revenue",
        (F.col("estimated_revenue") * F.col("_ratio")).alias("predicted_revenue"),
        "reported_revenue",
        (F.col("report_date") >= F.lit(train_before)).alias("held_out"),
        F.lit(chosen).alias("model"),
    )


# --- revenue anomalies ---------------------------------------------------------------------


def revenue_anomaly_flags(series: DataFrame, threshold: float = 4.0, min_spread: float = 0.01) -> DataFrame:
    """Hours whose revenue departs from the property's usual level for that hour of day.

    ``series`` is a gap-free hourly series (organization_id, hour_start,
    revenue).  The usual level is the median for the property and hour of
    day; the spread is the scaled median absolute deviation.  An hour is
    flagged when it lies more than ``threshold`` spreads away.
    """
    hod = series.withColumn("hour_of_day", F.hour("hour_start"))
    base = hod.groupBy("organization_id", "hour_of_day").agg(_median("revenue").alias("baseline"))
    dev = hod.join(base, ["organization_id", "hour_of_day"]).withColumn(
        "abs_dev", F.abs(F.col("revenue") - F.col("baseline"))
    )
    spread = dev.groupBy("organization_id", "hour_of_day").agg(
        (F.lit(1.4826) * _median("abs_dev")).alias("spread")
    )
    scored = dev.join(spread, ["organization_id", "hour_of_day"]).withColumn(
        "score",
        (F.col("revenue") - F.col("baseline")) / F.greatest(F.col("spread"), F.lit(min_spread) * F.greatest(F.abs("baseline"), F.lit(1.0))),
    )
    return scored.filter(F.abs(F.col("score")) > threshold).select(
        "organization_id", "hour_start", "revenue", "baseline", "spread", "score"
    )


# --- ad-server revenue at the deadline -----------------------------------------------------


def deadline_projection(
    events: DataFrame, actuals: DataFrame, history_start: dt.date, start: dt.date, end: dt.date, deadline_hour: int = 10
) -> DataFrame:
    """Ad-server revenue per date of ``[start, end]`` and property, foretold at the next morning's deadline.

    The estimate of the events known by then is raised by the median ratio of actual to estimated revenue
    over all properties on the earlier dates since ``history_start``, weighted by events: a few very dear
    impressions would sway a ratio of sums.  Each date's ratio uses the events known at its own deadline and
    the prices of that date, so nothing later enters.  Without earlier dates the estimate stands.
    """
    known = F.date_trunc("day", "timestamp") + F.expr(f"INTERVAL {24 + int(deadline_hour)} HOURS")
    day = X.event_date("timestamp").alias("date")
    session = X.case_fold("sessionid").alias("_session")
    within = X.in_timestamp_dates("timestamp", history_start, end)
    per_key = events.filter(within & X.gam_events("network") & (F.col("ingested_at") < known)).groupBy(
        day, "organization_id", session, "line_item"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("cpm").alias("_cpm"))
    prices = actuals.filter(within).groupBy(day, X.case_fold("session_id").alias("_session"), F.col("line_item_id").alias("line_item")).agg(
        F.sum("cpm_usd").alias("_price")
    )
    paid = F.coalesce(F.col("_n") * F.col("_price"), F.col("_cpm"))
    daily = stage_table(
        per_key.join(prices, ["date", "_session", "line_item"], "left").groupBy("date", "organization_id").agg(
            F.sum("_n").alias("events"), X.cpm_to_revenue(F.sum("_cpm")).alias("estimated_revenue"), X.cpm_to_revenue(F.sum(paid)).alias("_paid")
        ),
        "daily-ratios",
    )
    later = F.explode(F.sequence(F.date_add("date", 1), F.lit(end))).alias("date")
    ratios = (
        daily.filter((F.col("estimated_revenue") > 0) & (F.col("date") < F.lit(end)))
        .select(later, (F.col("_paid") / F.col("estimated_revenue")).alias("_ratio"), "events")
        .groupBy("date").agg(F.percentile("_ratio", 0.5, F.col("events")).alias("_ratio"))
    )
    raised = F.col("estimated_revenue") * F.coalesce("_ratio", F.lit(1.0))
    return daily.filter(X.in_dates("date", start, end)).join(ratios, "date", "left").select(
        "date", "organization_id", "events", "estimated_revenue", F.greatest(raised, F.lit(0.0)).alias("projected_revenue")
    )
