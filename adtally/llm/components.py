"""Connected components of a graph of numbers, by alternating star contractions.

Each round links every node to the smallest of its neighbours, first upwards
(larger neighbours) and then downwards, until only stars around the smallest
node of each component are left.  Rounds grow with the logarithm of the longest
path.  Each round is staged as a table in the shared checkpoint folder, so a
lost executor repeats one round at most.  Tables of nodes grow with the graph and
are always joined by shuffles, never through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.session import stage_table


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (high, low) with high > low."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    up = (
        both.join(least.hint("merge"), "high")
        .filter("low > high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )
    up = stage_table(up, "stars")
    least = up.groupBy("high").agg(F.min("low").alias("least"))
    down = up.join(least.hint("merge"), "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return down.filter("high > low").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b) but the roots; a root is its component's smallest node."""
    stars = stage_table(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct(),
        "edges",
    )
    sign, last = _signature(stars), None
    while sign != last:
        stars, last = stage_table(_contract(stars), "edges"), sign
        sign = _signature(stars)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    sums = (F.sum(F.xxhash64("high", "low").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(F.xxhash64("high", "low"), 32)))
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())
