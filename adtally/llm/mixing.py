"""Mixing sources to target weights by Poisson replication.

Each document's number of copies is a Poisson draw whose mean is its source's
repetition rate.  The draw inverts the Poisson distribution at a number that
is hashed from the seed, the document's id and its text, so a lost task
repeats its draws exactly.  Copies are then dealt to random partitions and put
in random order there, which is one shuffle.

``weights`` gives named sources their share of the mix in text bytes; the
remaining share goes to all other sources (a null source included) in
proportion to their size.  The share of a source without any text is spread
over those that have some.  Null texts count as empty and follow their source's
rate.  Rows that repeat both id and text get the same number of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import free_name

# A higher rate is drawn in several steps, so that an expression carries a bounded number of thresholds.
RATE_AT_ONCE = 1000.0


def poisson_thresholds(rate: float) -> list[float]:
    """P(copies <= k) for k = 0, 1, ... until the rest is below what a double can tell from 1."""
    total, k, out = 0.0, 0, []
    while True:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
        out.append(min(total, 1.0))
        if k > rate and (total >= 1 - 2**-52 or k > rate + 40 * math.sqrt(rate) + 40):
            return [*out[:-1], 1.0]
        k += 1


def repetition_rates(
    docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, text: str = "text", source: str = "source"
) -> dict[str | None, float]:
    """Mean copies per document: one rate per named source, and one under None for all others.

    The mix is meant to hold ``epochs`` times the text of ``docs``.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be shares that add up to at most 1")
    named = F.when(F.col(source).isin(*weights), F.col(source)) if weights else F.lit(None).cast("string")
    rows = docs.groupBy(named.alias("s")).agg(F.sum(F.octet_length(F.col(text))).alias("n")).collect()
    size = {r["s"]: r["n"] or 0 for r in rows}
    total = epochs * sum(size.values())
    shares = dict(weights) | {None: max(0.0, 1 - sum(weights.values()))}
    present = sum(share for s, share in shares.items() if size.get(s)) or 1.0
    return {s: share / present * total / size[s] if size.get(s) else 0.0 for s, share in shares.items()}


def hashed_uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) from the columns' hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    epochs: float = 1.0,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    copy: str = "copy",
) -> DataFrame:
    """The mix: columns of ``docs`` and ``copy`` (from 1), in globally random order."""
    rates = repetition_rates(docs, weights, epochs, text, source)
    copy = free_name(docs, copy)

    def copies(rate: float) -> Column:
        draws = max(1, math.ceil(rate / RATE_AT_ONCE))
        steps = F.array(*[F.lit(p) for p in poisson_thresholds(rate / draws)])

        def draw(*more: Column) -> Column:
            return F.size(F.filter(steps, lambda p: p <= hashed_uniform(seed, F.col(doc_id), F.col(text), *more)))

        # A sum of Poisson draws is a Poisson draw with the sum of the rates.
        return draw() if draws == 1 else F.aggregate(F.sequence(F.lit(1), F.lit(draws)), F.lit(0), lambda n, i: n + draw(i))

    count = copies(rates[None])
    for name in weights:
        count = F.when(F.col(source) == name, copies(rates[name])).otherwise(count)
    many = docs.withColumn(copy, count).filter(F.col(copy) > 0)
    spread = many.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
    place = F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col(text), F.col(copy))
    order = free_name(spread, "place")
    return spread.withColumn(order, place).repartition(F.col(order)).sortWithinPartitions(order).drop(order)
