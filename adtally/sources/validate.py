"""Input checks run before any write: required columns and unique mapping ids."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised when an input breaks a rule the ledger depends on."""


def null_violation(required: Iterable[str]) -> Column:
    """The first required column that is NULL in a row, as text; NULL when the row is valid."""
    return F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required],
        F.lit(None).cast("string"),
    )


def split_required(df: DataFrame, required: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Rows passing the required-column rule, and the rest with a ``reason`` column."""
    required = list(required)
    tagged = df.withColumn("reason", null_violation(required))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def require_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> None:
    """Fail when a table's required columns hold a NULL; one job counts them for all (rows, columns) given by name."""
    counts = [null_counts(rows, required).withColumn("table", F.lit(name)) for name, (rows, required) in tables.items()]
    bad = reduce(DataFrame.unionByName, counts).filter("null_rows > 0").collect()
    if bad:
        found = ", ".join(f"{r['table']}.{r['column']} ({r['null_rows']} rows)" for r in bad)
        raise ValidationError(f"NULL in required columns: {found}")


class NullWatch:
    """Counts NULLs in required columns while a job reads its rows, so that the check needs no scan of its own."""

    def __init__(self) -> None:
        self.watched: dict[str, tuple[DataFrame, list[str], Observation]] = {}

    def over(self, name: str, rows: DataFrame, required: Iterable[str]) -> DataFrame:
        """``rows`` under watch; they must be read by one job, once."""
        required, seen = list(required), Observation(f"{name}-nulls")
        self.watched[name] = rows, required, seen
        return rows.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in required])

    def check(self, any_rows: bool) -> None:
        """Fail if the finished job met a NULL.

        Spark drops the counts of a job that comes to nothing, so one without ``any_rows`` is followed by a scan.
        """
        if not any_rows:
            if self.watched:
                require_not_null({name: (rows, required) for name, (rows, required, _) in self.watched.items()})
            return
        found = [f"{name}.{c} ({n} rows)" for name, (_, _, seen) in self.watched.items() for c, n in seen.get.items() if n]
        if found:
            raise ValidationError(f"NULL in required columns: {', '.join(found)}")


def null_counts(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """One row per required column with the number of rows where it is NULL."""
    required = list(required)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.select(F.expr(f"stack({len(required)}, {stack}) AS (column, null_rows)"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def require_unique_mapping(mapping: DataFrame) -> None:
    """The advertiser lookup must not repeat ids or hold NULLs, or it multiplies events.

    One aggregate pass answers both questions; repeated ids are listed only
    when there are some.
    """
    stats = mapping.agg(
        F.count_if(F.col("line_item_id").isNull()).alias("null_ids"),
        F.count_if(F.col("advertiser").isNull()).alias("null_advertisers"),
        F.count("line_item_id").alias("ids"),
        F.countDistinct("line_item_id").alias("distinct_ids"),
    ).first()
    if stats["null_ids"] or stats["null_advertisers"]:
        raise ValidationError(
            f"line_items_mapping: NULL in required columns "
            f"(line_item_id: {stats['null_ids']}, advertiser: {stats['null_advertisers']})"
        )
    if stats["ids"] == stats["distinct_ids"]:
        return
    dupes = repeated_keys(mapping, "line_item_id").limit(5).collect()
    if dupes:
        raise ValidationError(
            "line_items_mapping: repeated line_item_id " + ", ".join(repr(r["line_item_id"]) for r in dupes)
        )
