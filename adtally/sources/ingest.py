"""Loading raw source files into stored tables under their declared schemas.

Rows breaking a required-column rule are set aside in a quarantine table
with the reason, never silently dropped or repaired.

A source comes in deliveries.  A delivery replaces what it brought before, both
stored and quarantined, and nothing else, so loading it again (or rerunning
after a stop) adds no row twice.  Daily reports are delivered by report date.
Events are delivered by the date they were ingested on, and their table is
partitioned by event date and delivery date: late rows add to an earlier day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import expressions as X
from adtally.session import removed_staging, stage_table
from adtally.sources import validate
from adtally.sources.scan import read_source, source_path
from adtally.sources.schemas import REQUIRED, SOURCES
from adtally.sources.store import PartitionedTable


DELIVERY_DATE = "delivery_date"

# Columns that hold 0 where a delivery lacks them.
MEASURES = {
    "cpm", "cpm_usd", "impressions", "revenue_usd", "article_count", "flat_fee", "revenue_share", "total_revenue"
}


@dataclass(frozen=True)
class IngestSpec:
    """How a source is stored: its partition date, derived from a column when needed.

    ``delivered`` is the column whose date tells deliveries apart; without it
    the partition date does.
    """

    date_column: str
    derive_from: str | None = None
    delivered: str | None = None

    @property
    def partitions(self) -> list[str]:
        return [self.date_column, DELIVERY_DATE] if self.delivered else [self.date_column]

    def date_expr(self) -> Column:
        return X.event_date(self.derive_from) if self.derive_from else F.col(self.date_column)


INGEST: dict[str, IngestSpec] = {
    "ad_events": IngestSpec("event_date", "timestamp", "ingested_at"),
    "gam_data_transfer": IngestSpec("transfer_date", "timestamp"),
    "ssp_report": IngestSpec("report_date"),
    "demand_partner_reports": IngestSpec("report_date"),
    "syndication_revenue": IngestSpec("transaction_date"),
}


def stored_schema(name: str) -> T.StructType:
    spec = INGEST[name]
    schema = SOURCES[name]
    if spec.derive_from:
        schema = T.StructType(schema.fields + [T.StructField(spec.date_column, T.DateType())])
    if spec.delivered:
        schema = T.StructType(schema.fields + [T.StructField(DELIVERY_DATE, T.DateType())])
    return schema


def quarantine_schema(name: str) -> T.StructType:
    return T.StructType(stored_schema(name).fields + [T.StructField("reason", T.StringType(), False)])


class SourceTables:
    """The stored copy of one source and its quarantine, under one folder."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.name = name
        spec = INGEST[name]
        self.table = PartitionedTable(spark, f"{path}/{name}", stored_schema(name), spec.partitions, name)
        self.quarantine = PartitionedTable(
            spark, f"{path}/{name}_quarantine", quarantine_schema(name), spec.partitions, f"{name}_q"
        )


def split_source(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows passing the required-column rule (with their partition date), and the rest with a reason."""
    spec = INGEST[name]
    absent = {f.name: F.lit(0).cast(f.dataType) for f in SOURCES[name].fields if f.name in MEASURES - set(raw.columns)}
    dated = raw.withColumns(absent) if absent else raw
    if spec.derive_from:
        dated = dated.withColumn(spec.date_column, spec.date_expr())
    if spec.delivered:
        dated = dated.withColumn(DELIVERY_DATE, X.event_date(spec.delivered))
    return validate.split_required(dated, REQUIRED[name])


def ingest(raw: DataFrame, name: str, tables: SourceTables) -> None:
    """Store the deliveries in ``raw`` in place of what they brought before; quarantine rule breakers."""
    good, bad = split_source(raw, name)
    last = INGEST[name].partitions[-1]
    both = good.select(last).unionByName(bad.select(last))
    deliveries = {r[0] for r in both.distinct().collect()}
    for table, rows in ((tables.table, good), (tables.quarantine, bad)):
        table.overwrite_partitions(rows, owned=(last, deliveries))


def split_deliveries(rows: DataFrame, delivered: Column) -> DataFrame:
    """``rows`` staged by delivery date: one pass over the input, however many deliveries it holds."""
    return stage_table(rows.withColumn(DELIVERY_DATE, delivered), "deliveries", DELIVERY_DATE)


def delivery_dates(*deliveries: DataFrame) -> list[dt.date]:
    """The dates on which one of the split inputs brings something, in order."""
    return sorted({r[0] for split in deliveries for r in split.select(DELIVERY_DATE).distinct().collect()})


def one_delivery(deliveries: DataFrame, date: dt.date) -> DataFrame:
    """What a split input brings on ``date``."""
    return deliveries.filter(F.col(DELIVERY_DATE) == F.lit(date)).drop(DELIVERY_DATE)


@removed_staging()
def deliver_in_turn(raw: DataFrame, tables: SourceTables, times: int = 1) -> None:
    """Ingest ``raw`` one delivery after the other, in date order, and all of them ``times`` times."""
    deliveries = split_deliveries(raw, X.event_date(INGEST[tables.name].delivered))
    for date in delivery_dates(deliveries) * times:
        ingest(one_delivery(deliveries, date), tables.name, tables)


def ingest_file(spark: SparkSession, tables_dir: str, name: str, out_path: str) -> SourceTables:
    """Load a source file; a measure that the file lacks is stored as 0."""
    tables = SourceTables(spark, name, out_path)
    delivered = set(spark.read.parquet(source_path(tables_dir, name)).columns)
    raw = read_source(spark, tables_dir, name)
    ingest(raw.drop(*(MEASURES - delivered)), name, tables)
    return tables


def purge_before(table: PartitionedTable, cutoff) -> list:
    """Remove the date partitions older than ``cutoff`` (retention)."""
    expired = [p for p in table.existing_partitions() if p[0] is not None and p[0] < cutoff]
    table.empty_partitions(expired)
    return expired
