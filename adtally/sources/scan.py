"""Reading source tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.schemas import SOURCES


def source_path(tables_dir: str, name: str) -> str:
    """Location of one source table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (never inferred)."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(tables_dir, name))


class Sources:
    """The six inputs of the ledger, read lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.tables_dir, name)

    @property
    def events(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "ad_events")

    @property
    def mapping(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "line_items_mapping")

    @property
    def actuals(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "gam_data_transfer")

    @property
    def ssp(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "ssp_report")

    @property
    def partner_reports(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "demand_partner_reports")

    @property
    def syndication(self) -> DataFrame:
        return read_source(self.spark, self.tables_dir, "syndication_revenue")
