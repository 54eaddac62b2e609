"""Stored tables: the ledger and source copies, partitioned Parquet under a catalog name.

Parquet has no row-level update, so the ledger is partitioned by ``date``
and a storage-only ``slot`` column - ``hNN`` for the hourly rows of hour NN,
the event name for daily rows - and every change replaces whole
partitions:

* new rows are written once, to a folder of their own inside the table's
  folder, so a failure while they are computed leaves the table untouched;
* each partition is then pointed at its new folder in the catalog.  Its old
  files stay where they are: at every moment a partition is either the old
  one or the new one, in full;
* in-scope partitions that receive no rows leave the catalog, so withdrawn
  data disappears instead of lingering.

A table without partitions is replaced as a whole in the same way: a load that
fails leaves the previous copy readable.

The catalog alone knows which folders are current.  Sessions that come later or
share a table need the same catalog (a metastore); one that lacks the table refuses
to start it anew over stored rows.  Replaced folders are left for the storage's
retention; only :meth:`PartitionedTable.empty_partitions` deletes rows,
through Spark's writer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sources.schemas import LEDGER, LEDGER_COLUMNS

WRITE_MODES = ("append", "replace", "fail")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_name(prefix: str, path: str) -> str:
    return f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


class PartitionedTable:
    """A Parquet table at ``path``, registered in the session catalog under a stable name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_by: list[str],
        name_prefix: str = "tbl",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.name = _table_name(name_prefix, self.path)
        data_fields = [f for f in schema.fields if f.name not in self.partition_by]
        part_fields = [schema[c] for c in self.partition_by]
        self.column_order = [f.name for f in data_fields] + self.partition_by
        if spark.catalog.tableExists(self.name):
            return
        if self._holds_rows():
            raise RuntimeError(f"{self.path} holds rows, but this session's catalog does not know the table {self.name}; use the catalog that does")
        partitioned = f"PARTITIONED BY ({', '.join(self.partition_by)}) " if self.partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({_ddl(T.StructType(data_fields + part_fields))}) USING parquet "
            f"{partitioned}LOCATION '{self.path}'"
        )

    def _holds_rows(self) -> bool:
        try:
            self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.path}/rows")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    # reading ---------------------------------------------------------------------------------

    def read(self) -> DataFrame:
        """The stored rows, with the declared columns in declared order."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    def is_empty(self) -> bool:
        return self.read().limit(1).count() == 0

    def existing_partitions(self, column: str | None = None, values: Iterable = ()) -> set[tuple]:
        """Partition values in the catalog (metadata only), of all partitions or those with ``column`` in ``values``."""
        wanted = [f" PARTITION ({column} = {_sql_literal(v)})" for v in set(values)] if column else [""]
        out = set()
        for spec in wanted:
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}{spec}").collect():
                out.add(self._values(row[0].split("/")))
        return out

    def _values(self, names: list[str]) -> tuple:
        """Partition values from ``column=value`` names."""
        parts = dict(name.split("=", 1) for name in names)
        return tuple(self._parse(c, unquote(parts[c])) for c in self.partition_by)

    def _parse(self, column: str, text: str):
        if text in ("__HIVE_DEFAULT_PARTITION__", "null"):
            return None
        kind = self.schema[column].dataType
        if isinstance(kind, T.DateType):
            return dt.date.fromisoformat(text)
        if isinstance(kind, (T.IntegerType, T.LongType)):
            return int(text)
        return text

    # placing partitions ------------------------------------------------------------------------

    def _spec(self, values: tuple) -> str:
        return ", ".join(f"{c} = {_sql_literal(v)}" for c, v in zip(self.partition_by, values))

    def _add(self, folders: dict[str, str]) -> None:
        if folders:
            places = " ".join(f"PARTITION ({spec}) LOCATION {_sql_literal(folder)}" for spec, folder in folders.items())
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {places}")

    def _drop(self, partitions: Iterable[tuple]) -> None:
        specs = ", ".join(f"PARTITION ({self._spec(p)})" for p in partitions)
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    # writing ---------------------------------------------------------------------------------

    def _write_rows(self, rows: DataFrame) -> tuple[str, dict[tuple, str]]:
        """Write ``rows`` to a new folder of the table; returns it and the folder of each partition.

        Rows are rebalanced on the partition columns: small partitions come
        together in one task and file, large ones are split over several.
        """
        root = f"{self.path}/rows/{uuid.uuid4().hex}"
        ordered = rows.select(*self.column_order).hint("rebalance", *[F.col(c) for c in self.partition_by])
        ordered.write.partitionBy(*self.partition_by).mode("errorifexists").parquet(root)
        # The names of the files tell the partitions; no row is read again.
        folders = {unquote(file.rsplit("/", 1)[0]) for file in self._written(root).inputFiles()}
        return root, {self._values(f.split("/")[-len(self.partition_by):]): f for f in folders if "=" in f.rsplit("/", 1)[1]}

    def _written(self, root: str, *folders: str) -> DataFrame:
        schema = T.StructType([self.schema[c] for c in self.column_order])
        return self.spark.read.schema(schema).option("basePath", root).parquet(*(folders or (root,)))

    def overwrite_partitions(
        self, rows: DataFrame, scope: Iterable[tuple] | None = None, owned: tuple[str, set] | None = None,
        check: Callable[[bool], None] | None = None,
    ) -> None:
        """Replace every partition that ``rows`` touches, and remove the others that this change owns.

        ``scope`` lists the partition value tuples (in ``partition_by`` order)
        that it owns; rows outside are refused.  Or ``owned`` names a partition
        column and its values: it owns all stored partitions with one of them.
        ``check`` runs once the new rows are written (it is told if there are any) and before
        any partition is replaced; if it raises, the table stays as it was.
        """
        _, folders = self._write_rows(rows)
        if check:
            check(bool(folders))
        if scope is None:
            column, values = owned or (self.partition_by[0], {p[0] for p in folders})
            known = self.existing_partitions(column, values)
            stale = known - set(folders) if owned else set()
        else:
            scope = {tuple(s) for s in scope}
            if not set(folders) <= scope:
                raise ValueError(f"rows fall outside the partitions being replaced: {sorted(set(folders) - scope)[:5]}")
            known = self.existing_partitions(self.partition_by[0], {p[0] for p in scope})
            stale = (known & scope) - set(folders)
        self._replace(folders, known, stale)

    def _replace(self, folders: dict[tuple, str], known: set[tuple], stale: set[tuple]) -> None:
        """Point partitions at their new folders; ``known`` ones are in the catalog, ``stale`` ones leave it."""
        for p in known & set(folders):
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({self._spec(p)}) SET LOCATION {_sql_literal(folders[p])}")
        self._add({self._spec(p): folder for p, folder in folders.items() if p not in known})
        self._drop(stale)
        self.spark.catalog.refreshTable(self.name)

    def empty_partitions(self, partitions: Iterable[tuple]) -> None:
        """Delete the rows of the given partitions (Spark's static overwrite with no rows), then forget them."""
        partitions = set(partitions)
        data_cols = [c for c in self.column_order if c not in self.partition_by]
        nothing = ", ".join(f"CAST(NULL AS {self.schema[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
        for p in partitions:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self._spec(p)}) SELECT {nothing} WHERE false")
        self._replace({}, partitions, partitions)

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows`` (an empty input leaves an empty table)."""
        if self.partition_by:
            _, folders = self._write_rows(rows)
            known = self.existing_partitions()
            self._replace(folders, known, known - set(folders))
        else:
            folder = f"{self.path}/rows/{uuid.uuid4().hex}"
            rows.select(*self.column_order).write.mode("errorifexists").parquet(folder)
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {_sql_literal(folder)}")
            self.spark.catalog.refreshTable(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``: new partitions are placed as written, those that exist get further files."""
        if self.partition_by:
            root, folders = self._write_rows(rows)
            known = self.existing_partitions(self.partition_by[0], {p[0] for p in folders}) & set(folders)
            if known:
                self._written(root, *[folders[p] for p in known]).write.insertInto(self.name, overwrite=False)
            self._replace({p: folder for p, folder in folders.items() if p not in known}, set(), set())
        else:
            rows.select(*self.column_order).write.insertInto(self.name, overwrite=False)
            self.spark.catalog.refreshTable(self.name)

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write by ``append``, ``replace`` or ``fail`` (refuse when the table already holds rows)."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
        if mode == "append":
            self.append(rows)
        elif mode == "replace":
            self.replace_all(rows)
        else:
            if not self.is_empty():
                raise FileExistsError(f"table {self.path} already exists and holds rows")
            self.append(rows)


# --- the ledger ----------------------------------------------------------------------------

LEDGER_STORED = T.StructType(LEDGER.fields + [T.StructField("slot", T.StringType(), False)])


def slot_of(hour: Column, event: Column) -> Column:
    """Storage slot of a ledger row: ``hNN`` for hour NN, else the event (daily rows)."""
    return F.coalesce(F.concat(F.lit("h"), F.lpad(hour.cast("string"), 2, "0")), event)


def hour_slot(hour: int) -> str:
    return f"h{int(hour):02d}"


class LedgerTable:
    """The revenue ledger, partitioned by date and slot."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, LEDGER_STORED, ["date", "slot"], "ledger")
        self.spark = spark
        self.path = self.table.path

    def read(self) -> DataFrame:
        return self.table.read().select(*LEDGER_COLUMNS)

    def read_dates(self, start: dt.date, end: dt.date, hourly_only: bool = False) -> DataFrame:
        """Rows of ``[start, end]``, pruned to those partitions (optionally hourly rows only)."""
        rows = self.table.read().filter(F.col("date").between(F.lit(start), F.lit(end)))
        if hourly_only:
            rows = rows.filter(F.col("slot").startswith("h"))
        return rows.select(*LEDGER_COLUMNS)

    def _with_slot(self, rows: DataFrame) -> DataFrame:
        return rows.select(*LEDGER_COLUMNS).withColumn("slot", slot_of(F.col("rounded_hour"), F.col("event")))

    def replace_slots(self, rows: DataFrame, scope: Iterable[tuple[dt.date, str]], check: Callable[[bool], None] | None = None) -> None:
        """Replace the given (date, slot) partitions by ``rows``, if ``check`` passes; empty ones are cleared."""
        self.table.overwrite_partitions(self._with_slot(rows), scope, check=check)

    def replace_hours(self, rows: DataFrame, slots: Iterable[tuple[dt.date, int]], check: Callable[[bool], None] | None = None) -> None:
        """Replace hourly slots; the date's daily rows (other slots) stay."""
        self.replace_slots(rows, [(d, hour_slot(h)) for d, h in slots], check)

    def replace_daily(self, rows: DataFrame, event: str, dates: Iterable[dt.date]) -> None:
        """Replace the daily rows of one revenue kind on the given dates."""
        self.replace_slots(rows, [(d, event) for d in dates])

    def rewrite(self, rows: DataFrame) -> None:
        """Swap in rewritten partitions (row count preserved, e.g. after a revenue update)."""
        self.table.overwrite_partitions(self._with_slot(rows), None)

    def write(self, rows: DataFrame, mode: str) -> None:
        self.table.write(self._with_slot(rows), mode)

    def row_count(self) -> int:
        return self.read().count()
