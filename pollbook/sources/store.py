"""The campaign store: the 20 model tables as Parquet tables in a Spark catalog database.

The store is append-only. A batch is validated against every declared rule before it is
written (one violation rejects the whole batch), and rows that a load rejects go to a
quarantine table with their reason. Intermediate results are materialised as Parquet under
the store's folder so that a job never reads a table it is about to append to.
"""

from __future__ import annotations

import itertools
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from pollbook.model import AUDIT_COLUMN, LOAD_ORDER, TABLES
from pollbook.session import run_folder

QUARANTINE_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("record_ref", LongType()),
    StructField("table_name", StringType()), StructField("reason", StringType()),
    StructField("load_date", DateType()),
])

INCOME_ORIGIN_SCHEMA = StructType([
    StructField("finances_income_id", LongType()), StructField("donation_ref", LongType()),
    StructField("run_id", StringType()),
])

# Table property with the largest id that an append has stored.
LAST_ID = "pollbook.last_id"

LOAD_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("table_name", StringType()),
    StructField("appended_rows", LongType()), StructField("rejected_rows", LongType()),
    StructField("load_date", DateType()), StructField("feed_day", DateType()),
])


def with_defaults(rows: DataFrame, spec) -> DataFrame:
    """Fill columns that ``rows`` omits with their declared default (NULL if none).

    Only absent columns are filled: a column that is present keeps its NULLs.
    """
    for c in spec.columns:
        if c.name not in rows.columns:
            rows = rows.withColumn(c.name, F.lit(c.default).cast(c.dtype))
    return rows


class BatchRejected(Exception):
    """A batch broke at least one rule; nothing was written."""

    def __init__(self, table: str, violations: int, sample: list):
        super().__init__(f"{table}: {violations} violating rows, e.g. {sample[:5]}")
        self.table = table
        self.violations = violations
        self.sample = sample


@dataclass
class AppendResult:
    table: str
    appended: int


class CampaignStore:
    """The model tables of one dataset, kept as a catalog database of Parquet tables."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 database: str | None = None, buckets: int | None = None):
        self.spark = spark
        # Bucket count of the bucketed tables, fixed when the dataset is created.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.location = location or run_folder(spark, "store")
        self.database = database or f"pollbook_{uuid.uuid4().hex[:12]}"
        self._stage_ids = itertools.count()
        # Appends to one shared table from concurrent loads must not overlap.
        self._side_lock = threading.Lock()
        self._index_lock = threading.RLock()

    # -- definition ------------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def rebuild(self, with_audit: bool = True) -> "CampaignStore":
        """Drop the dataset if it exists and create all tables empty with their types.

        Tables are external and placed in a folder new to this run, so dropping the
        dataset removes catalog entries only and never deletes earlier files.
        """
        run = uuid.uuid4().hex[:8]
        if self.spark.catalog.databaseExists(self.database):
            managed = [t.name for t in self.spark.catalog.listTables(self.database)
                       if t.tableType == "MANAGED"]
            if managed:
                raise ValueError(f"{self.database} holds managed tables {managed}; dropping it "
                                 "would delete their files, so it is not rebuilt")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{self.location}/db-{run}'")
        for t in LOAD_ORDER:
            self._create_table(t, t, with_audit, f"{self.location}/tables-{run}/{t}")
        self._create_side_table("quarantine", QUARANTINE_SCHEMA, run)
        self._create_side_table("load_log", LOAD_LOG_SCHEMA, run)
        self._create_side_table("income_origin", INCOME_ORIGIN_SCHEMA, run)
        return self

    def _create_table(self, name: str, like: str, with_audit: bool, path: str) -> None:
        spec = TABLES[like]
        layout = ""
        if spec.buckets_on:
            cols = ", ".join(f"`{c}`" for c in spec.buckets_on)
            layout = f" CLUSTERED BY ({cols}) INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({spec.ddl(with_audit)}) "
                       f"USING parquet{layout} LOCATION '{path}'")

    def create_like(self, table: str, name: str) -> str:
        """Create an empty table with the columns and buckets of ``table``; returns its folder."""
        path = f"{self.location}/{name}"
        self._create_table(name, table, self.has_audit_column(table), path)
        return path

    def fill(self, name: str, rows: DataFrame) -> None:
        """Write ``rows``, partitioned as they are, to a table made by ``create_like``."""
        rows.write.insertInto(self.name(name))
        self.spark.catalog.refreshTable(self.name(name))

    def point_to(self, table: str, path: str) -> None:
        """Let ``table`` read the files in ``path`` from now on."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(table))

    def _create_side_table(self, table: str, schema: StructType, run: str) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) "
                       f"USING parquet LOCATION '{self.location}/tables-{run}/{table}'")

    def copy_from(self, other: "CampaignStore", with_audit: bool = True,
                  leave_empty: tuple[str, ...] = ()) -> "CampaignStore":
        """Recreate this dataset holding the rows of ``other``'s model tables, except the
        tables in ``leave_empty``."""
        self.rebuild(with_audit)
        for t in LOAD_ORDER:
            if t in leave_empty:
                continue
            rows = other.table(t)
            cols = TABLES[t].column_names + ([AUDIT_COLUMN] if with_audit else [])
            self._bucketed(rows.select(*cols), t).write.insertInto(self.name(t))
            self.spark.catalog.refreshTable(self.name(t))
            if TABLES[t].serial:
                self._note_last_id(t, other.max_id(t))
        return self

    def has_audit_column(self, table: str) -> bool:
        return AUDIT_COLUMN in self.spark.table(self.name(table)).columns

    def add_audit_column(self, table: str, change_date: str) -> bool:
        """Add ``record_ts`` if absent; stored rows read ``change_date``. True when added."""
        if self.has_audit_column(table):
            return False
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS "
                       f"(`{AUDIT_COLUMN}` DATE DEFAULT DATE'{change_date}')")
        # Stored rows keep the change date; later ones get the day they are inserted.
        self.spark.sql(f"ALTER TABLE {self.name(table)} ALTER COLUMN `{AUDIT_COLUMN}` SET DEFAULT current_date()")
        return True

    # -- reading ---------------------------------------------------------------------
    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def max_id(self, table: str) -> int:
        """The largest id given out; for incomes also by a run that stopped before it stored them.

        Every append notes its last id with the table. Only ids above that are looked for, in case a
        run stopped between the two, and the statistics in the Parquet files rule out all others.
        """
        serial, noted = TABLES[table].serial, self._noted_last_id(table)
        tables = [table, "income_origin"] if table == "finances_income" else [table]
        return max(int(self.table(t).filter(F.col(serial) > noted).agg(F.max(serial)).first()[0] or noted)
                   for t in tables)

    def _noted_last_id(self, table: str) -> int:
        noted = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        return int(noted.get(LAST_ID, 0))

    def _note_last_id(self, table: str, last: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{LAST_ID}' = '{last}')")

    def index(self, name: str, table: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``build(rows of table)``, kept in the store and extended by the rows that came since.

        ``build`` has to turn each row into its entries on its own. Stored rows never change and new
        ones have larger ids, so only rows above the last id that the index covers are built. Each
        extension is a partition, added once it is written in full: a stopped run leaves none.
        """
        serial = TABLES[table].serial
        with self._index_lock:
            last = self.max_id(table)
            if not self.spark.catalog.tableExists(self.name(name)):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in build(self.table(table)).schema)
                self.spark.sql(f"CREATE TABLE {self.name(name)} ({columns}, up_to BIGINT) USING parquet "
                               f"PARTITIONED BY (up_to) LOCATION '{self.location}/{name}-{uuid.uuid4().hex[:8]}'")
            parts = self.spark.sql(f"SHOW PARTITIONS {self.name(name)}").collect()
            covered = max((int(p.partition.split("=")[1]) for p in parts), default=0)
            if last > covered:
                path = f"{self.location}/{name}-{uuid.uuid4().hex[:8]}"
                build(self.table(table).filter(F.col(serial) > covered)).write.parquet(path)
                self.spark.sql(f"ALTER TABLE {self.name(name)} ADD PARTITION (up_to = {last}) LOCATION '{path}'")
        # The bound makes Spark look at the sizes of the partitions when it plans a join.
        return self.table(name).filter(F.col("up_to") <= last).drop("up_to")

    def is_empty(self, table: str) -> bool:
        return self.table(table).isEmpty()

    # -- writing ---------------------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` as Parquet in this store's folder and read it back.

        Cuts the lineage: later reads neither recompute the plan nor see tables that
        change afterwards.
        """
        path = f"{self.location}/stage/{label}-{next(self._stage_ids)}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, table: str, rows: DataFrame, load_date: str | None,
               keep_audit: bool = False) -> int:
        """Validate ``rows`` against the table's rules, then append them.

        ``rows`` should be materialised (see ``stage``). Raises ``BatchRejected`` and
        writes nothing if any row breaks a rule. New rows get ``load_date`` as their audit
        date, unless ``keep_audit`` keeps the audit dates that ``rows`` carry.
        """
        from pollbook.operators.constraints import batch_violations

        spec = TABLES[table]
        rows = with_defaults(rows, spec)
        violations = batch_violations(rows, spec, self)
        found = violations.count()
        if found:
            sample = [tuple(r) for r in violations.limit(20).collect()]
            raise BatchRejected(table, found, sample)
        appended, last = rows.agg(F.count(F.lit(1)), F.max(spec.serial) if spec.serial else F.lit(None)).first()
        columns = [F.col(c) for c in spec.column_names]
        if self.has_audit_column(table):
            if keep_audit and AUDIT_COLUMN in rows.columns:
                stamp = F.col(AUDIT_COLUMN)
            else:
                stamp = F.lit(load_date).cast("date") if load_date else F.current_date()
            columns.append(stamp.alias(AUDIT_COLUMN))
        out = self._bucketed(rows.select(*columns), table)
        out.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        if last is not None:
            self._note_last_id(table, max(last, self._noted_last_id(table)))
        return appended

    def _bucketed(self, rows: DataFrame, table: str) -> DataFrame:
        """Rows hash-partitioned like the table's buckets, so each write task fills exactly
        one bucket and an append adds one file per bucket."""
        cols = TABLES[table].buckets_on
        return rows.repartition(self.buckets, *cols) if cols else rows

    def quarantine(self, rejects: DataFrame, load_date: str | None) -> None:
        stamp = F.lit(load_date).cast("date") if load_date else F.current_date()
        with self._side_lock:
            rejects.select("feed", "record_ref", "table_name", "reason",
                           stamp.alias("load_date")).write.insertInto(self.name("quarantine"))
            self.spark.catalog.refreshTable(self.name("quarantine"))

    def record_income_origin(self, incomes: DataFrame, run_id: str) -> None:
        """Remember which donation record each new income came from, for this run."""
        with self._side_lock:
            incomes.select("finances_income_id", "donation_ref", F.lit(run_id).alias("run_id")
                           ).write.insertInto(self.name("income_origin"))
            self.spark.catalog.refreshTable(self.name("income_origin"))

    def income_origin(self, run_id: str | None) -> DataFrame:
        """Which donation each income of a run came from; of all runs if ``run_id`` is None."""
        origin = self.table("income_origin")
        if run_id is not None:
            origin = origin.filter(F.col("run_id") == run_id)
        return origin.select("finances_income_id", "donation_ref")

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in place of everything in a table beside the model, which may be new.

        They are written to a new folder, to which the table then points: readers see all the
        old rows or all the new ones, and a stopped job leaves the old.
        """
        path = f"{self.location}/{table}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        with self._side_lock:
            if self.spark.catalog.tableExists(self.name(table)):
                self.point_to(table, path)
            else:
                self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
        return self.spark.table(self.name(table))

    def log_load(self, run_id: str, table: str, appended: int, rejected: int,
                 load_date: str | None, feed_day: str | None = None) -> None:
        row = [(run_id, table, int(appended), int(rejected), load_date, feed_day)]
        df = self.spark.createDataFrame(
            row, "run_id string, table_name string, appended_rows bigint, rejected_rows bigint,"
                 " load_date string, feed_day string")
        with self._side_lock:
            df.select("run_id", "table_name", "appended_rows", "rejected_rows",
                      F.col("load_date").cast("date"), F.col("feed_day").cast("date")
                      ).write.insertInto(self.name("load_log"))
            self.spark.catalog.refreshTable(self.name("load_log"))

    def logged(self, run_id: str) -> dict[str, tuple[int, int]]:
        rows = (self.table("load_log").filter(F.col("run_id") == run_id)
                .select("table_name", "appended_rows", "rejected_rows").collect())
        return {r[0]: (r[1], r[2]) for r in rows}

    def loaded_days(self) -> set:
        """Days whose loads into all tables are logged; a day that stopped halfway is not one."""
        days = (self.table("load_log").filter(F.col("feed_day").isNotNull()).groupBy("feed_day")
                .agg(F.countDistinct("table_name").alias("tables")).filter(F.col("tables") >= len(TABLES)))
        return {r.feed_day for r in days.collect()}
