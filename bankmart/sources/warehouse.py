"""The warehouse: table locations, replacing writes, catalog publishing and
versioned tables.

Layout under one warehouse root:

    bronze/<table>/build=<id>/             Parquet, one folder per build
    silver/<table>/build=<id>/             transactions partitioned by posting_date
    quarantine/transactions/build=<id>/    Parquet
    versions/<table>/data/snapshot_id=N/   one full copy per version
    versions/<table>/history/              (snapshot_id, committed_at, operation)
    gold/<table>/build=<id>/               published by name
    names/                                 which data each published name stands for

A scheduled run names its builds by its run time, so a restart rewrites
the same folders; ad-hoc builds get fresh folders.

Versioned tables keep every version in full and let readers trust only the
ids recorded in the history, so a half-written version is never read.
Publishing writes a fresh location and then points the name at it, so a
reader by name sees either the old table or the new one, never a mix.  Names
are recorded in the warehouse, because a session's catalog may end with it.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

HISTORY_SCHEMA = StructType([
    StructField("snapshot_id", LongType(), False),
    StructField("committed_at", TimestampType(), True),
    StructField("operation", StringType(), True),
])
# A third smaller than Spark's default, at little more work.
COMPRESSION = "zstd"
# Files that a task may fill at a time instead of sorting its rows by partition first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
NAMES_SCHEMA = "name string, location string, published_at timestamp"


def write_table(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> None:
    """Replace the Parquet dataset at `path` (static overwrite).  A partitioned
    write is rebalanced on its partition column first, so each task writes few
    files and AQE splits an oversized date instead of one task taking it all.
    Rows that are `gathered` by that column already are written where they are.
    Each task then has few values, and fills one file for each without sorting,
    which would spill."""
    writer_df = df
    if partition_by and not gathered:
        writer_df = df.hint("rebalance", partition_by)
    writer = writer_df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    if gathered:
        conf.set(OPEN_FILES, "64")
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def overwrite_partition(df: DataFrame, path: str, partition_by: str, emptied: list | None = None) -> None:
    """Replace only the partitions of `path` that `df` holds (dynamic
    overwrite).  That leaves alone partitions without rows in `df`, so those
    among `emptied`, the values whose rows are all gone, get an empty dataset."""
    rows = df.drop(partition_by)
    for value in emptied or ():
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/{partition_by}={name}")
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("compression", COMPRESSION)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet dataset exists at `path`."""
    try:
        spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to `path` finished: Spark leaves a _SUCCESS marker
    only when the job commits, never after a failed or interrupted write."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).columns
    except Exception:
        return False
    return True


def qualified(namespace: str, table: str) -> str:
    return f"spark_catalog.{namespace}.{table}"


def register_table(spark: SparkSession, namespace: str, table: str, location: str) -> DataFrame:
    """Point `namespace.table` in the session catalog at the Parquet data in
    `location`, replacing the previous registration."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{namespace}")
    name = qualified(namespace, table)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(location).schema:
            # Readers by name see the old rows until the location changes.
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def record_name(spark: SparkSession, root: str, namespace: str, table: str, location: str) -> None:
    """Make `namespace.table` stand for the data in `location` for every
    session that uses the warehouse at `root`."""
    entry = spark.createDataFrame([(f"{namespace}.{table}", location, _dt.datetime.now())], NAMES_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(root, "names"))


def named_location(spark: SparkSession, root: str, namespace: str, table: str) -> str:
    """Where the data of a published table is, by the warehouse's own record."""
    names, found = os.path.join(root, "names"), None
    if table_exists(spark, names):
        found = (read_table(spark, names, NAMES_SCHEMA).where(F.col("name") == f"{namespace}.{table}")
                 .agg(F.max_by("location", F.struct("published_at", "location"))).first()[0])
    if found is None:
        raise ValueError(f"no table is published as {namespace}.{table} in {root}")
    return found


def open_table(spark: SparkSession, root: str, namespace: str, table: str) -> DataFrame:
    """A published table by its name, in whatever session; nothing is built."""
    return register_table(spark, namespace, table, named_location(spark, root, namespace, table))


class VersionedTable:
    """A table kept as full versions plus a history of commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.data_path = os.path.join(root, "data")
        self.history_path = os.path.join(root, "history")

    @classmethod
    def published(cls, spark: SparkSession, root: str, namespace: str, table: str) -> tuple[VersionedTable, int]:
        """The versioned table that a name stands for, and the version it gives."""
        data, version = os.path.split(named_location(spark, root, namespace, table))
        return cls(spark, os.path.dirname(data)), int(version.partition("=")[2])

    def history(self) -> DataFrame:
        """Committed versions in commit order (committed_at, then id)."""
        if not table_exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return (read_table(self.spark, self.history_path, HISTORY_SCHEMA)
                .orderBy("committed_at", "snapshot_id"))

    def _next_id(self) -> int:
        latest = self.history().agg(F.max("snapshot_id")).first()[0]
        return 1 if latest is None else int(latest) + 1

    def commit(self, df: DataFrame, operation: str, committed_at: _dt.datetime | None = None) -> int:
        """Write `df` in full as a new version, then record it in the history.
        A crash before the history row leaves an unrecorded folder that readers
        ignore and the next commit of the same id replaces."""
        snapshot_id = self._next_id()
        committed_at = committed_at or _dt.datetime.now().replace(microsecond=0)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(os.path.join(self.data_path, f"snapshot_id={snapshot_id}"))
        entry = self.spark.createDataFrame([(snapshot_id, committed_at, operation)], HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.history_path)
        return snapshot_id

    def committed_at(self, when: _dt.datetime) -> int | None:
        """The last version that the history records for `when`, if any."""
        return self.history().where(F.col("committed_at") == F.lit(when)).agg(F.max("snapshot_id")).first()[0]

    def resolve(self, snapshot_id: int | None = None, oldest: bool = False) -> int:
        """A version id that the history knows: the given one, the oldest, or
        by default the latest.  Raises a clear error on an empty history."""
        hist = self.history()
        if snapshot_id is not None:
            if hist.where(F.col("snapshot_id") == snapshot_id).limit(1).count() == 0:
                raise ValueError(f"version {snapshot_id} is not in the history of {self.root}")
            return int(snapshot_id)
        pick = F.min_by if oldest else F.max_by
        found = hist.agg(pick("snapshot_id", F.struct("committed_at", "snapshot_id"))).first()[0]
        if found is None:
            raise ValueError(f"table {self.root} has no committed versions")
        return int(found)

    def read(self, snapshot_id: int | None = None, oldest: bool = False) -> DataFrame:
        """Rows of one version (latest by default).  The version is a
        partition filter, so Spark scans only that version's folder."""
        sid = self.resolve(snapshot_id, oldest)
        return (self.spark.read.parquet(self.data_path)
                .where(F.col("snapshot_id") == F.lit(sid))
                .drop("snapshot_id"))

    def version_path(self, snapshot_id: int) -> str:
        return os.path.join(self.data_path, f"snapshot_id={snapshot_id}")

    def totals(self, amount: str) -> DataFrame:
        """The history with each version's rows and its exact sum of `amount`."""
        seen = (self.spark.read.parquet(self.data_path).groupBy(F.col("snapshot_id").cast("bigint").alias("snapshot_id"))
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col(amount).cast("decimal(38,2)")).alias("total_amount")))
        return self.history().join(seen, "snapshot_id", "left").select(
            "snapshot_id", "committed_at", "operation", F.coalesce("row_count", F.lit(0)).alias("row_count"), "total_amount")

    def row_counts(self) -> DataFrame:
        """Rows per committed version, counted from the stored data."""
        counts = (self.spark.read.parquet(self.data_path)
                  .groupBy(F.col("snapshot_id").cast("bigint").alias("snapshot_id"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        return self.history().join(counts, "snapshot_id", "left").select(
            "snapshot_id", "committed_at", "operation",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def catalog_inventory(spark: SparkSession, namespaces: tuple[str, ...]) -> DataFrame:
    """Namespaces, tables and columns of the session catalog as one table:
    (namespace, table_name, column_name, data_type, ordinal).  This is catalog
    metadata, a few rows per table, so it is gathered on the driver."""
    rows = []
    known = {db.name for db in spark.catalog.listDatabases()}
    for ns in namespaces:
        if ns not in known:
            continue
        for t in spark.catalog.listTables(ns):
            if t.isTemporary:
                continue
            for i, c in enumerate(spark.catalog.listColumns(f"{ns}.{t.name}"), start=1):
                rows.append((ns, t.name, c.name, c.dataType, i))
    schema = "namespace string, table_name string, column_name string, data_type string, ordinal int"
    return spark.createDataFrame(rows, schema)
