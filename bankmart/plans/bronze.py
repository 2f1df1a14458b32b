"""Bronze layer: land the raw feeds unchanged, with lineage.

Transactions get their delivery date from the landed path and are
partitioned by it; every landed row carries the run's single load time.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart import schemas
from bankmart.functions import delivery_date
from bankmart.plans.context import RunContext
from bankmart.sources.csv_feeds import read_csv
from bankmart.sources.warehouse import overwrite_partition, read_table, write_table

BRONZE_TXN_COLUMNS = [f.name for f in schemas.TXN_FEED_LANDED.fields] + ["ingest_date", "ingest_ts"]
BRONZE_UPDATE_COLUMNS = [f.name for f in schemas.TXN_FEED_LANDED.fields] + ["ingest_ts"]


def stamp(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))


def bronze_transactions(feed: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Feed rows unchanged plus ingest_date (from the path) and ingest_ts."""
    return stamp(feed.withColumn("ingest_date", delivery_date("source_file")), run_ts).select(
        *BRONZE_TXN_COLUMNS)


def _land(ctx: RunContext, table: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    path = ctx.fresh_path("bronze", table)
    write_table(rows, path, partition_by=partition_by)
    ctx.adopt("bronze", table, path)
    ctx.mark_built(f"bronze.{table}")
    return read_table(ctx.spark, path).select(*rows.columns)


def land_transactions_into(ctx: RunContext, run_ts: _dt.datetime | None = None) -> DataFrame:
    rows = bronze_transactions(ctx.feeds.txn_feed, run_ts or ctx.run_ts)
    return _land(ctx, "transactions", rows, partition_by="ingest_date")


def land_corrections_into(ctx: RunContext, run_ts: _dt.datetime | None = None) -> DataFrame:
    rows = stamp(ctx.feeds.txn_updates, run_ts or ctx.run_ts).select(*BRONZE_UPDATE_COLUMNS)
    return _land(ctx, "txn_updates", rows)


def land_reference_feed_into(ctx: RunContext, name: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    return _land(ctx, name, stamp(getattr(ctx.feeds, name), run_ts or ctx.run_ts))


def land_csv_folder(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land a folder of ordinary headered CSV files as typed bronze tables:
    txn_feed*.csv, and one <feed>.csv for each other feed.  Transactions take
    their delivery date from a dt=YYYY-MM-DD in the file's name.

    Returns a profile of every landed column: rows, filled ones, and distinct
    values compared exactly."""
    ctx = RunContext(spark, folder, run_ts=run_ts)
    landed = {}
    for feed, schema in schemas.FEEDS.items():
        transactions = feed == "txn_feed"
        columns = [f for f in schema.fields if f.name not in ("source_file", "line_no")]
        rows = read_csv(spark, os.path.join(folder, f"{feed}*.csv" if transactions else f"{feed}.csv"), StructType(columns))
        if transactions:
            rows = rows.withColumn("ingest_date", delivery_date("file_name"))
        table = "transactions" if transactions else feed
        landed[table] = _land(ctx, table, stamp(rows.drop("file_name"), ctx.run_ts), "ingest_date" if transactions else None).drop("ingest_ts")
    return profile_columns(landed)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, filled, distinct_values) for every
    column.  Values are counted per task before they are shuffled, so a very
    common one costs no more than a rare one."""
    def values(table: str, df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        return df.select(F.lit(table).alias("table_name"), F.explode(cells).alias("cell")).select("table_name", "cell.*")

    key = ["table_name", "column_name"]
    counted = (reduce(DataFrame.union, [values(*t) for t in tables.items()]).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*key).agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                  F.count("value").alias("distinct_values")))
    # Columns of empty tables have no values to count.
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return columns.join(counted, key, "left").fillna(0)


def land_day_into(ctx: RunContext, day: _dt.date, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land one delivery day: replace only partition ingest_date = day."""
    rows = bronze_transactions(ctx.feeds.txn_feed, run_ts or ctx.run_ts).where(F.col("ingest_date") == F.lit(day))
    path = ctx.landed_path("transactions")
    overwrite_partition(rows, path, "ingest_date", [day] if rows.isEmpty() else [])
    ctx.adopt("bronze", "transactions", path)
    ctx.mark_built("bronze.transactions")
    return (read_table(ctx.spark, path)
            .where(F.col("ingest_date") == F.lit(day)).select(*BRONZE_TXN_COLUMNS))
