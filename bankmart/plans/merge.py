"""Corrections applied in place: upsert correction rows into an existing
silver table and its quarantine by txn_id, rewriting only the posting_date
partitions they touch.

A merge recomputes every row of the affected ids from the original rows'
replacement set (all corrections seen so far for those ids), so applying
the same batch twice leaves the same tables: the merge is idempotent, which
is what lets a restarted stream replay its last batch safely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.operators.skew import hot_keys
from bankmart.plans import silver as silver_steps
from bankmart.plans.context import RunContext
from bankmart.session import ScratchTables, ensure_checkpoint_dir
from bankmart.sources.warehouse import overwrite_partition, read_table, write_table


MERGE_QUARANTINE_COLUMNS = schemas.QUARANTINE_COLUMNS + ["record_source"]


def build_base(spark: SparkSession, feed: DataFrame, accounts: DataFrame, labels: DataFrame,
               silver_path: str, quarantine_path: str) -> None:
    """Silver and quarantine built from the feed alone, as before any
    correction.  The quarantine kept for merging also records each row's
    origin, so a merge can tell original rejects from rejected corrections."""
    checked = silver_steps.attach_accounts(silver_steps.standardize(
        silver_steps.correct(silver_steps.deduplicate(feed), feed.where(F.lit(False)))), accounts,
        hot_keys(feed, "account_id")).select(*schemas.CHECKED_COLUMNS)
    with ScratchTables(spark) as scratch:
        checked = scratch.write(checked)
        write_table(checked.where(F.col("bad_reason").isNotNull()).select(*MERGE_QUARANTINE_COLUMNS), quarantine_path,
                    partition_by="posting_date")
        write_table(silver_steps.label(checked, labels), silver_path, partition_by="posting_date")


def corrected_rows(corrections: DataFrame, accounts: DataFrame, labels: DataFrame,
                   extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(silver rows, rejected rows) of correction rows, through the same
    standardising, validation and labelling as every other row."""
    checked = silver_steps.attach_accounts(silver_steps.standardize(
        corrections.select(*schemas.TXN_COLUMNS).withColumn("record_source", F.lit(config.SOURCE_CORRECTION))
        .select(*silver_steps.CORRECTED_COLUMNS)), accounts)
    return silver_steps.label(checked, labels, extra), checked.where(F.col("bad_reason").isNotNull())


def _replaced(df: DataFrame, ids: DataFrame) -> DataFrame:
    """`df` with a flag `_replaced`: its id is being corrected, or it is an
    earlier correction without an id (those are re-inserted whole)."""
    hit = ids.withColumn("_hit", F.lit(True))
    return (df.join(hit, "txn_id", "left")
            .withColumn("_replaced", F.coalesce(F.col("_hit"), F.lit(False))
                        | (F.col("txn_id").isNull() & (F.col("record_source") == config.SOURCE_CORRECTION)))
            .drop("_hit"))


def _replace_rows(table: str, ids: DataFrame, inserted: DataFrame) -> None:
    """Put `inserted` in the place of all rows of `ids` in the table at that
    path.  Days that neither lose nor gain a row keep their files."""
    # The schema is given, since a table without rows has no file to tell it.
    current = _replaced(read_table(ids.sparkSession, table, inserted.schema).select(*inserted.columns), ids)
    dates = (current.where("_replaced").select(F.col("posting_date").alias("_day"))
             .unionByName(inserted.select(F.col("posting_date").alias("_day"))).distinct())
    kept = (current.where(~F.col("_replaced"))
            .join(dates, F.col("posting_date").eqNullSafe(F.col("_day")), "left_semi")
            .select(*inserted.columns))
    partitions = kept.unionByName(inserted).checkpoint()
    filled = partitions.select(F.col("posting_date").alias("_day")).distinct()
    # Days whose last row has moved away; at most one per date of the table.
    emptied = [r[0] for r in dates.exceptAll(filled).collect()]
    overwrite_partition(partitions, table, "posting_date", emptied)


def merge_corrections(spark: SparkSession, corrections: DataFrame, accounts: DataFrame, labels: DataFrame,
                      silver_path: str, quarantine_path: str) -> None:
    """Upsert `corrections` into the silver and quarantine tables.

    `corrections` must hold every correction seen so far for the ids being
    merged, plus every correction seen so far that has no id.  All rows of
    those ids, and earlier id-less corrections, are replaced by the
    corrections' own rows, so merging the same input twice changes nothing."""
    ensure_checkpoint_dir(spark)
    ids = corrections.select("txn_id").where(F.col("txn_id").isNotNull()).distinct().checkpoint()
    accepted, rejected = corrected_rows(corrections, accounts, labels)
    _replace_rows(silver_path, ids, accepted.select(*schemas.SILVER_TXN_COLUMNS).checkpoint())
    _replace_rows(quarantine_path, ids, rejected.select(*MERGE_QUARANTINE_COLUMNS).checkpoint())


def silver_corrections_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver without corrections, then merge the corrections feed into
    it in place; returns silver after the merge."""
    ctx = RunContext.of(spark, source_dir)
    root = ctx.fresh_path("merge", "silver")
    silver_path, quarantine_path = os.path.join(root, "silver"), os.path.join(root, "quarantine")
    feeds = ctx.feeds
    build_base(spark, feeds.txn_feed, feeds.accounts, feeds.fraud_labels, silver_path, quarantine_path)
    merge_corrections(spark, feeds.txn_updates, feeds.accounts, feeds.fraud_labels, silver_path, quarantine_path)
    return read_table(spark, silver_path).select(*schemas.SILVER_TXN_COLUMNS)
