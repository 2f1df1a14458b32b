"""Single delivery days taken into an existing warehouse or out of it.

A transaction counts as it was first delivered, so a day decides only those
transactions that no earlier day has brought and no correction replaces.  Just
these are looked up again among the deliveries from that day on.  Of the stored
transactions, only the posting dates that they leave or enter are rewritten.

Everything is worked out from what is stored and what has been delivered, and
the day itself is replaced in bronze last.  So a run that was stopped is simply
started again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.plans import bronze, builds, silver
from bankmart.plans.batch import RUN_TABLES, count_rows, stored_table
from bankmart.plans.context import RunContext
from bankmart.session import ensure_checkpoint_dir
from bankmart.sources.warehouse import named_location, overwrite_partition, read_table, write_table


def _on(dates: list) -> Column:
    """Rows posted on one of `dates`, None among them standing for NULL."""
    known = F.col("posting_date").isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(None in dates))


def replace_day(ctx: RunContext, day: _dt.date, delivered: DataFrame) -> None:
    """Make `delivered` (bronze rows, maybe none) all that `day` has brought,
    and correct staging, silver and quarantine."""
    ensure_checkpoint_dir(ctx.spark)
    landed = ctx.read("bronze", "transactions").select(*bronze.BRONZE_TXN_COLUMNS)
    on_day = F.col("ingest_date") == F.lit(day)
    later = landed.where((F.col("ingest_date") > F.lit(day)) | F.col("ingest_date").isNull())
    key, other = F.col("txn_id"), F.col("_id")

    def ids(df: DataFrame) -> DataFrame:
        return df.select(F.col("txn_id").alias("_id"))

    touched = landed.where(on_day).select("txn_id").union(delivered.select("txn_id")).distinct()
    decided = (touched.join(ids(landed.where(F.col("ingest_date") < F.lit(day))), key.eqNullSafe(other), "left_anti")
               .join(ids(ctx.read("bronze", "txn_updates")), key == other, "left_anti")).checkpoint()
    candidates = delivered.select(*silver.DEDUP_COLUMNS).union(later.select(*silver.DEDUP_COLUMNS))
    winners = silver.deduplicate(candidates.join(ids(decided), key.eqNullSafe(other), "left_semi"))
    rows = silver.attach_accounts(
        silver.standardize(winners.withColumn("record_source", F.lit(config.SOURCE_ORIGINAL))),
        ctx.read("bronze", "accounts")).select(*schemas.CHECKED_COLUMNS).checkpoint()

    staged = ctx.read("staging", "standardized").select(*schemas.CHECKED_COLUMNS)
    replaced = (staged.where(F.col("record_source") == config.SOURCE_ORIGINAL)
                .join(ids(decided), key.eqNullSafe(other), "left_semi"))
    # At most one for each date of the table.
    dates = [r[0] for r in replaced.select("posting_date").union(rows.select("posting_date")).distinct().collect()]
    if dates:
        settled = F.col("record_source") != config.SOURCE_ORIGINAL
        affected = staged.where(_on(dates))
        kept = affected.where(settled).union(
            affected.where(~settled).join(ids(decided), key.eqNullSafe(other), "left_anti")).union(rows).checkpoint()
        labelled = silver.label(kept, ctx.read("bronze", "fraud_labels"), extra=("city",)).checkpoint()

        def replace(df: DataFrame, layer: str, table: str) -> None:
            filled = {r[0] for r in df.select("posting_date").distinct().collect()}
            overwrite_partition(df, ctx.path(layer, table), "posting_date", [d for d in dates if d not in filled])

        # The quarantine becomes a new table, so that readers keep a whole one.
        rejects = ctx.fresh_path("quarantine", "transactions")
        write_table(silver.quarantine_rows(staged.where(~_on(dates)).union(kept)), rejects)
        replace(labelled, "silver", "transactions")
        replace(kept, "staging", "standardized")
        ctx.adopt("quarantine", "transactions", rejects)
    overwrite_partition(delivered.checkpoint(), ctx.path("bronze", "transactions"), "ingest_date",
                        [day] if delivered.isEmpty() else [])


def _refreshed(ctx: RunContext, day: _dt.date, delivered: DataFrame, year: int | None) -> DataFrame:
    """Replace the day, republish the marts, and count every table before and
    after."""
    def counts(name: str) -> DataFrame:
        tables = [((layer, table), stored_table(ctx, layer, table)) for layer, table in RUN_TABLES]
        return count_rows(tables, ("layer", "table_name")).withColumnRenamed("row_count", name)

    for layer, table in RUN_TABLES:
        if layer == "gold":
            ctx.adopt(layer, table, named_location(ctx.spark, ctx.root, layer, table))
    before = counts("rows_before").checkpoint()
    replace_day(ctx, day, delivered)
    if year is not None:
        builds.build_silver_customers_into(ctx, year, ctx.read("bronze", "customers").drop("ingest_ts"))
    builds.publish_customer_profile_into(ctx, from_bronze=True)
    builds.publish_loan_portfolio_into(ctx)
    builds.publish_channel_fraud_daily_into(ctx)
    ctx.mark_stale("silver.txns")
    ctx.share()
    return before.join(counts("row_count"), ["layer", "table_name"])


def daily_increment_run(spark: SparkSession, source_dir: str, day: _dt.date | None = None,
                        run_ts: _dt.datetime | None = None, year: int | None = None) -> DataFrame:
    """An ordinary night: take the delivery `day` (by default the feed's latest)
    into the warehouse that an earlier run has left.

    Every table then holds what a nightly run over the whole feed would write,
    and taking the day in again changes nothing.  Returns each table's rows
    before and after.  `year` is needed only to date customers' ages anew."""
    ctx = RunContext.existing(spark, source_dir, run_ts)
    feed = bronze.bronze_transactions(ctx.feeds.txn_feed, ctx.run_ts)
    day = day or feed.agg(F.max("ingest_date")).first()[0]
    return _refreshed(ctx, day, feed.where(F.col("ingest_date") == F.lit(day)), year)


def recall_delivery_day(spark: SparkSession, source_dir: str, day: _dt.date | None = None,
                        run_ts: _dt.datetime | None = None, year: int | None = None) -> DataFrame:
    """Take a bad delivery `day` (by default the earliest) back out of the
    warehouse.

    Transactions that another day has brought too stay as their earliest
    remaining delivery tells them; the others go, unless a correction names them.
    Recalling a day again, or one never delivered, changes nothing.  Returns each
    table's rows before and after."""
    ctx = RunContext.existing(spark, source_dir, run_ts)
    landed = ctx.read("bronze", "transactions").select(*bronze.BRONZE_TXN_COLUMNS)
    day = day or landed.agg(F.min("ingest_date")).first()[0]
    return _refreshed(ctx, day, landed.where(F.lit(False)), year)
