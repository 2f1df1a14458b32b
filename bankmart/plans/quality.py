"""Run audits and feed quality: row counts per layer, silver reconciliation,
key uniqueness, value distributions, per-file quality profiles, delivery
lateness, conflicting redeliveries, orphan accounts and label coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.functions import delivery_date, parse_txn_date, parse_txn_ts, upper_trim
from bankmart.plans import batch
from bankmart.plans import silver as silver_steps
from bankmart.plans.context import RunContext
from bankmart.sources.feeds import feed_path


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every table the nightly run writes, read from storage.
    Runs the nightly batch first when this session has not run it."""
    ctx = RunContext.of(spark, source_dir)
    ctx.ensure("nightly", lambda: batch.nightly_batch_run(spark, source_dir).collect())
    return batch.count_rows(
        [((layer, table), batch.stored_table(ctx, layer, table)) for layer, table in batch.RUN_TABLES],
        ("layer", "table_name"))


def silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts that tie the silver build back to the feeds, one per metric."""
    ctx = RunContext.of(spark, source_dir)
    feeds = ctx.feeds
    deduped = silver_steps.deduplicate(feeds.txn_feed)
    corrected = silver_steps.correct(deduped, feeds.txn_updates)
    silver = ctx.silver_transactions()
    quarantine = ctx.quarantine()
    one = F.lit(1)
    parts = [
        feeds.txn_feed.agg(F.count(one).alias("bronze_rows")),
        deduped.agg(F.count(one).alias("deduplicated_rows")),
        feeds.txn_updates.agg(F.count(one).alias("corrections")),
        corrected.agg(F.count(one).alias("rows_after_corrections")),
        quarantine.agg(
            F.count_if(F.col("bad_reason") == config.REASON_NEGATIVE_AMOUNT).alias("quarantine_negative_amount"),
            F.count_if(F.col("bad_reason") == config.REASON_ORPHAN_ACCOUNT).alias("quarantine_orphan_account")),
        silver.agg(
            F.count(one).alias("silver_rows"),
            F.count_if(F.col("status") == config.TXN_SUCCESS).alias("silver_success"),
            F.count_if(F.col("is_fraud")).alias("silver_fraud"),
            F.count_distinct("txn_id").alias("silver_distinct_txn_id")),
    ]
    long = reduce(DataFrame.unionByName, [
        part.unpivot([], part.columns, "metric", "value").withColumn("value", F.col("value").cast("bigint"))
        for part in parts])

    def value_of(metric):
        return F.sum(F.when(F.col("metric") == metric, F.col("value")))

    removed = long.agg((value_of("bronze_rows") - value_of("deduplicated_rows")).alias("value")).select(
        F.lit("duplicates_removed").alias("metric"), "value")
    return long.where(F.col("metric") != "deduplicated_rows").unionByName(removed)


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every feed and its first column: rows, distinct keys (NULLs as one
    key), NULL keys, repeated keys and whether the key is unique."""
    ctx = RunContext.of(spark, source_dir)
    parts = []
    for name, schema in schemas.FEEDS.items():
        key = schema.fields[0].name
        per_key = getattr(ctx.feeds, name).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("key_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                 F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.col("key_count").cast("bigint"), F.col("null_keys").cast("bigint"),
                 F.col("duplicate_keys").cast("bigint"),
                 (F.col("key_count") == F.coalesce(F.col("row_count"), F.lit(0))).alias("is_unique")))
    return reduce(DataFrame.unionByName, parts)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit(column).alias("column_name"), "value", "row_count")


def value_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per value of the columns the run reports on."""
    ctx = RunContext.of(spark, source_dir)
    bronze = ctx.feeds.txn_feed.select(delivery_date("source_file").alias("ingest_date"))
    profile = ctx.customer_profile()
    parts = [
        _value_counts(bronze, "ingest_date"),
        _value_counts(ctx.silver_transactions(), "status"),
        _value_counts(ctx.silver_customers(), "age_band"),
        _value_counts(ctx.silver_loans(), "asset_class"),
        _value_counts(profile, "relationship_tier"),
        _value_counts(profile, "preferred_channel"),
        _value_counts(profile, "attention_flag"),
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: rows and the values the silver rules will touch."""
    feed = RunContext.of(spark, source_dir).feeds.txn_feed
    ch = F.col("channel")
    status_ok = F.col("status").isin(list(config.CANONICAL_STATUSES))
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("txn_id").isNull()).alias("null_txn_id"),
        F.count_if(parse_txn_ts("txn_ts").isNull()).alias("bad_ts"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(ch.isNull() | (ch != upper_trim(ch))).alias("dirty_channel"),
        F.count_if(F.col("merchant_category").isNull() | (F.trim("merchant_category") == "")).alias("blank_category"),
        F.count_if(~F.coalesce(status_ok, F.lit(False))).alias("noncanonical_status"),
    ).select("source_file", delivery_date("source_file").alias("ingest_date"), "rows", "null_txn_id", "bad_ts",
             "negative_amount", "null_amount", "dirty_channel", "blank_category", "noncanonical_status")


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """First deliveries by posting date and delivery lag in days."""
    deduped = silver_steps.deduplicate(RunContext.of(spark, source_dir).feeds.txn_feed)
    rows = (deduped.withColumn("posting_date", parse_txn_date("txn_ts"))
            .where(F.col("posting_date").isNotNull() & F.col("ingest_date").isNotNull()))
    return rows.groupBy("posting_date", F.datediff("ingest_date", "posting_date").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("txn_count"))


def conflicting_txn_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered more than once with differing content.  Only ids seen on
    two or more rows can conflict, so those are found first with a one-column
    count and the wide per-content grouping runs on their rows alone.  Rows
    are folded per (id, content), then per id, so a hot id is pre-aggregated."""
    feed = silver_steps.with_delivery_date(RunContext.of(spark, source_dir).feeds.txn_feed)
    feed = feed.where(F.col("txn_id").isNotNull())
    repeated = (feed.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") >= 2).select("txn_id"))
    feed = feed.join(repeated, "txn_id", "left_semi")
    kept_order = F.struct(F.col("ingest_date").isNull().alias("undated"), "ingest_date", "source_file",
                          "line_no", "amount")
    versions = feed.groupBy(*schemas.TXN_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("source_file").alias("lo_file"),
        F.max("source_file").alias("hi_file"), F.min(kept_order).alias("first"))
    per_id = versions.groupBy("txn_id").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("lo_file").alias("first_file"), F.max("hi_file").alias("last_file"),
        F.min("first").alias("kept"), (F.max("amount") - F.min("amount")).alias("max_amount_diff"))
    return per_id.where(F.col("versions") >= 2).select(
        "txn_id", F.col("deliveries").cast("bigint"), "versions", "first_file", "last_file",
        F.col("kept.amount").alias("kept_amount"), F.col("max_amount_diff").cast("decimal(19,2)"))


def orphan_account_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts named by transactions but missing from the account master."""
    ctx = RunContext.of(spark, source_dir)
    deduped = silver_steps.deduplicate(ctx.feeds.txn_feed).where(F.col("account_id").isNotNull())
    per_account = deduped.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min(parse_txn_ts("txn_ts")).alias("first_ts"), F.max(parse_txn_ts("txn_ts")).alias("last_ts"),
        F.sum("amount").alias("total_amount"))
    return per_account.join(ctx.feeds.accounts.select("account_id"), "account_id", "left_anti")


def fraud_label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per posting day, labelled and fraud silver rows; plus labels that
    match no silver transaction."""
    ctx = RunContext.of(spark, source_dir)
    silver = ctx.silver_transactions()
    labels = ctx.feeds.fraud_labels
    labelled_ids = labels.select("txn_id").distinct().withColumn("_labelled", F.lit(True))
    days = (silver.join(labelled_ids, "txn_id", "left").groupBy("posting_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.coalesce(F.col("_labelled"), F.lit(False))).alias("labelled_rows"),
        F.count_if(F.col("is_fraud")).alias("fraud_rows"))
        .select(F.lit("DAY").alias("scope"), "posting_date", "silver_rows", "labelled_rows", "fraud_rows"))
    silver_ids = silver.select("txn_id").where(F.col("txn_id").isNotNull()).distinct()
    unmatched = labels.join(silver_ids, "txn_id", "left_anti").agg(F.count(F.lit(1)).alias("labelled_rows"))
    unmatched = unmatched.select(F.lit("UNMATCHED").alias("scope"), F.lit(None).cast("date").alias("posting_date"),
                                 F.lit(0).cast("bigint").alias("silver_rows"), "labelled_rows",
                                 F.lit(0).cast("bigint").alias("fraud_rows"))
    return days.unionByName(unmatched)



def account_balance_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's landed balance against its opening balance plus what
    silver has moved since.  Accounts that only one side knows are listed too;
    a drift tells of postings that never arrived or are stored twice."""
    ctx, money = RunContext.of(spark, source_dir), "decimal(38,2)"
    landed = ctx.feeds.accounts.groupBy("account_id").agg(F.min("balance").alias("landed_balance"))
    opening = (spark.read.schema(schemas.OPENING_BALANCES).parquet(feed_path(source_dir, "opening_balances"))
               .select("account_id", "opening_balance"))
    amount = F.when(F.col("txn_type") == config.TXN_CREDIT, F.col("amount")).when(F.col("txn_type") == config.TXN_DEBIT, -F.col("amount"))
    flows = (ctx.silver_transactions().where(F.col("status") == config.TXN_SUCCESS)
             .groupBy("account_id").agg(F.sum(amount).cast(money).alias("net_flow")))
    return (landed.join(opening, "account_id", "full_outer").join(flows, "account_id", "left")
            .withColumn("net_flow", F.coalesce("net_flow", F.lit(0).cast(money)))
            .withColumn("implied_balance", (F.col("opening_balance") + F.col("net_flow")).cast(money))
            .withColumn("drift", (F.col("landed_balance") - F.col("implied_balance")).cast(money))
            .select("account_id", "landed_balance", "opening_balance", "net_flow", "implied_balance", "drift"))
