"""Marts over silver transactions: branch volumes, fraud roll-ups, spend
cubes, channel pivots, category shares, account flows and balances,
hourly load, top categories, currency exposure and amount outliers.

Cubes and roll-ups first aggregate to their finest grain, so the
subtotal expansion runs over a compact table rather than over every row;
lookups (branches, opening balances) join onto aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart import config
from bankmart.functions import upper_trim
from bankmart.functions.money import ratio_pct, rate_bps
from bankmart.operators.keyed import top_n_per_group
from bankmart.operators.skew import split_hot_join
from bankmart.plans.context import RunContext
from bankmart.plans.gold import successful


def _zero_sum(cond, col="amount"):
    """Exact sum of `col` over rows where `cond` holds; 0 when there are none."""
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0).cast("decimal(28,2)"))


def _is(col: str, value: str):
    return F.col(col) == value


def branch_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful volume per branch and posting day with branch name and region."""
    ctx = RunContext.of(spark, source_dir)
    per_day = successful(ctx.silver_transactions()).groupBy("branch_code", "posting_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _zero_sum(_is("txn_type", config.TXN_DEBIT)).alias("debit_amount"),
        _zero_sum(_is("txn_type", config.TXN_CREDIT)).alias("credit_amount"))
    branches = ctx.feeds.branches.select("branch_code", "branch_name", "region")
    return per_day.join(branches, "branch_code", "left").select(
        "branch_code", "posting_date", "branch_name", "region", "txn_count", "debit_amount", "credit_amount")


def region_fraud_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud counts and amounts over region > branch > channel with subtotals."""
    ctx = RunContext.of(spark, source_dir)
    cells = successful(ctx.silver_transactions()).groupBy("branch_code", "channel").agg(
        F.count("txn_id").alias("txn_count"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        _zero_sum(F.col("is_fraud")).alias("fraud_amount"))
    regions = ctx.feeds.branches.select("branch_code", "region")
    rolled = (cells.join(regions, "branch_code", "left")
              .rollup("region", "branch_code", "channel")
              .agg(F.sum("txn_count").alias("txn_count"), F.sum("fraud_count").alias("fraud_count"),
                   F.sum("fraud_amount").alias("fraud_amount"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return rolled.select(
        level.alias("level"), "region", "branch_code", "channel",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("fraud_count").cast("bigint").alias("fraud_count"),
        F.col("fraud_amount").cast("decimal(28,2)").alias("fraud_amount"),
        rate_bps("fraud_count", "txn_count").alias("fraud_rate_bps"))


def daily_spend_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful counts and amounts over every subset of day, channel and type."""
    ctx = RunContext.of(spark, source_dir)
    finest = successful(ctx.silver_transactions()).groupBy("posting_date", "channel", "txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    cube = finest.cube("posting_date", "channel", "txn_type").agg(
        F.grouping_id().cast("int").alias("mask"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"))
    return cube.select("mask", "posting_date", "channel", "txn_type",
                       F.col("txn_count").cast("bigint").alias("txn_count"),
                       F.col("total_amount").cast("decimal(28,2)").alias("total_amount"))


def customer_channel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful transaction counts per customer, one column per channel."""
    ctx = RunContext.of(spark, source_dir)
    channels = list(config.CANONICAL_CHANNELS)
    known = F.col("channel").isin(channels)
    counts = [F.count_if(F.col("channel") == ch).alias(ch.lower()) for ch in channels]
    other = F.count_if(~F.coalesce(known, F.lit(False))).alias("other_channel")
    return successful(ctx.silver_transactions()).groupBy("customer_id").agg(*counts, other)


def customer_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit spend per customer and category with the category's share."""
    ctx = RunContext.of(spark, source_dir)
    debits = successful(ctx.silver_transactions()).where(
        _is("txn_type", config.TXN_DEBIT) & F.col("amount").isNotNull())
    per_cat = debits.groupBy("customer_id", "merchant_category").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("spend"))
    total = F.sum("spend").over(Window.partitionBy("customer_id"))
    return per_cat.withColumn("share_pct", ratio_pct(F.col("spend"), total, out_type="decimal(38,2)"))


def _daily_flows(silver: DataFrame) -> DataFrame:
    rows = successful(silver).where(F.col("posting_date").isNotNull())
    agg = rows.groupBy("account_id", "posting_date").agg(
        _zero_sum(_is("txn_type", config.TXN_CREDIT)).alias("credits"),
        _zero_sum(_is("txn_type", config.TXN_DEBIT)).alias("debits"),
        F.count(F.lit(1)).alias("txn_count"))
    return agg.select("account_id", "posting_date", "credits", "debits",
                      (F.col("credits") - F.col("debits")).alias("net_flow"), "txn_count")


def account_daily_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful credits, debits and net flow per account and posting day."""
    return _daily_flows(RunContext.of(spark, source_dir).silver_transactions())


def account_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running balance per account: landed balance plus cumulative net flow.
    The window runs over one row per account-day, never over raw rows."""
    ctx = RunContext.of(spark, source_dir)
    flows = _daily_flows(ctx.silver_transactions())
    opening = ctx.feeds.accounts.groupBy("account_id").agg(F.min("balance").alias("opening_balance"))
    w = (Window.partitionBy("account_id").orderBy("posting_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = F.sum("net_flow").over(w).cast("decimal(38,2)")
    return (flows.join(opening, "account_id", "left")
            .withColumn("cumulative_flow", cumulative)
            .select("account_id", "posting_date", "opening_balance", "cumulative_flow",
                    (F.col("opening_balance") + F.col("cumulative_flow")).cast("decimal(38,2)")
                    .alias("running_balance")))


def hourly_channel_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load by hour of day and channel, with active days and the peak day."""
    ctx = RunContext.of(spark, source_dir)
    rows = ctx.silver_transactions().where(F.col("txn_ts").isNotNull())
    per_day = rows.groupBy(F.hour("txn_ts").alias("hour_of_day"), "channel", "posting_date").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_day.groupBy("hour_of_day", "channel").agg(
        F.sum("n").alias("txn_count"), F.count(F.lit(1)).alias("days_active"),
        F.max("n").alias("peak_day_count"))
    return out.select(F.col("hour_of_day").cast("int"), "channel",
                      F.col("txn_count").cast("bigint"), F.col("days_active").cast("bigint"),
                      F.col("peak_day_count").cast("bigint"),
                      (F.col("txn_count") / F.col("days_active")).cast("double").alias("avg_per_day"))


def top_categories_per_channel(spark: SparkSession, source_dir: str, n: int = config.TOP_CATEGORIES) -> DataFrame:
    """The `n` merchant categories with the largest debit spend per channel."""
    ctx = RunContext.of(spark, source_dir)
    debits = successful(ctx.silver_transactions()).where(_is("txn_type", config.TXN_DEBIT))
    per_cat = debits.groupBy("channel", "merchant_category").agg(
        F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txn_count"))
    ranked = top_n_per_group(per_cat, ["channel"],
                             [F.col("spend").desc_nulls_last(), F.col("merchant_category").asc()], n)
    return ranked.select("channel", F.col("rank").cast("int"), "merchant_category", "spend", "txn_count")


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful totals by currency and day, before account validation."""
    rows = successful(RunContext.of(spark, source_dir).standardized()).withColumn("currency", upper_trim("currency"))
    return rows.groupBy("posting_date", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_count"))


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful transactions more than three standard deviations above
    their account's mean.  Account statistics are aggregated first and
    joined back (busy accounts over many tasks), so a busy account is never
    gathered into one window or one join task."""
    ctx = RunContext.of(spark, source_dir)
    rows = successful(ctx.silver_transactions()).where(F.col("amount").isNotNull())
    stats = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("amount").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("_std"))
    stats = stats.where((F.col("_n") >= config.OUTLIER_MIN_ROWS) & (F.col("_std") > 0))
    z = (F.col("amount").cast("double") - F.col("_mean")) / F.col("_std")
    return (split_hot_join(rows, stats, "account_id", "inner", hot=ctx.hot_accounts()).withColumn("z", z)
            .where(F.col("z") > config.OUTLIER_Z)
            .select("txn_id", "account_id", "amount", "z", "is_fraud"))


def customer_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last successful times, active days, accounts used."""
    ctx = RunContext.of(spark, source_dir)
    rows = successful(ctx.silver_transactions())
    return rows.groupBy("customer_id").agg(
        F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts"),
        F.count_distinct("posting_date").alias("active_days"),
        F.count_distinct("account_id").alias("accounts_used"),
        F.count(F.lit(1)).alias("txn_count"))


def fraud_report_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from transaction to fraud report, by fraud type."""
    ctx = RunContext.of(spark, source_dir)
    reported = F.when(F.col("reported_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                      F.col("reported_date").try_cast("date"))
    labels = (ctx.feeds.fraud_labels.where(F.col("is_fraud") == config.FRAUD_LABEL_POSITIVE)
              .select("txn_id", "fraud_type", reported.alias("reported"))
              .where(F.col("reported").isNotNull()))
    silver = ctx.silver_transactions().where(F.col("posting_date").isNotNull()).select("txn_id", "posting_date")
    pairs = labels.join(silver, "txn_id").withColumn("lag", F.datediff("reported", "posting_date"))
    return pairs.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("reports"), F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"), F.avg(F.col("lag").cast("double")).alias("avg_lag"),
        F.count_if(F.col("lag") <= 7).alias("within_7_days"))


def merchant_category_fraud_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful volume and fraud per merchant category and channel, with
    the fraud rate in basis points by count, to target category rules."""
    ctx = RunContext.of(spark, source_dir)
    out = successful(ctx.silver_transactions()).groupBy("merchant_category", "channel").agg(
        F.count("txn_id").alias("txn_count"), F.sum("amount").alias("txn_amount"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        _zero_sum(F.col("is_fraud")).alias("fraud_amount"))
    return out.withColumn("fraud_rate_bps", rate_bps("fraud_count", "txn_count"))


def atm_cash_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful ATM withdrawals per branch and posting day with the weekday
    (1 = Sunday ... 7 = Saturday), for cash replenishment planning."""
    ctx = RunContext.of(spark, source_dir)
    rows = successful(ctx.silver_transactions()).where(
        (F.col("channel") == "ATM") & _is("txn_type", config.TXN_DEBIT) & F.col("posting_date").isNotNull())
    return rows.groupBy("branch_code", "posting_date").agg(
        F.dayofweek("posting_date").alias("weekday"),
        F.count(F.lit(1)).alias("withdrawals"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("cash_out"))


def label_delay_by_channel(spark: SparkSession, source_dir: str, bands: tuple[int, ...] = config.DELAY_BANDS) -> DataFrame:
    """How many days frauds take to be reported, per channel and amount band.

    Delays are whole days, so counts per delay are few and give exact
    percentiles, however many frauds share a band."""
    ctx = RunContext.of(spark, source_dir)
    reported = F.when(F.col("reported_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("reported_date").try_cast("date"))
    first = (ctx.feeds.fraud_labels.where(F.col("is_fraud") == config.FRAUD_LABEL_POSITIVE)
             .groupBy("txn_id").agg(F.min(reported).alias("reported")).where(F.col("reported").isNotNull()))
    band = reduce(lambda found, low: F.when(F.col("amount") >= low, F.lit(low)).otherwise(found), sorted(bands), F.lit(None))
    counts = (ctx.silver_transactions().where(F.col("is_fraud") & F.col("posting_date").isNotNull())
              .select("txn_id", "posting_date", "channel", "amount").distinct().join(first, "txn_id")
              .groupBy("channel", band.cast("bigint").alias("amount_from"), F.datediff("reported", "posting_date").alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("channel", "amount_from")
    ranked = counts.withColumns({"up_to": F.sum("n").over(group.orderBy("delay")), "all": F.sum("n").over(group)})

    def percentile(percent: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("delay")))

    return ranked.groupBy("channel", "amount_from").agg(
        F.sum("n").alias("frauds"), percentile(50).alias("median_delay"), percentile(95).alias("p95_delay"), F.max("delay").alias("max_delay"))
