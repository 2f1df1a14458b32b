"""Approximate answers in one aggregation pass, for scale: distinct devices
per day (HyperLogLog++), amount quantiles (Greenwald-Khanna summaries),
heavy accounts and per-customer medians.  Each sketch merges map-side, so
no group is ever gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config
from bankmart.plans import silver as silver_steps
from bankmart.plans.context import RunContext
from bankmart.plans.gold import successful

# Relative standard deviation of the distinct-count sketch; the reported
# bound (5% for every day) is five standard deviations of this.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_devices(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct devices transacting per posting day."""
    rows = RunContext.of(spark, source_dir).standardized().where(F.col("posting_date").isNotNull())
    return rows.groupBy("posting_date").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful amounts per channel."""
    rows = successful(RunContext.of(spark, source_dir).silver_transactions()).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_accounts(spark: SparkSession, source_dir: str,
                          min_share: float = config.HEAVY_ACCOUNT_SHARE) -> DataFrame:
    """Accounts carrying at least `min_share` of delivered transactions.
    Counts are combined map-side per account; the total is a scalar
    subquery over the same rows, so the threshold never passes through the
    Python driver."""
    rows = silver_steps.deduplicate(RunContext.of(spark, source_dir).feeds.txn_feed).where(
        F.col("account_id").isNotNull())
    total = rows.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / total
    return counts.where(share >= min_share).select("account_id", share.alias("share_est"))


def approx_customer_spend_median(spark: SparkSession, source_dir: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median successful debit per customer."""
    rows = successful(RunContext.of(spark, source_dir).silver_transactions()).where(
        (F.col("txn_type") == config.TXN_DEBIT) & F.col("amount").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, accuracy).alias("median_est"))
