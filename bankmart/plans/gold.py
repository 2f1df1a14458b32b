"""Gold layer: per-customer summaries, the customer profile, the loan
portfolio grid and the daily fraud-by-channel mart.

Every summary aggregates down to one row per key before any join, so the
profile is a chain of one-to-one left joins on customer_id over compact
inputs, and partial aggregation absorbs hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.functions import attention_flag, relationship_tier, sum_if, to_money
from bankmart.functions.money import ratio_pct, rate_bps
from bankmart.operators.keyed import dense_grid


def successful(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("status") == config.TXN_SUCCESS)


def account_summary(accounts: DataFrame) -> DataFrame:
    """Per owner: every account counted, balances of accounts not closed summed."""
    open_balance = F.when(F.col("status") != config.ACCOUNT_CLOSED, F.col("balance"))
    return accounts.groupBy("customer_id").agg(
        F.count("account_id").alias("num_accounts"),
        to_money(F.sum(open_balance)).alias("total_balance"),
    )


def transaction_summary(silver: DataFrame) -> DataFrame:
    """Per customer over successful rows: count, debit total, credit total."""
    return successful(silver).groupBy("customer_id").agg(
        F.count("txn_id").alias("txn_count"),
        to_money(sum_if(F.col("txn_type") == config.TXN_DEBIT, "amount")).alias("debit_amount"),
        to_money(sum_if(F.col("txn_type") == config.TXN_CREDIT, "amount")).alias("credit_amount"),
    )


def preferred_channel(silver: DataFrame) -> DataFrame:
    """Per customer, the most used channel over successful rows; ties go to
    the smallest channel with NULL first.  Counting happens per (customer,
    channel) first, so the ranking window sees a handful of rows per customer."""
    counts = successful(silver).groupBy("customer_id", "channel").agg(F.count("txn_id").alias("_n"))
    w = Window.partitionBy("customer_id").orderBy(F.col("_n").desc(), F.col("channel").asc_nulls_first())
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("customer_id", F.col("channel").alias("preferred_channel")))


def loan_summary(loans: DataFrame) -> DataFrame:
    """Per customer over active loans: count, outstanding, instalments, worst arrears."""
    return loans.where(F.col("status") == config.LOAN_ACTIVE).groupBy("customer_id").agg(
        F.count("loan_id").alias("active_loans"),
        to_money(F.sum("outstanding")).alias("loan_outstanding"),
        to_money(F.sum("emi")).alias("monthly_emi"),
        F.max("dpd").alias("max_dpd"),
    )


def card_summary(cards: DataFrame) -> DataFrame:
    """Per customer, active cards (expiry ignored)."""
    return (cards.where(F.col("status") == config.CARD_ACTIVE)
            .groupBy("customer_id").agg(F.count("card_id").alias("active_cards")))


def fraud_summary(silver: DataFrame) -> DataFrame:
    """Per customer, fraud-labelled silver rows of any status."""
    return (silver.where(F.col("is_fraud"))
            .groupBy("customer_id").agg(F.count("txn_id").alias("fraud_txn_count")))


PROFILE_DEFAULTS = {
    "num_accounts": 0, "total_balance": 0, "txn_count": 0, "debit_amount": 0, "credit_amount": 0,
    "preferred_channel": config.NO_CHANNEL, "active_loans": 0, "loan_outstanding": 0,
    "monthly_emi": 0, "active_cards": 0, "fraud_txn_count": 0,
}


def customer_profile(silver_customers: DataFrame, accounts: DataFrame, silver: DataFrame,
                     silver_loans: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per customers row with every summary, defaults, tier and flag."""
    base = silver_customers.select("customer_id", "segment", "risk_rating", "kyc_status", "age_band")
    joined = base
    for part in (account_summary(accounts), transaction_summary(silver), preferred_channel(silver),
                 loan_summary(silver_loans), card_summary(cards), fraud_summary(silver)):
        joined = joined.join(part, "customer_id", "left")
    filled = joined.fillna(PROFILE_DEFAULTS)
    return filled.withColumns({
        "relationship_tier": relationship_tier("num_accounts", "total_balance", "segment"),
        "attention_flag": attention_flag("max_dpd", "fraud_txn_count", "kyc_status"),
    }).select(*schemas.CUSTOMER_PROFILE_COLUMNS)


def asset_class_labels() -> list[str]:
    return ["CLOSED"] + [label for _, _, label in config.DPD_CLASSES]


def loan_portfolio(silver_loans: DataFrame) -> DataFrame:
    """Active loans as a dense product x asset-class grid with counts,
    outstanding, share of the product's outstanding and its gross NPA ratio.
    Product totals include loans of NULL class, so shares may sum under 100."""
    active = silver_loans.where(F.col("status") == config.LOAN_ACTIVE)
    cells = active.groupBy("product", "asset_class").agg(
        F.count("loan_id").alias("loan_count"),
        to_money(F.sum("outstanding")).alias("outstanding"))
    totals = active.groupBy("product").agg(
        to_money(F.sum("outstanding")).alias("product_total"),
        to_money(F.sum(F.when(F.col("asset_class") == config.NPA_CLASS, F.col("outstanding"))))
        .alias("npa_total"))
    grid = dense_grid(active, "product", "asset_class", asset_class_labels())
    return (grid.join(cells, ["product", "asset_class"], "left")
            .join(totals, "product", "left")
            .fillna({"loan_count": 0, "outstanding": 0, "npa_total": 0})
            .select(
                "product", "asset_class", "loan_count", "outstanding",
                ratio_pct("outstanding", "product_total").alias("share_pct"),
                ratio_pct("npa_total", "product_total").alias("gnpa_pct")))


def gnpa_by_product(portfolio: DataFrame) -> DataFrame:
    """One gross NPA ratio per product, ordered by product (NULL first)."""
    return (portfolio.select("product", "gnpa_pct").distinct()
            .orderBy(F.col("product").asc_nulls_first()))


def channel_fraud_daily(silver: DataFrame) -> DataFrame:
    """Per posting day and channel over successful rows: volume, fraud volume
    and the fraud rate in basis points by count."""
    agg = successful(silver).groupBy("posting_date", "channel").agg(
        F.count("txn_id").alias("txn_count"),
        to_money(F.sum("amount")).alias("txn_amount"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        to_money(sum_if(F.col("is_fraud"), "amount")).alias("fraud_amount"),
    )
    return agg.withColumn("fraud_rate_bps", rate_bps("fraud_count", "txn_count"))


def channel_fraud_totals(daily: DataFrame, channel: str = config.FRAUD_TOTALS_CHANNEL) -> DataFrame:
    """Overall and one channel's totals of the daily mart, in one pass; a scope
    with no rows reports NULL totals."""
    is_channel = F.col("channel") == channel
    row = daily.agg(
        F.sum("txn_count").alias("all_txn"), F.sum("fraud_count").alias("all_fraud"),
        F.sum(F.when(is_channel, F.col("txn_count"))).alias("ch_txn"),
        F.sum(F.when(is_channel, F.col("fraud_count"))).alias("ch_fraud"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("ALL").alias("scope"), F.col("all_txn").cast("bigint").alias("txn_count"),
                 F.col("all_fraud").cast("bigint").alias("fraud_count")),
        F.struct(F.lit(channel).alias("scope"), F.col("ch_txn").cast("bigint").alias("txn_count"),
                 F.col("ch_fraud").cast("bigint").alias("fraud_count")),
    )))
