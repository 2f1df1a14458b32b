"""Credit and customer risk marts: loan vintages, instalment burden, expired
active cards, segment and tier roll-up, unverified-KYC exposure, product
holding mix and dormant accounts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config
from bankmart.functions.money import exact_ratio, ratio_pct
from bankmart.plans import gold
from bankmart.plans.context import RunContext

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_MONTH = r"^\d{4}-\d{2}$"


def loan_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan performance by disbursal month and product."""
    loans = RunContext.of(spark, source_dir).silver_loans()
    vintage = F.when(F.col("disbursed_date").rlike(ISO_DATE), F.substring("disbursed_date", 1, 7))
    active = F.col("status") == config.LOAN_ACTIVE
    npa = active & (F.col("asset_class") == config.NPA_CLASS)
    zero = F.lit(0).cast("decimal(28,2)")
    out = loans.groupBy(vintage.alias("vintage"), "product").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(active).alias("active_loans"),
        F.coalesce(F.sum(F.when(active, F.col("outstanding"))), zero).alias("outstanding"),
        F.coalesce(F.sum(F.when(npa, F.col("outstanding"))), zero).alias("npa_outstanding"))
    return out.withColumn("npa_pct", ratio_pct("npa_outstanding", "outstanding", out_type="decimal(38,2)"))


def loan_emi_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly instalments against credits received over the period."""
    ctx = RunContext.of(spark, source_dir)
    loans = gold.loan_summary(ctx.feeds.loans).where(
        (F.col("monthly_emi") > 0) & F.col("customer_id").isNotNull())
    credits = (gold.successful(ctx.silver_transactions()).where(F.col("txn_type") == config.TXN_CREDIT)
               .groupBy("customer_id").agg(F.sum("amount").alias("_credits")))
    credits_28d = F.coalesce(F.col("_credits"), F.lit(0).cast("decimal(28,2)"))
    burden = F.when(credits_28d != 0, F.col("monthly_emi").cast("double") / credits_28d.cast("double") * 100)
    return (loans.join(credits, "customer_id", "left")
            .select("customer_id", "monthly_emi", credits_28d.cast("decimal(28,2)").alias("credits_28d"),
                    burden.alias("burden_pct"))
            .withColumn("high_burden", F.coalesce(F.col("burden_pct") > config.HIGH_BURDEN_PCT, F.lit(False))))


def expired_active_cards(spark: SparkSession, source_dir: str, as_of: str = config.CARD_EXPIRY_AS_OF) -> DataFrame:
    """Active cards whose expiry month is before `as_of` (yyyy-MM)."""
    cards = RunContext.of(spark, source_dir).feeds.cards
    expiry = F.col("expiry_date")
    expired = (cards.where((F.col("status") == config.CARD_ACTIVE) & expiry.rlike(ISO_MONTH)
                           & (expiry < F.lit(as_of))))
    year, month = int(as_of[:4]), int(as_of[5:7])
    months = (F.lit(year * 12 + month)
              - (F.substring(expiry, 1, 4).cast("int") * 12 + F.substring(expiry, 6, 2).cast("int")))
    return expired.select("card_id", "customer_id", "expiry_date", months.cast("int").alias("months_overdue"))


def segment_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profile rolled up by segment and relationship tier."""
    profile = RunContext.of(spark, source_dir).customer_profile()
    flag = F.col("attention_flag")
    return profile.groupBy("segment", "relationship_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_balance").cast("decimal(28,2)").alias("total_balance"),
        F.sum("loan_outstanding").cast("decimal(28,2)").alias("loan_outstanding"),
        F.count_if(flag).alias("flagged"), F.count_if(flag.isNull()).alias("unknown_flag"),
        F.avg(F.col("txn_count").cast("double")).alias("avg_txn_count"))


def kyc_risk_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans and balances of customers whose KYC is not verified."""
    feeds = RunContext.of(spark, source_dir).feeds
    unverified = (feeds.customers.where(F.col("kyc_status").isNull()
                                        | (F.col("kyc_status") != config.KYC_VERIFIED))
                  .select("customer_id", "kyc_status", "risk_rating").distinct())
    loans = gold.loan_summary(feeds.loans).select("customer_id", "active_loans", "loan_outstanding")
    balances = gold.account_summary(feeds.accounts).select("customer_id", "total_balance")
    joined = unverified.join(loans, "customer_id", "left").join(balances, "customer_id", "left")
    return joined.groupBy("kyc_status", "risk_rating").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("active_loans"), F.lit(0)).cast("bigint").alias("active_loans"),
        F.coalesce(F.sum("loan_outstanding"), F.lit(0)).cast("decimal(28,2)").alias("loan_outstanding"),
        F.coalesce(F.sum("total_balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"))


def product_holding_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per combination of holding an account, an active loan and an active card."""
    feeds = RunContext.of(spark, source_dir).feeds

    def holders(df: DataFrame, flag: str) -> DataFrame:
        return (df.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                .withColumn(flag, F.lit(True)))

    customers = feeds.customers.select("customer_id").distinct()
    mix = (customers
           .join(holders(feeds.accounts, "has_account"), "customer_id", "left")
           .join(holders(feeds.loans.where(F.col("status") == config.LOAN_ACTIVE), "has_loan"), "customer_id", "left")
           .join(holders(feeds.cards.where(F.col("status") == config.CARD_ACTIVE), "has_card"), "customer_id", "left")
           .fillna(False, ["has_account", "has_loan", "has_card"]))
    return mix.groupBy("has_account", "has_loan", "has_card").agg(F.count(F.lit(1)).alias("customers"))


def dormant_accounts(spark: SparkSession, source_dir: str, as_of: _dt.date = config.PERIOD_END,
                     days: int = config.DORMANCY_DAYS) -> DataFrame:
    """Open accounts with no successful transaction in the last `days` days."""
    ctx = RunContext.of(spark, source_dir)
    open_accounts = (ctx.feeds.accounts.where(F.col("status").isNull() | (F.col("status") != config.ACCOUNT_CLOSED))
                     .groupBy("account_id").agg(F.min("customer_id").alias("customer_id")))
    start = as_of - _dt.timedelta(days=days - 1)
    activity = gold.successful(ctx.silver_transactions()).groupBy("account_id").agg(
        F.max("posting_date").alias("last_success_date"),
        F.count_if(F.col("posting_date").between(F.lit(start), F.lit(as_of))).alias("_recent"))
    return (open_accounts.join(activity, "account_id", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("account_id", "customer_id", "last_success_date"))


def loan_cashflow_forecast(spark: SparkSession, source_dir: str, months: int = config.FORECAST_MONTHS) -> DataFrame:
    """Instalments expected from active loans over the coming months, split into
    interest and principal, per product and month.  Each loan is carried on
    month by month, rounded as it would be booked, until nothing is left."""
    money = "decimal(22,2)"
    loans = RunContext.of(spark, source_dir).feeds.loans.where(
        (F.col("status") == config.LOAN_ACTIVE) & (F.col("outstanding") > 0) & (F.col("emi") > 0) & F.col("interest_rate").between(0, 100))
    state = f"struct<balance:{money},paid:array<struct<month_no:int,payment:{money},interest:{money},principal:{money},closing_balance:{money}>>>"

    def pay(so_far: Column, month: Column) -> Column:
        balance = so_far["balance"]
        # The rate times 100 is whole, so that the product keeps to two places.
        interest = exact_ratio(balance * (F.col("interest_rate") * 100).cast("int"), F.lit(120_000)).cast(money)
        payment = F.least(F.col("emi").cast(money), (balance + interest).cast(money))
        closing = (balance + interest - payment).cast(money)
        entry = F.struct(month.alias("month_no"), payment.alias("payment"), interest.alias("interest"),
                         (payment - interest).cast(money).alias("principal"), closing.alias("closing_balance"))
        return F.when(balance > 0, F.struct(closing.alias("balance"), F.concat(so_far["paid"], F.array(entry)).alias("paid")).cast(state)).otherwise(so_far)

    start = F.struct(F.col("outstanding").alias("balance"), F.array().alias("paid")).cast(state)
    paid = loans.select("product", F.inline(F.aggregate(F.sequence(F.lit(1), F.lit(months)), start, pay)["paid"]))
    sums = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("payment", "interest", "principal", "closing_balance")]
    return paid.groupBy("product", "month_no").agg(F.count(F.lit(1)).alias("paying_loans"), *sums)
