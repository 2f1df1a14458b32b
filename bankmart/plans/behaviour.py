"""Behaviour analytics over standardised transactions: shared devices,
first use of a device, payee fan-in, device sessions, velocity bursts, money
passed on, and the history features that fraud models learn from.

Distinct counts are computed in two aggregation steps (first per pair,
then per key) so that partial aggregation works for hot keys, and ordered
per-key logic goes through the bucketed timeline operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config
from bankmart.operators.timeline import (
    history_sums, is_first_use, leading_window_sums, sessionize, trailing_window_counts,
)
from bankmart.plans.context import RunContext
from bankmart.sources.warehouse import read_table, write_table


def _standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    return RunContext.of(spark, source_dir).standardized()


def device_shared_accounts(spark: SparkSession, source_dir: str,
                           min_accounts: int = config.SHARED_DEVICE_MIN_ACCOUNTS) -> DataFrame:
    """Devices used by at least `min_accounts` distinct accounts."""
    rows = _standardized(spark, source_dir).where(
        F.col("device_id").isNotNull() & F.col("account_id").isNotNull())
    pairs = rows.groupBy("device_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("txn_ts").alias("lo"), F.max("txn_ts").alias("hi"))
    per_device = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("n").alias("txn_count"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
    return per_device.where(F.col("account_count") >= min_accounts).select(
        "device_id", "account_count", F.col("txn_count").cast("bigint"), "first_ts", "last_ts")


def first_seen_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first transaction of every (account, device), flagged when it is
    also the account's first transaction.  Both are min-aggregates over an
    ordering struct, so no per-account window is needed."""
    rows = _standardized(spark, source_dir).where(
        F.col("account_id").isNotNull() & F.col("device_id").isNotNull() & F.col("txn_ts").isNotNull())
    order = F.struct(F.col("txn_ts"), F.col("txn_id").isNotNull().alias("has_id"), F.col("txn_id"))
    firsts = rows.groupBy("account_id", "device_id").agg(
        F.min(F.struct(order.alias("o"), F.col("amount"))).alias("f"))
    account_first = rows.groupBy("account_id").agg(
        F.min(F.struct(order.alias("o"), F.col("device_id"))).alias("a"))
    return (firsts.join(account_first, "account_id")
            .select("account_id", "device_id",
                    F.col("f.o.txn_id").alias("txn_id"), F.col("f.o.txn_ts").alias("txn_ts"),
                    F.col("f.amount").alias("amount"),
                    (F.col("a.device_id") == F.col("device_id")).alias("is_first_device")))


def counterparty_fan_in(spark: SparkSession, source_dir: str,
                        min_payers: int = config.FAN_IN_MIN_PAYERS) -> DataFrame:
    """Internal payees receiving successful debits from many distinct payers."""
    rows = _standardized(spark, source_dir).where(
        (F.col("status") == config.TXN_SUCCESS) & (F.col("txn_type") == config.TXN_DEBIT)
        & F.col("account_id").isNotNull() & F.col("counterparty_account").startswith("AC"))
    pairs = rows.groupBy(F.col("counterparty_account").alias("payee"), F.col("account_id").alias("payer")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    per_payee = pairs.groupBy("payee").agg(
        F.count(F.lit(1)).alias("payer_count"), F.sum("n").alias("txn_count"),
        F.sum("amt").alias("total_amount"))
    return per_payee.where(F.col("payer_count") >= min_payers).select(
        "payee", "payer_count", F.col("txn_count").cast("bigint"),
        F.col("total_amount").cast("decimal(28,2)"))


def device_sessions(spark: SparkSession, source_dir: str,
                    gap_seconds: int = config.SESSION_GAP_SECONDS) -> DataFrame:
    """Each device's activity cut into sessions at gaps over `gap_seconds`."""
    rows = _standardized(spark, source_dir).where(
        F.col("device_id").isNotNull() & F.col("txn_ts").isNotNull())
    numbered = sessionize(rows.select("device_id", "txn_ts", "account_id"), "device_id", "txn_ts", gap_seconds)
    per_account = numbered.groupBy("device_id", "session_no", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("txn_ts").alias("lo"), F.max("txn_ts").alias("hi"))
    return per_account.groupBy("device_id", "session_no").agg(
        F.min("lo").alias("start_ts"), F.max("hi").alias("end_ts"),
        F.sum("n").cast("bigint").alias("txn_count"),
        F.count("account_id").alias("account_count"))


def account_velocity_bursts(spark: SparkSession, source_dir: str,
                            span_seconds: int = config.BURST_WINDOW_SECONDS,
                            min_rows: int = config.BURST_MIN_ROWS) -> DataFrame:
    """Accounts with at least `min_rows` transactions inside a trailing window
    of `span_seconds`, counted for every transaction."""
    rows = _standardized(spark, source_dir).where(
        F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
    counted = trailing_window_counts(rows.select("account_id", "txn_ts"), "account_id", "txn_ts", span_seconds)
    burst = F.col("window_count") >= min_rows
    return (counted.groupBy("account_id").agg(
        F.count_if(burst).alias("burst_rows"), F.max("window_count").alias("max_window_count"),
        F.min(F.when(burst, F.col("txn_ts"))).alias("first_burst_ts"))
        .where(F.col("burst_rows") > 0))


def rapid_pass_through(spark: SparkSession, source_dir: str, hours: int = config.PASS_THROUGH_HOURS, least: int = config.PASS_THROUGH_MIN,
                       percent: tuple[int, int] = config.PASS_THROUGH_PCT) -> DataFrame:
    """Accounts that pass on nearly all incoming money within a day of some
    credit, as mule accounts do: how often, when first, and how much at most."""
    rows = _standardized(spark, source_dir).where(
        (F.col("status") == config.TXN_SUCCESS) & F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull() & (F.col("amount") > 0)
        & F.col("txn_type").isin(config.TXN_CREDIT, config.TXN_DEBIT)).select("account_id", "txn_ts", "txn_type", "amount")

    def money(kind: str) -> Column:
        return F.when(F.col("txn_type") == kind, F.col("amount")).otherwise(0).cast("decimal(18,2)")

    windows = leading_window_sums(rows, "account_id", "txn_ts", hours, {"money_in": money(config.TXN_CREDIT), "money_out": money(config.TXN_DEBIT)})
    share = F.col("money_out") * 100
    return (windows.where((F.col("txn_type") == config.TXN_CREDIT) & (F.col("money_in") >= least)
                          & (share >= F.col("money_in") * percent[0]) & (share <= F.col("money_in") * percent[1]))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("windows"), F.min("txn_ts").alias("first_window_ts"),
                                       F.max("money_in").cast("decimal(38,2)").alias("max_money_in")))


def transaction_history(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """What an account's earlier transactions showed just before each one, with
    its fraud label.  Rows without an id, account or time are left out.  Later
    and simultaneous transactions never change a row."""
    rows = txns.where(F.col("txn_id").isNotNull() & F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "txn_id", "account_id", "txn_ts", "posting_date", "amount", "device_id", "counterparty_account")
    for used, out in (("device_id", "new_device"), ("counterparty_account", "new_counterparty")):
        rows = is_first_use(rows, "account_id", "txn_ts", used, out)
    rows = history_sums(rows, "account_id", "txn_ts", {
        "txns_1h": (1, F.lit(1)), "txns_24h": (24, F.lit(1)), "amount_24h": (24, F.col("amount"))}, "last_ts")
    # TRUE outranks FALSE; labels that are neither 1 nor 0 say nothing.
    label = F.max(F.when(F.col("is_fraud") == config.FRAUD_LABEL_POSITIVE, True).when(F.col("is_fraud") == 0, False))
    return rows.join(labels.groupBy("txn_id").agg(label.alias("label")), "txn_id", "left").select(
        "txn_id", "account_id", "txn_ts", "posting_date", "amount", F.col("txns_1h").cast("bigint"), F.col("txns_24h").cast("bigint"),
        F.col("amount_24h").cast("decimal(38,2)"),
        ((F.unix_micros("txn_ts") - F.unix_micros("last_ts")) / 1_000_000).alias("seconds_since_last"),
        "new_device", "new_counterparty", "label")


def fraud_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table for fraud models, written by posting date so that
    training can read a span of days."""
    ctx = RunContext.of(spark, source_dir)
    path = ctx.fresh_path("features", "fraud_training")
    features = transaction_history(ctx.standardized(), ctx.feeds.fraud_labels)
    write_table(features, path, partition_by="posting_date")
    return read_table(spark, path).select(*features.columns)
