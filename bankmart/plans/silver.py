"""Silver layer: deduplicate, correct, standardise, validate and label
transactions; classify customers and loans.

The DataFrame steps are pure functions so that the batch build, the
in-place corrections merge and the streaming jobs apply the very same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.functions import (
    age_band,
    asset_class,
    bad_reason,
    blank_to,
    delivery_date,
    parse_txn_date,
    parse_txn_ts,
    upper_trim,
)
from bankmart.operators.keyed import few_rows, first_row_per_rare_key, upsert_by_key
from bankmart.operators.skew import hot_keys, split_hot_join

DEDUP_COLUMNS = schemas.TXN_COLUMNS + ["source_file", "line_no", "ingest_date"]
CORRECTED_COLUMNS = schemas.TXN_COLUMNS + ["record_source"]


def delivery_order() -> list:
    """Earliest delivered first: delivery date (undated last), file, line."""
    return [F.col("ingest_date").asc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc()]


def with_delivery_date(feed: DataFrame) -> DataFrame:
    """Feed rows plus the delivery date taken from their landed path."""
    if "ingest_date" in feed.columns:
        return feed
    return feed.withColumn("ingest_date", delivery_date("source_file"))


def deduplicate(feed: DataFrame) -> DataFrame:
    """One row per txn_id (all NULL ids are one id): the earliest delivered."""
    rows = with_delivery_date(feed).select(*DEDUP_COLUMNS)
    # Rows without an id may be many, so their first is not sought among those of one key.
    nameless = rows.where(F.col("txn_id").isNull()).orderBy(*delivery_order()).limit(1)
    return first_row_per_rare_key(rows.where(F.col("txn_id").isNotNull()), "txn_id", delivery_order()).unionByName(nameless)


def correct(deduped: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace deduplicated rows by their corrections, whole row by whole row,
    insert corrections for unknown ids, and tag each row's origin."""
    return upsert_by_key(
        deduped.select(*schemas.TXN_COLUMNS), updates.select(*schemas.TXN_COLUMNS), "txn_id",
        "record_source", config.SOURCE_ORIGINAL, config.SOURCE_CORRECTION,
    ).select(*CORRECTED_COLUMNS)


def standardize(corrected: DataFrame) -> DataFrame:
    """Clean channel and category and parse the time; no row is dropped."""
    out = corrected.withColumns({
        "channel": upper_trim("channel"),
        "merchant_category": blank_to("merchant_category", config.UNKNOWN_CATEGORY),
        "posting_date": parse_txn_date("txn_ts"),
        "txn_ts": parse_txn_ts("txn_ts"),
    })
    return out.select(*schemas.STANDARDIZED_COLUMNS)


def attach_accounts(standardized: DataFrame, accounts: DataFrame, hot_accounts: list | None = None) -> DataFrame:
    """Left-join the owner and branch of the account (each matching account
    row gives its own row, numbered by account_row) and decide each row's
    rejection reason.  Accounts are sent to the transactions.  If they are too
    many for that, both are shuffled, and rows of `hot_accounts` (accounts
    carrying a large share of the traffic; looked up on the rows themselves
    unless given) are spread over many tasks."""
    owners = accounts.select("account_id", "customer_id", "branch_code", F.row_number().over(
        Window.partitionBy("account_id").orderBy("customer_id", "branch_code")).alias("account_row"))
    few_owners = few_rows(owners)
    if few_owners is not None:
        joined = standardized.join(few_owners, "account_id", "left")
    else:
        joined = split_hot_join(standardized, owners, "account_id", "left", hot=hot_accounts)
    return joined.withColumn("bad_reason", bad_reason("amount", "customer_id")).fillna(1, ["account_row"])


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("bad_reason").isNotNull()).select(*schemas.QUARANTINE_COLUMNS)


def label(checked: DataFrame, fraud_labels: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows with their fraud labels: a txn with k labels gives k rows;
    is_fraud is true only where a label equals 1."""
    labels = fraud_labels.select("txn_id", F.col("is_fraud").alias("_label"), "fraud_type")
    return (checked.where(F.col("bad_reason").isNull())
            .join(labels, "txn_id", "left")
            .withColumn("is_fraud", F.coalesce(F.col("_label") == config.FRAUD_LABEL_POSITIVE, F.lit(False)))
            .select(*schemas.SILVER_TXN_COLUMNS, *extra))


def silver_from_feed(feed: DataFrame, updates: DataFrame, accounts: DataFrame, fraud_labels: DataFrame,
                     extra: tuple[str, ...] = (), hot_accounts: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(silver, quarantine) from raw feed rows, corrections, accounts and labels.
    Busy accounts are looked up on the feed unless the caller already knows them."""
    hot = hot_keys(feed, "account_id") if hot_accounts is None else hot_accounts
    checked = attach_accounts(standardize(correct(deduplicate(feed), updates)), accounts, hot)
    return label(checked, fraud_labels, extra), quarantine_rows(checked)


def classify_customers(customers: DataFrame, year: int = config.AGE_REFERENCE_YEAR) -> DataFrame:
    """Customers with age and inclusive age band."""
    age = (F.lit(year) - F.col("dob_year")).cast("int")
    return customers.withColumn("age", age).withColumn("age_band", age_band("age"))


def classify_loans(loans: DataFrame) -> DataFrame:
    """Loans with their regulatory asset class."""
    return loans.withColumn("asset_class", asset_class("status", "dpd"))
