"""Fixed schemas of the bank's feeds and of the tables the jobs write.

Feeds are always read under these schemas, never inferred, so that a
malformed delivery cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        dtype = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "money": MONEY}[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


# The twelve columns a transaction feed row carries, in file order.
TXN_COLUMNS = [
    "txn_id", "account_id", "txn_ts", "amount", "currency", "channel",
    "merchant_category", "txn_type", "counterparty_account", "status",
    "device_id", "city",
]

TXN_FEED = _schema(
    "txn_id string, account_id string, txn_ts string, amount money, currency string, channel string,"
    " merchant_category string, txn_type string, counterparty_account string, status string,"
    " device_id string, city string"
)
# Landed feed rows also carry the file they came from and their line in it.
TXN_FEED_LANDED = StructType(TXN_FEED.fields + _schema("source_file string, line_no bigint").fields)

ACCOUNTS = _schema(
    "account_id string, customer_id string, account_type string, branch_code string, open_date string,"
    " status string, balance money, currency string"
)
CUSTOMERS = _schema(
    "customer_id string, full_name string, dob_year int, city string, state string, occupation string,"
    " income_band string, kyc_status string, risk_rating string, onboarded_date string, segment string"
)
LOANS = _schema(
    "loan_id string, customer_id string, product string, principal money, interest_rate money,"
    " tenure_months int, emi money, disbursed_date string, outstanding money, dpd int, status string"
)
CARDS = _schema(
    "card_id string, customer_id string, account_id string, card_type string, network string,"
    " issue_date string, expiry_date string, status string, credit_limit money"
)
FRAUD_LABELS = _schema("txn_id string, is_fraud int, reported_date string, fraud_type string")
BRANCHES = _schema("branch_code string, branch_name string, city string, state string, region string, ifsc string")

# What the core ledger held the day before the first transaction; it isn't landed.
OPENING_BALANCES = _schema("account_id string, as_of_date string, opening_balance money")

# Feed name -> schema, for every table a run lands.
FEEDS = {
    "txn_feed": TXN_FEED_LANDED,
    "txn_updates": TXN_FEED_LANDED,
    "accounts": ACCOUNTS,
    "customers": CUSTOMERS,
    "loans": LOANS,
    "cards": CARDS,
    "fraud_labels": FRAUD_LABELS,
    "branches": BRANCHES,
}

# Reference feeds landed next to the transactions, in landing order.
REFERENCE_FEEDS = ("accounts", "customers", "loans", "cards", "fraud_labels", "branches")

STANDARDIZED_COLUMNS = [
    "txn_id", "account_id", "txn_ts", "posting_date", "amount", "currency", "channel",
    "merchant_category", "txn_type", "counterparty_account", "status", "device_id", "city",
    "record_source",
]

# Standardised rows with the owner and branch of their account.
CHECKED_COLUMNS = STANDARDIZED_COLUMNS + ["customer_id", "branch_code", "account_row", "bad_reason"]

QUARANTINE_COLUMNS = [
    "txn_id", "account_id", "customer_id", "branch_code", "txn_ts", "posting_date", "amount", "bad_reason",
]

SILVER_TXN_COLUMNS = [
    "txn_id", "account_id", "customer_id", "branch_code", "txn_ts", "posting_date", "amount",
    "channel", "merchant_category", "txn_type", "status", "is_fraud", "fraud_type", "record_source",
]

# The BI copy of silver transactions keeps the city of each row.
BI_TXN_COLUMNS = SILVER_TXN_COLUMNS + ["city"]

CUSTOMER_PROFILE_COLUMNS = [
    "customer_id", "segment", "risk_rating", "kyc_status", "age_band", "num_accounts", "total_balance",
    "txn_count", "debit_amount", "credit_amount", "preferred_channel", "active_loans", "loan_outstanding",
    "monthly_emi", "max_dpd", "active_cards", "fraud_txn_count", "relationship_tier", "attention_flag",
]
