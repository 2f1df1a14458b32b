"""Jobs that write the warehouse's tables: bronze landing, the silver build
with its quarantine, the versioned silver tables, the published gold marts
and the versioned BI transaction table.

Each `*_into(ctx, ...)` job writes one layer and returns what it wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.operators.keyed import few_rows
from bankmart.plans import gold, silver
from bankmart.plans.context import RunContext
from bankmart.sources.warehouse import VersionedTable, read_table, write_table

# Operations recorded for the two versions of the BI transaction table.
BI_INITIAL_OPERATION = "overwrite"
BI_MERGE_OPERATION = "merge"


def _txn_inputs(ctx: RunContext, from_bronze: bool):
    """(feed, corrections) from landed bronze tables or straight from the feeds."""
    if from_bronze:
        return ctx.read("bronze", "transactions"), ctx.read("bronze", "txn_updates")
    return ctx.feeds.txn_feed, ctx.feeds.txn_updates


def build_silver_transactions_into(ctx: RunContext, from_bronze: bool = False) -> DataFrame:
    """Write silver transactions (partitioned by posting_date) and the
    quarantine; return silver read back."""
    feed, updates = _txn_inputs(ctx, from_bronze)
    accounts = ctx.read("bronze", "accounts") if from_bronze else ctx.feeds.accounts
    labels = ctx.read("bronze", "fraud_labels") if from_bronze else ctx.feeds.fraud_labels
    # Deduplicated, corrected and standardised rows with their accounts are
    # written once; silver, quarantine and the behaviour analytics filter them.
    # Busy accounts are found on the one account column of the raw feed,
    # which has the same skew as the corrected rows and costs one cheap scan.
    checked = silver.attach_accounts(silver.standardize(silver.correct(silver.deduplicate(feed), updates)), accounts,
                                     ctx.hot_accounts()).select(*schemas.CHECKED_COLUMNS)
    staging_path = ctx.fresh_path("staging", "standardized")
    write_table(checked, staging_path, partition_by="posting_date")
    ctx.adopt("staging", "standardized", staging_path)
    staged = read_table(ctx.spark, staging_path, checked.schema)
    quarantine_path = ctx.fresh_path("quarantine", "transactions")
    silver_path = ctx.fresh_path("silver", "transactions")
    write_table(silver.quarantine_rows(staged), quarantine_path)
    # Staged rows lie together by posting date, and stay so if labels come to them.
    few_labels = few_rows(labels.select("txn_id", "is_fraud", "fraud_type"))
    write_table(silver.label(staged, few_labels or labels, extra=("city",)), silver_path, partition_by="posting_date",
                gathered=few_labels is not None)
    ctx.adopt("quarantine", "transactions", quarantine_path)
    ctx.adopt("silver", "transactions", silver_path)
    ctx.mark_built("staging.standardized", "silver.transactions")
    return ctx.silver_transactions()


def build_silver_customers_into(ctx: RunContext, year: int | None = None,
                                customers: DataFrame | None = None) -> DataFrame:
    """Commit a new version of silver customers (age and age band added)."""
    table = ctx.versioned("silver_customers")
    source = (customers if customers is not None else ctx.feeds.customers).select(
        *[f.name for f in schemas.CUSTOMERS.fields])
    df = silver.classify_customers(source, *(() if year is None else (year,)))
    ctx.adopt_version("silver_customers", table.commit(df, "overwrite", committed_at=ctx.run_ts))
    ctx.mark_built("silver.customers")
    return ctx.read_version("silver_customers")


def build_silver_loans_into(ctx: RunContext, loans: DataFrame | None = None) -> DataFrame:
    """Commit a new version of silver loans (asset class added)."""
    table = ctx.versioned("silver_loans")
    source = (loans if loans is not None else ctx.feeds.loans).select(*[f.name for f in schemas.LOANS.fields])
    ctx.adopt_version("silver_loans", table.commit(silver.classify_loans(source), "overwrite", committed_at=ctx.run_ts))
    ctx.mark_built("silver.loans")
    return ctx.read_version("silver_loans")


def _publish_gold(ctx: RunContext, table: str, df: DataFrame) -> DataFrame:
    """Write a mart to a fresh location and give it its name; the table read
    back by name."""
    location = ctx.fresh_path("gold", table)
    write_table(df, location)
    out = ctx.publish("gold", table, location)
    ctx.mark_built(f"gold.{table}")
    return out


def publish_customer_profile_into(ctx: RunContext, from_bronze: bool = False) -> DataFrame:
    """Publish the customer profile from the silver layers; accounts and cards
    come from their landed bronze copies when the run has landed them."""
    accounts = ctx.read("bronze", "accounts") if from_bronze else ctx.feeds.accounts
    cards = ctx.read("bronze", "cards") if from_bronze else ctx.feeds.cards
    df = gold.customer_profile(ctx.silver_customers(), accounts, ctx.silver_transactions(),
                               ctx.silver_loans(), cards)
    return _publish_gold(ctx, "customer_profile", df)


def publish_loan_portfolio_into(ctx: RunContext) -> DataFrame:
    df = gold.loan_portfolio(ctx.silver_loans())
    return _publish_gold(ctx, "loan_portfolio", df)


def publish_channel_fraud_daily_into(ctx: RunContext) -> DataFrame:
    df = gold.channel_fraud_daily(ctx.silver_transactions())
    return _publish_gold(ctx, "channel_fraud_daily", df)


def uncorrected_rows(ctx: RunContext, current: DataFrame) -> DataFrame:
    """BI rows as they were before any correction: of `current`, only rows of
    corrected ids are decided again, from the feed alone."""
    updates = ctx.feeds.txn_updates
    ids = updates.select("txn_id").where(F.col("txn_id").isNotNull()).distinct()
    corrected = ctx.feeds.txn_feed.join(few_rows(ids) or ids, "txn_id", "left_semi")
    before, _ = silver.silver_from_feed(corrected, updates.where(F.lit(False)), ctx.feeds.accounts, ctx.feeds.fraud_labels,
                                        extra=("city",), hot_accounts=ctx.hot_accounts())
    return (current.where(F.col("record_source") == config.SOURCE_ORIGINAL)
            .unionByName(before.select(*schemas.BI_TXN_COLUMNS)))


def publish_versioned_txns_into(ctx: RunContext, committed_at: _dt.datetime | None = None,
                                operation: str = BI_MERGE_OPERATION) -> VersionedTable:
    """Build the BI transaction table as two versions in a new table: the
    initial load without corrections, then the corrected build; register the
    latest version as silver.txns.  Returns the versioned table."""
    ctx.silver_transactions()
    current = ctx.read("silver", "transactions").select(*schemas.BI_TXN_COLUMNS)
    root = ctx.path("versions", f"bi_txns/build={uuid.uuid4().hex[:12]}")
    table = VersionedTable(ctx.spark, root)
    first_at = committed_at or ctx.run_ts
    table.commit(uncorrected_rows(ctx, current), BI_INITIAL_OPERATION, committed_at=first_at)
    latest = table.commit(current, operation, committed_at=first_at + _dt.timedelta(seconds=1))
    ctx.publish("silver", "txns", table.version_path(latest))
    ctx.bi_table = table
    ctx.mark_built("silver.txns")
    return table

