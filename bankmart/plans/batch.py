"""The nightly batch as callable jobs: landing, the silver build, the gold
marts and the end-to-end run.  Every job takes the Spark session and the
folder holding the feeds; jobs that write use that folder's warehouse.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config, schemas
from bankmart.plans import bronze, builds, gold, silver
from bankmart.plans.context import RunContext
from bankmart.sources.warehouse import is_committed

# -- bronze ------------------------------------------------------------------


def land_bronze_transactions(spark: SparkSession, source_dir: str,
                             run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land the transaction feed as bronze, partitioned by delivery date."""
    ctx = RunContext.of(spark, source_dir)
    return bronze.land_transactions_into(ctx, run_ts)


def land_bronze_corrections(spark: SparkSession, source_dir: str,
                            run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land the corrections feed as one unpartitioned bronze table."""
    return bronze.land_corrections_into(RunContext.of(spark, source_dir), run_ts)


def count_rows(parts: list[tuple[tuple[str, ...], DataFrame]], names: tuple[str, ...]) -> DataFrame:
    """One row per table with its row count; the counts run as one job."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(n) for n, v in zip(names, key)], "row_count") for key, df in parts]
    return reduce(DataFrame.unionByName, counted)


def land_bronze_reference_feeds(spark: SparkSession, source_dir: str,
                                run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land the six reference feeds with the run time; their landed row counts."""
    ctx = RunContext.of(spark, source_dir)
    parts = [((name,), bronze.land_reference_feed_into(ctx, name, run_ts)) for name in schemas.REFERENCE_FEEDS]
    return count_rows(parts, ("table_name",))


def incremental_day_ingest(spark: SparkSession, source_dir: str, day: _dt.date = config.PERIOD_END,
                           run_ts: _dt.datetime | None = None) -> DataFrame:
    """Land one delivery day into bronze without touching other days."""
    return bronze.land_day_into(RunContext.of(spark, source_dir), day, run_ts)


def csv_feed_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the transaction feed as headered CSV files, one per source path,
    and read them back under the fixed feed schema."""
    from bankmart.sources.csv_feeds import read_feed_csv, write_feed_csv
    ctx = RunContext.of(spark, source_dir)
    root = ctx.fresh_path("landing_csv", "txn_feed")
    write_feed_csv(ctx.feeds.txn_feed, root)
    return read_feed_csv(spark, root)


# -- silver ------------------------------------------------------------------


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest delivered row of every transaction id."""
    return silver.deduplicate(RunContext.of(spark, source_dir).feeds.txn_feed)


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated rows with corrections applied whole-row by txn_id."""
    feeds = RunContext.of(spark, source_dir).feeds
    return silver.correct(silver.deduplicate(feeds.txn_feed), feeds.txn_updates)


def standardize_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected rows with clean channel and category and parsed times."""
    return silver.standardize(apply_corrections(spark, source_dir))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected transactions with their reason, as written to the quarantine."""
    ctx = RunContext.of(spark, source_dir)
    builds.build_silver_transactions_into(ctx)
    return ctx.read("quarantine", "transactions").select(*schemas.QUARANTINE_COLUMNS)


def build_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, fraud-labelled silver transactions (quarantine written too)."""
    return builds.build_silver_transactions_into(RunContext.of(spark, source_dir))


def build_silver_customers(spark: SparkSession, source_dir: str,
                           year: int = config.AGE_REFERENCE_YEAR) -> DataFrame:
    """Customers with age and age band, committed as a new silver version."""
    return builds.build_silver_customers_into(RunContext.of(spark, source_dir), year)


def build_silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans with their asset class, committed as a new silver version."""
    return builds.build_silver_loans_into(RunContext.of(spark, source_dir))


# -- gold --------------------------------------------------------------------


def account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.account_summary(RunContext.of(spark, source_dir).feeds.accounts)


def transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.transaction_summary(RunContext.of(spark, source_dir).silver_transactions())


def preferred_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.preferred_channel(RunContext.of(spark, source_dir).silver_transactions())


def loan_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.loan_summary(RunContext.of(spark, source_dir).feeds.loans)


def card_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.card_summary(RunContext.of(spark, source_dir).feeds.cards)


def fraud_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fraud_summary(RunContext.of(spark, source_dir).silver_transactions())


def publish_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.customer_profile and return the published table."""
    ctx = RunContext.of(spark, source_dir)
    ctx.silver_customers()
    ctx.silver_loans()
    return builds.publish_customer_profile_into(ctx)


def publish_loan_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.loan_portfolio and return the published table."""
    ctx = RunContext.of(spark, source_dir)
    ctx.silver_loans()
    return builds.publish_loan_portfolio_into(ctx)


def gnpa_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.gnpa_by_product(RunContext.of(spark, source_dir).loan_portfolio())


def publish_channel_fraud_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.channel_fraud_daily and return the published table."""
    return builds.publish_channel_fraud_daily_into(RunContext.of(spark, source_dir))


def channel_fraud_totals(spark: SparkSession, source_dir: str,
                         channel: str = config.FRAUD_TOTALS_CHANNEL) -> DataFrame:
    return gold.channel_fraud_totals(RunContext.of(spark, source_dir).channel_fraud_daily(), channel)


# -- end to end --------------------------------------------------------------

RUN_TABLES = (
    [("bronze", "transactions"), ("bronze", "txn_updates")]
    + [("bronze", name) for name in schemas.REFERENCE_FEEDS]
    + [("silver", "transactions"), ("silver", "customers"), ("silver", "loans"),
       ("quarantine", "transactions"),
       ("gold", "customer_profile"), ("gold", "loan_portfolio"), ("gold", "channel_fraud_daily")]
)


def stored_table(ctx: RunContext, layer: str, table: str) -> DataFrame:
    """A table of the run as stored (latest version for versioned tables)."""
    if layer == "silver" and table in ("customers", "loans"):
        return ctx.read_version(f"silver_{table}")
    return ctx.read(layer, table)


def nightly_batch_run(spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None,
                      year: int = config.AGE_REFERENCE_YEAR, after_step=None) -> DataFrame:
    """Land bronze, build silver and quarantine, publish the three gold marts,
    and return the row count of every written table read back from storage.

    Each layer reads the previous one from storage.  Every table of a run is
    written to a folder named by the run time, and a step counts as done
    when its output committed (Spark's _SUCCESS marker; for versioned tables,
    a history entry at the run time).  Calling again with the same `run_ts`
    after an interruption therefore skips finished steps and overwrites
    whatever a stopped step left half-written.  `after_step(name)` is called
    after each step.
    """
    ctx = RunContext(spark, source_dir, warehouse=RunContext.of(spark, source_dir).root, run_ts=run_ts,
                     fixed_locations=True)

    def landed(name):
        return lambda: is_committed(spark, ctx.path("bronze", name))

    def from_bronze(name):
        return ctx.read("bronze", name).drop("ingest_ts")

    def published(table):
        def done():
            if not is_committed(spark, ctx.path("gold", table)):
                return False
            ctx.publish("gold", table, ctx.path("gold", table))
            return True
        return done

    def committed(name):
        def done():
            version = ctx.versioned(name).committed_at(ctx.run_ts)
            if version is not None:
                ctx.adopt_version(name, version)
            return version is not None
        return done

    steps = [
        ("bronze.transactions", lambda: bronze.land_transactions_into(ctx), landed("transactions")),
        ("bronze.txn_updates", lambda: bronze.land_corrections_into(ctx), landed("txn_updates")),
        *[(f"bronze.{n}", (lambda n=n: bronze.land_reference_feed_into(ctx, n)), landed(n))
          for n in schemas.REFERENCE_FEEDS],
        ("silver.transactions", lambda: builds.build_silver_transactions_into(ctx, from_bronze=True),
         lambda: is_committed(spark, ctx.path("silver", "transactions"))),
        ("silver.customers", lambda: builds.build_silver_customers_into(ctx, year, from_bronze("customers")),
         committed("silver_customers")),
        ("silver.loans", lambda: builds.build_silver_loans_into(ctx, from_bronze("loans")),
         committed("silver_loans")),
        ("gold.customer_profile", lambda: builds.publish_customer_profile_into(ctx, from_bronze=True),
         published("customer_profile")),
        ("gold.loan_portfolio", lambda: builds.publish_loan_portfolio_into(ctx), published("loan_portfolio")),
        ("gold.channel_fraud_daily", lambda: builds.publish_channel_fraud_daily_into(ctx),
         published("channel_fraud_daily")),
    ]
    for name, step, done in steps:
        if not done():
            step()
        ctx.mark_built(name)
        # A step skipped as finished has its folder too, named by the run time.
        layer, table = name.split(".")
        for where in [layer, *(["quarantine", "staging"] if name == "silver.transactions" else [])]:
            ctx.adopt(where, "standardized" if where == "staging" else table,
                      ctx.path(where, "standardized" if where == "staging" else table))
        if after_step is not None:
            after_step(name)
    shared = RunContext.of(spark, source_dir)
    ctx.share_locations(shared)
    shared.mark_built("nightly", *ctx.built())
    return count_rows([((layer, table), stored_table(ctx, layer, table)) for layer, table in RUN_TABLES],
                       ("layer", "table_name"))
