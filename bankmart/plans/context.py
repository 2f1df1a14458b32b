"""Run context: the feeds of one delivery folder, the warehouse they are
built into, and the layers already built in this session.

Jobs that read a layer (silver transactions, silver loans, the BI table...)
ask the context for it.  A layer is built and written once and then read back
from storage, so reports and analytics scan Parquet with pruning and pushdown
instead of re-running the silver build from raw feeds.

What is current is recorded in the warehouse itself, together with the state
of the feed files it was built from.  So another process reads the same tables
without building them again, and a changed feed has them built anew.
"""

from __future__ import annotations

import datetime as _dt
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.session import application_id, run_timestamp, warehouse_root
from bankmart.sources.feeds import Feeds
from bankmart.sources.warehouse import VersionedTable, read_table, record_name, register_table, table_exists

_CONTEXTS: dict[tuple, RunContext] = {}
_LOCK = threading.RLock()

RECORD_SCHEMA = ("feeds string, recorded_at timestamp, built array<string>, locations map<string,string>,"
                 " versions map<string,bigint>")
# Layers that another process takes over.  Marts and BI tables are also entries
# of a session's catalog, so each session publishes its own from silver.
LASTING = ("bronze", "silver", "quarantine", "staging")


def feeds_state(spark: SparkSession, source_dir: str) -> str:
    """Tells apart any two states of the feed files.  Only file listings are
    read.  The session's time zone belongs to it, because stored times are
    instants that another zone would show as other hours."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(os.path.join(source_dir, "{" + ",".join(schemas.FEEDS) + "}.parquet")))
    count, mark = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("file"), F.bit_xor("file")).first()
    return f"{count}:{mark}:{spark.conf.get('spark.sql.session.timeZone')}"


class RunContext:
    def __init__(self, spark: SparkSession, source_dir: str, warehouse: str | None = None,
                 run_ts: _dt.datetime | None = None, fixed_locations: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.feeds = Feeds(spark, source_dir)
        self.root = warehouse or warehouse_root(spark, source_dir)
        self.run_ts = run_timestamp(run_ts)
        # A scheduled run writes each table to a folder named by its run time,
        # so a restarted run overwrites what it left; ad-hoc builds write to a
        # new folder each time, so DataFrames still reading an earlier build
        # keep their files.
        self.fixed_locations = fixed_locations
        self._current: dict[tuple[str, str], str] = {}
        self._versions: dict[str, int] = {}
        self._built: set[str] = set()
        self.bi_table: VersionedTable | None = None
        self._hot_accounts: list | None = None
        self._feeds_state: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> RunContext:
        """The session's shared context for `source_dir` as its feeds are now."""
        key = (application_id(spark), warehouse_root(spark, source_dir))
        state = feeds_state(spark, source_dir)
        with _LOCK:
            if key not in _CONTEXTS or _CONTEXTS[key]._feeds_state != state:
                _CONTEXTS[key] = cls(spark, source_dir)
                _CONTEXTS[key]._restore(state)
            return _CONTEXTS[key]

    # -- what the warehouse records ------------------------------------------
    @classmethod
    def existing(cls, spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None) -> RunContext:
        """The warehouse as the last run has left it, whatever has been
        delivered since, for jobs that bring it up to date."""
        ctx = cls(spark, source_dir, run_ts=run_ts)
        ctx._restore(feeds_state(spark, source_dir), any_feeds=True)
        if ("silver", "transactions") not in ctx._current:
            raise ValueError(f"no run has built the warehouse at {ctx.root}")
        return ctx

    def share(self) -> None:
        """Make this context the one that other jobs of the session use."""
        with _LOCK:
            _CONTEXTS[(application_id(self.spark), warehouse_root(self.spark, self.source_dir))] = self

    def _restore(self, state: str, any_feeds: bool = False) -> None:
        """Take over the tables last recorded for this state of the feeds, or
        for any, as far as they are still there.  Landed tables stay current when
        feeds change: later deliveries are added to them."""
        self._feeds_state = state
        records = os.path.join(self.root, "current")
        if not table_exists(self.spark, records):
            return
        rows = self.spark.read.schema(RECORD_SCHEMA).parquet(records)
        newest = F.max_by(F.struct("built", "locations", "versions"), "recorded_at")
        for same, record, _ in (rows.groupBy(((F.col("feeds") == state) | F.lit(any_feeds)).alias("same"))
                                .agg(newest, F.max("recorded_at").alias("at")).orderBy("at").collect()):
            for name, path in record.locations.items():
                layer, table = name.split(".")
                if (same or layer == "bronze") and table_exists(self.spark, path):
                    self._current[(layer, table)] = path
            if same:
                self._versions.update(record.versions)
                kept = {f"{layer}.{table}" for layer, table in self._current}
                kept |= {name.replace("_", ".") for name in record.versions}
                self._built.update(kept.intersection(record.built))

    def _record(self) -> None:
        """Write down what is current; every record is a folder of its own, so
        that processes don't disturb each other."""
        if self._feeds_state is None:
            return
        locations = {f"{layer}.{table}": path for (layer, table), path in self._current.items() if layer in LASTING}
        row = (self._feeds_state, _dt.datetime.now(), sorted(self._built), locations, self._versions)
        (self.spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1)
         .write.parquet(os.path.join(self.root, "current", f"record={uuid.uuid4().hex}")))

    # -- locations ---------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        """Current location of a table (the last one written by this context)."""
        if (layer, table) in self._current:
            return self._current[(layer, table)]
        if self.fixed_locations:
            return os.path.join(self.root, layer, table, f"build={self.run_id()}")
        return os.path.join(self.root, layer, table)

    def fresh_path(self, layer: str, table: str) -> str:
        """Location for a new build of a table; becomes current once adopted."""
        tag = self.run_id() if self.fixed_locations else f"{self.run_id()}-{uuid.uuid4().hex[:8]}"
        return os.path.join(self.root, layer, table, f"build={tag}")

    def landed_path(self, table: str) -> str:
        """Where a landed table is, or where it starts if there is none yet."""
        return self._current.get(("bronze", table)) or self.fresh_path("bronze", table)

    def adopt(self, layer: str, table: str, path: str) -> None:
        """Make a written location the table's current one."""
        self._current[(layer, table)] = path

    def publish(self, layer: str, table: str, location: str) -> DataFrame:
        """Give written data its name, here and for other sessions."""
        out = register_table(self.spark, layer, table, location)
        record_name(self.spark, self.root, layer, table, location)
        self.adopt(layer, table, location)
        return out

    def adopt_version(self, name: str, snapshot_id: int) -> None:
        """Make a committed version of a versioned table the one to read,
        whatever other runs have committed meanwhile."""
        self._versions[name] = snapshot_id

    def read_version(self, name: str) -> DataFrame:
        return self.versioned(name).read(self._versions.get(name))

    def share_locations(self, other: RunContext) -> None:
        other._current.update(self._current)
        other._versions.update(self._versions)

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.root, "versions", name))

    def run_id(self, run_ts: _dt.datetime | None = None) -> str:
        """Folder-safe name of a run time (microseconds kept when present)."""
        ts = run_ts or self.run_ts
        return ts.strftime("%Y%m%dT%H%M%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")

    def read(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, table))

    def hot_accounts(self) -> list:
        """Accounts carrying a large share of the feed's rows (bounded list),
        found once per context on the feed's account column."""
        if self._hot_accounts is None:
            from bankmart.operators.skew import hot_keys
            self._hot_accounts = hot_keys(self.feeds.txn_feed, "account_id")
        return self._hot_accounts

    # -- built layers ------------------------------------------------------
    # Layers are read from this context's own locations, never by catalog
    # name: the session catalog is shared by every feed folder in the session.
    def mark_built(self, *names: str) -> None:
        self._built.update(names)
        self._record()

    def mark_stale(self, *names: str) -> None:
        """Tables to build anew when they are next asked for."""
        self._built.difference_update(names)

    def built(self) -> set[str]:
        return set(self._built)

    def ensure(self, name: str, build) -> None:
        """Run `build()` unless `name` was already built in this session."""
        with _LOCK:
            if name not in self._built:
                build()
                if name not in self._built:
                    self.mark_built(name)

    def silver_transactions(self) -> DataFrame:
        from bankmart.plans.builds import build_silver_transactions_into
        self.ensure("silver.transactions", lambda: build_silver_transactions_into(self))
        return self.read("silver", "transactions").select(*schemas.SILVER_TXN_COLUMNS)

    def quarantine(self) -> DataFrame:
        self.silver_transactions()
        return self.read("quarantine", "transactions")

    def silver_customers(self) -> DataFrame:
        from bankmart.plans.builds import build_silver_customers_into
        self.ensure("silver.customers", lambda: build_silver_customers_into(self))
        return self.read_version("silver_customers")

    def silver_loans(self) -> DataFrame:
        from bankmart.plans.builds import build_silver_loans_into
        self.ensure("silver.loans", lambda: build_silver_loans_into(self))
        return self.read_version("silver_loans")

    def customer_profile(self) -> DataFrame:
        from bankmart.plans.builds import publish_customer_profile_into
        self.ensure("gold.customer_profile", lambda: publish_customer_profile_into(self))
        return self.read("gold", "customer_profile")

    def channel_fraud_daily(self) -> DataFrame:
        from bankmart.plans.builds import publish_channel_fraud_daily_into
        self.ensure("gold.channel_fraud_daily", lambda: publish_channel_fraud_daily_into(self))
        return self.read("gold", "channel_fraud_daily")

    def loan_portfolio(self) -> DataFrame:
        from bankmart.plans.builds import publish_loan_portfolio_into
        self.ensure("gold.loan_portfolio", lambda: publish_loan_portfolio_into(self))
        return self.read("gold", "loan_portfolio")

    def bi_transactions(self) -> VersionedTable:
        from bankmart.plans.builds import publish_versioned_txns_into
        self.ensure("silver.txns", lambda: publish_versioned_txns_into(self))
        return self.bi_table

    def standardized(self) -> DataFrame:
        """Corrected, standardised rows before account validation, one for each
        transaction, as the silver build has staged them."""
        self.silver_transactions()
        return self.read("staging", "standardized").where("account_row = 1").select(*schemas.STANDARDIZED_COLUMNS)
