"""Plan shape: filters reach the Parquet scan, versions are read by
partition pruning, and the batch jobs run no Python UDFs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrameWriter

from bankmart.operators import keyed
from bankmart.plans import analytics, batch, builds, models, silver
from bankmart.plans.context import RunContext
from bankmart.sources.warehouse import OPEN_FILES, write_table
from tests.conftest import data_root
from tests.helpers import spark_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_pushed_into_silver_scan(spark):
    source = os.path.join(data_root(), "sf0.01")
    plan = _plan(analytics.daily_spend_cube(spark, source))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,SUCCESS)]" in plan


def test_version_read_prunes_partitions(spark):
    source = os.path.join(data_root(), "sf0.01")
    table = RunContext.of(spark, source).bi_transactions()
    plan = _plan(table.read(1))
    assert "PartitionFilters: [isnotnull(snapshot_id" in plan and "= 1)" in plan


def test_no_python_in_batch_jobs(spark):
    source = os.path.join(data_root(), "sf0.01")
    for job in (batch.dedup_transactions, batch.standardize_transactions, batch.transaction_summary,
                batch.publish_channel_fraud_daily, analytics.region_fraud_rollup):
        plan = _plan(job(spark, source))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_projection_is_pruned(spark):
    source = os.path.join(data_root(), "sf0.01")
    plan = _plan(batch.card_summary(spark, source))
    assert "ReadSchema: struct<card_id:string,customer_id:string,status:string>" in plan


def test_busy_accounts_are_spread_over_tasks(spark):
    """With a plain shuffle join one task would get all 4,000 busy rows."""
    from pyspark.sql import functions as F

    from bankmart.operators.skew import split_hot_join
    fact = spark.range(5000).select(
        F.when(F.col("id") < 4000, "HOT").when(F.col("id") < 4500, F.concat(F.lit("A"), "id")).alias("account_id"), "id")
    dim = fact.where("account_id IS NOT NULL").select("account_id", F.lit("C").alias("owner")).distinct()
    joined = split_hot_join(fact, dim.hint("shuffle_hash"), "account_id", "left", hot=["HOT"])
    per_task = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(per_task) == 5000
    plan = _plan(joined)
    assert "hashpartitioning(account_id" in plan and "_salt" in plan and "Broadcast" not in plan
    salts = joined.where("account_id = 'HOT'").groupBy("owner").count().collect()
    assert [tuple(r) for r in salts] == [("C", 4000)]


def test_deduplication_sorts_only_after_the_shuffle(spark):
    plan = _plan(batch.dedup_transactions(spark, os.path.join(data_root(), "sf0.01")))
    assert "Window" in plan and "WindowGroupLimit" not in plan


def test_fraud_features_take_accounts_from_the_silver_build(spark):
    ctx = RunContext.of(spark, os.path.join(data_root(), "sf0.01"))
    read = models.silver_with_devices(ctx).inputFiles()
    assert read and not [f for f in read if "accounts.parquet" in f]


def test_silver_is_written_without_shuffling_the_staged_rows(spark, monkeypatch):
    """Labels come to the rows; too many labels to send out give the same table."""
    source = os.path.join(data_root(), "sf0.001")
    gathered = []

    def write(df, path, partition_by=None, gathered_rows=gathered, **how):
        gathered_rows.append((partition_by, how.get("gathered", False)))
        write_table(df, path, partition_by, **how)

    monkeypatch.setattr(builds, "write_table", write)
    few = spark_bag(batch.build_silver_transactions(spark, source))
    assert gathered[-1] == ("posting_date", True)
    monkeypatch.setattr(keyed, "FEW_KEYS", 0)
    assert spark_bag(batch.build_silver_transactions(spark, source)) == few
    assert gathered[-1] == ("posting_date", False)


def test_transactions_stay_where_they_are_when_accounts_join_them(spark, monkeypatch):
    txns = spark.createDataFrame([("T1", "A1", 5), ("T2", "A1", -5), ("T3", None, 5), ("T4", "A9", 5)],
                                 "txn_id string, account_id string, amount int")
    accounts = spark.createDataFrame([("A1", "C1", "B1"), ("A1", "C2", "B1")], "account_id string, customer_id string, branch_code string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = silver.attach_accounts(txns, accounts)
        assert "hashpartitioning" not in _plan(sent)
        monkeypatch.setattr(keyed, "FEW_KEYS", 1)
        shuffled = silver.attach_accounts(txns, accounts)
        assert "hashpartitioning(account_id" in _plan(shuffled)
        assert sent.columns == shuffled.columns and spark_bag(sent) == spark_bag(shuffled)
        assert sent.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_gathered_rows_are_written_without_a_sort(spark, monkeypatch, tmp_path):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(OPEN_FILES)), write(self, path)))
    rows = spark.range(100).selectExpr("id", "id % 70 AS day")
    for gathered in (True, False):
        write_table(rows, f"{tmp_path}/{gathered}", "day", gathered)
        assert spark_bag(spark.read.parquet(f"{tmp_path}/{gathered}")) == spark_bag(rows)
    assert seen == ["64", "0"] and spark.conf.get(OPEN_FILES) == "0"
