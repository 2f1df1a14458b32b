"""What the warehouse holds after corrections, withdrawn days, resumed and
back-dated runs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from bankmart.functions.money import exact_ratio, ratio_pct
from bankmart.operators import graph
from bankmart.operators.graph import connected_components, pagerank
from bankmart.plans import batch, context
from bankmart.session import shared_dir
from bankmart.sources.warehouse import VersionedTable, overwrite_partition, read_table, write_table


def test_emptied_partition_loses_its_rows(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = spark.createDataFrame([(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2))], "id int, day date")
    write_table(rows, path, partition_by="day")
    moved = rows.where("id = 1").withColumn("day", F.lit(dt.date(2026, 3, 2)))
    overwrite_partition(moved.unionByName(rows.where("id = 2")), path, "day", [dt.date(2026, 3, 1)])
    assert {(r.id, r.day) for r in read_table(spark, path).collect()} == {(1, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 2))}


def test_day_without_deliveries_lands_empty(spark, sf001):
    got = batch.incremental_day_ingest(spark, sf001, dt.date(2031, 1, 1))
    assert got.count() == 0 and "txn_id" in got.columns


def test_resumed_runs_keep_counts_and_each_run_its_own_year(spark, sf001):
    late, early = dt.datetime(2026, 4, 2, 1), dt.datetime(2026, 4, 1, 1)
    clean = batch.nightly_batch_run(spark, sf001, run_ts=late, year=2026).collect()
    bands = {r.customer_id: r.age_band for r in batch.publish_customer_profile(spark, sf001).collect()}
    batch.nightly_batch_run(spark, sf001, run_ts=early, year=1990)
    young = {r.customer_id: r.age_band for r in batch.publish_customer_profile(spark, sf001).collect()}
    assert bands != young
    assert sorted(batch.nightly_batch_run(spark, sf001, run_ts=late, year=2026).collect()) == sorted(clean)
    again = {r.customer_id: r.age_band for r in batch.publish_customer_profile(spark, sf001).collect()}
    assert again == bands


def test_unreadable_history_is_an_error(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.history().count() == 0
    (tmp_path / "t" / "history").mkdir(parents=True)
    (tmp_path / "t" / "history" / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception):
        table.commit(spark.range(3), "overwrite")


def test_ratios_are_rounded_once(spark):
    row = spark.sql("SELECT CAST(1234499999.70 AS DECIMAL(28,2)) a, CAST(10000000000.00 AS DECIMAL(28,2)) b, "
                    "CAST(149999.99 AS DECIMAL(28,2)) s, 10000000L n, CAST(-0.05 AS DECIMAL(28,2)) m")
    got = row.select(ratio_pct("a", "b"), exact_ratio("s", "n"), exact_ratio("m", F.lit(2)), exact_ratio("m", F.lit(0))).first()
    assert [None if v is None else str(v) for v in got] == ["12.34", "0.01", "-0.03", None]


@pytest.mark.parametrize("few", [10, graph.FEW_LINKS])
def test_long_chain_is_one_component(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_LINKS", few)
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(302).select(F.col("id").alias("node"))
    assert {tuple(r) for r in connected_components(nodes, chain).groupBy("component").count().collect()} == {(0, 301), (301, 1)}
    assert not [name for name in os.listdir(shared_dir(spark)) if name.startswith("scratch-")]


def test_slow_pagerank_ends_by_convergence(spark):
    pair = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    ranks = {r[0]: r[1] for r in pagerank(pair, 0.85, 1e-10).collect()}
    third = 0.05
    one = (third + 0.85 * third + 0.85 * third) / (1 - 0.85 ** 2)
    assert abs(ranks[3] - third) < 1e-9 and abs(ranks[1] - one) < 1e-8


@pytest.fixture
def feeds(sf001, tmp_path):
    """A copy of the feeds that a test may change."""
    for name in os.listdir(sf001):
        if name.removesuffix(".parquet") in context.schemas.FEEDS:
            copy = shutil.copytree if os.path.isdir(os.path.join(sf001, name)) else shutil.copyfile
            copy(os.path.join(sf001, name), tmp_path / name)
    return str(tmp_path)


def test_another_process_reads_the_recorded_tables(spark, feeds, monkeypatch):
    batch.land_bronze_transactions(spark, feeds)
    before = batch.transaction_summary(spark, feeds).collect()
    place = context.RunContext.of(spark, feeds).path("silver", "transactions")
    landed = context.RunContext.of(spark, feeds).read("bronze", "transactions").count()
    # A new process starts without contexts.
    monkeypatch.setattr(context, "_CONTEXTS", {})
    assert sorted(batch.transaction_summary(spark, feeds).collect()) == sorted(before)
    again = context.RunContext.of(spark, feeds)
    assert again.path("silver", "transactions") == place
    day = again.read("bronze", "transactions").agg(F.max("ingest_date")).first()[0]
    assert batch.incremental_day_ingest(spark, feeds, day).count() > 0
    assert again.read("bronze", "transactions").count() == landed


def test_changed_feeds_and_time_zones_get_their_own_tables(spark, feeds):
    def total():
        return batch.transaction_summary(spark, feeds).agg(F.sum("txn_count")).first()[0]

    before, days = total(), context.RunContext.of(spark, feeds).silver_transactions().groupBy("posting_date").agg(
        F.min(F.hour("txn_ts")), F.max(F.hour("txn_ts"))).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        there = context.RunContext.of(spark, feeds).silver_transactions().groupBy("posting_date").agg(
            F.min(F.hour("txn_ts")), F.max(F.hour("txn_ts"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert set(there) == set(days)
    path = os.path.join(feeds, "txn_feed.parquet")
    old = spark.read.parquet(path)
    target = os.path.join(feeds, "grown")
    old.unionByName(old.withColumn("txn_id", F.concat(F.lit("MORE"), "txn_id"))).coalesce(1).write.parquet(target)
    part = next(name for name in os.listdir(target) if name.endswith(".parquet"))
    shutil.copy(os.path.join(target, part), path)
    assert total() > 1.5 * before
