"""Laws between jobs, checked on the odd tables (nulls, repeats, repeated
keys) and on sf0.01: round trips, invariants and sketch error bounds."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bankmart.plans import batch, models, quality, sketches
from tests.conftest import data_root
from tests.helpers import spark_bag


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def source(request):
    return os.path.join(data_root(), request.param)


def test_csv_round_trip_equals_bronze(spark, source):
    back = batch.csv_feed_roundtrip(spark, source)
    bronze = batch.land_bronze_transactions(spark, source).drop("line_no", "ingest_ts")
    text = [c for c, t in bronze.dtypes if t == "string" and c != "source_file"]
    bronze = bronze.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in text else c
                             for c in back.columns])
    assert spark_bag(back) == spark_bag(bronze)


def test_dedup_keeps_every_id_once(spark, source):
    feed = spark.read.parquet(os.path.join(source, "txn_feed.parquet"))
    deduped = batch.dedup_transactions(spark, source)
    assert deduped.count() == deduped.select("txn_id").distinct().count()
    assert spark_bag(deduped.select("txn_id").distinct()) == spark_bag(feed.select("txn_id").distinct())


def test_corrections_row_count(spark, source):
    deduped = batch.dedup_transactions(spark, source)
    updates = spark.read.parquet(os.path.join(source, "txn_updates.parquet"))
    replaced = deduped.join(updates.select("txn_id").distinct(), "txn_id", "left_semi").count()
    assert batch.apply_corrections(spark, source).count() == deduped.count() - replaced + updates.count()


def test_profile_has_one_row_per_customer_row(spark, source):
    customers = spark.read.parquet(os.path.join(source, "customers.parquet"))
    profile = batch.publish_customer_profile(spark, source)
    assert spark_bag(profile.select("customer_id")) == spark_bag(customers.select("customer_id"))


def test_portfolio_grid_is_dense(spark, source):
    grid = batch.publish_loan_portfolio(spark, source)
    products = grid.select("product").distinct().count()
    classes = grid.select("asset_class").distinct().count()
    assert grid.count() == products * classes
    assert grid.select("product", "asset_class").distinct().count() == grid.count()


def test_reconciliation_adds_up(spark, source):
    m = {r.metric: r.value for r in quality.silver_reconciliation(spark, source).collect()}
    feed_rows = spark.read.parquet(os.path.join(source, "txn_feed.parquet")).count()
    assert m["bronze_rows"] == feed_rows
    assert m["bronze_rows"] - m["duplicates_removed"] == batch.dedup_transactions(spark, source).count()
    assert m["silver_success"] <= m["silver_rows"]


def test_quantiles_within_rank_bounds(spark, source):
    silver = batch.build_silver_transactions(spark, source)
    ok = silver.where((F.col("status") == "SUCCESS") & F.col("amount").isNotNull())
    amounts = {}
    for r in ok.select("channel", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.channel, []).append(r.a)
    for r in sketches.approx_amount_quantiles(spark, source).collect():
        values = sorted(amounts[r.channel])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_devices_within_five_percent(spark, source):
    std = batch.standardize_transactions(spark, source).where(F.col("posting_date").isNotNull())
    exact = {r.posting_date: r.n for r in std.groupBy("posting_date").agg(
        F.count_distinct("device_id").alias("n")).collect()}
    for r in sketches.approx_daily_distinct_devices(spark, source).collect():
        assert abs(r.devices_est - exact[r.posting_date]) <= 0.05 * exact[r.posting_date]


def test_heavy_accounts_exact_bounds(spark, source):
    rows = batch.dedup_transactions(spark, source).where(F.col("account_id").isNotNull())
    counts = Counter(r.account_id for r in rows.select("account_id").collect())
    n = sum(counts.values())
    got = {r.account_id: r.share_est for r in sketches.approx_heavy_accounts(spark, source).collect()}
    assert {a for a, c in counts.items() if c / n >= 0.01} <= set(got)
    assert all(counts[a] / n >= 0.009 and abs(s - counts[a] / n) <= 0.001 for a, s in got.items())


def test_fraud_model_quality(spark):
    report = models.fraud_model_train(spark, os.path.join(data_root(), "sf0.01")).first()
    assert report.n_test > 0 and report.auc_roc >= 0.8



def test_corrections_merge_is_idempotent(spark, source, tmp_path):
    from bankmart.plans.merge import build_base, merge_corrections
    feed = spark.read.parquet(os.path.join(source, "txn_feed.parquet"))
    updates = spark.read.parquet(os.path.join(source, "txn_updates.parquet"))
    accounts = spark.read.parquet(os.path.join(source, "accounts.parquet"))
    labels = spark.read.parquet(os.path.join(source, "fraud_labels.parquet"))
    silver_path, quarantine_path = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    build_base(spark, feed, accounts, labels, silver_path, quarantine_path)
    merge_corrections(spark, updates, accounts, labels, silver_path, quarantine_path)
    once = spark_bag(spark.read.parquet(silver_path).select(*batch.schemas.SILVER_TXN_COLUMNS))
    once_q = spark_bag(spark.read.parquet(quarantine_path).select(*batch.schemas.QUARANTINE_COLUMNS))
    merge_corrections(spark, updates, accounts, labels, silver_path, quarantine_path)
    assert spark_bag(spark.read.parquet(silver_path).select(*batch.schemas.SILVER_TXN_COLUMNS)) == once
    assert spark_bag(spark.read.parquet(quarantine_path).select(*batch.schemas.QUARANTINE_COLUMNS)) == once_q
    assert once == spark_bag(batch.build_silver_transactions(spark, source))
    assert once_q == spark_bag(batch.quarantine_transactions(spark, source))


def test_corrections_meet_a_quarantine_without_rows(spark, tmp_path, odd):
    from bankmart.plans.merge import build_base, merge_corrections
    from bankmart.sources.feeds import Feeds

    feeds = Feeds(spark, odd)
    accepted = feeds.txn_feed.where("amount >= 0 AND txn_id IS NOT NULL").join(
        feeds.accounts.where("customer_id IS NOT NULL").select("account_id").distinct(), "account_id", "left_semi").select(*feeds.txn_feed.columns)
    silver_path, quarantine_path = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    build_base(spark, accepted, feeds.accounts.where("customer_id IS NOT NULL"), feeds.fraud_labels, silver_path, quarantine_path)
    negative = feeds.txn_updates.where("txn_id IS NOT NULL").withColumn("amount", F.lit(-1).cast("decimal(18,2)"))
    merge_corrections(spark, negative, feeds.accounts, feeds.fraud_labels, silver_path, quarantine_path)
    rejected = spark.read.parquet(quarantine_path)
    assert {r[0] for r in rejected.select("txn_id").collect()} == {r[0] for r in negative.select("txn_id").collect()}
    assert spark.read.parquet(silver_path).join(negative, "txn_id", "left_semi").isEmpty()


def test_customer_medians_within_rank_bounds(spark, source):
    silver = batch.build_silver_transactions(spark, source)
    rows = silver.where((F.col("status") == "SUCCESS") & (F.col("txn_type") == "DEBIT") & F.col("amount").isNotNull())
    amounts = {}
    for r in rows.select("customer_id", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.customer_id, []).append(r.a)
    got = sketches.approx_customer_spend_median(spark, source).collect()
    assert {r.customer_id for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.customer_id])
        n = len(values)
        assert r.n == n
        ranks = [i + 1 for i, x in enumerate(values) if x == r.median_est]
        assert ranks and any(abs(k - 0.5 * n) <= max(1, 0.01 * n) for k in ranks)


def test_segments_cover_every_profile_row(spark, source):
    segments = models.customer_kmeans_segments(spark, source)
    profile = batch.publish_customer_profile(spark, source)
    assert spark_bag(segments.select("customer_id")) == spark_bag(profile.select("customer_id"))
    ids = {r.segment_id for r in segments.select("segment_id").distinct().collect()}
    assert ids <= set(range(models.SEGMENT_COUNT)) and len(ids) > 1
    again = models.customer_kmeans_segments(spark, source)
    assert spark_bag(again) == spark_bag(segments)


def test_fraud_scores_cover_silver_and_rank_held_out_examples(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    source = os.path.join(data_root(), "sf0.01")
    scores = models.fraud_model_score(spark, source)
    silver = batch.build_silver_transactions(spark, source)
    assert scores.count() == silver.count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    from bankmart.plans.context import RunContext
    held_out = models.labelled_examples(RunContext.of(spark, source)).where("is_test").select("txn_id", "label")
    scored = held_out.join(scores.groupBy("txn_id").agg(F.max("fraud_score").alias("fraud_score")), "txn_id")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score").evaluate(scored)
    assert auc >= 0.8


def test_day_by_day_landing_equals_full_landing(spark, source, tmp_path):
    from bankmart.plans import bronze
    from bankmart.plans.context import RunContext
    ctx = RunContext(spark, source, warehouse=str(tmp_path / "warehouse"))
    full = bronze.land_transactions_into(ctx).drop("ingest_ts")
    days = [r[0] for r in full.select("ingest_date").where(F.col("ingest_date").isNotNull()).distinct().collect()]
    daily = RunContext(spark, source, warehouse=str(tmp_path / "daily"))
    for day in days + days[:1]:
        bronze.land_day_into(daily, day)
    landed = spark.read.parquet(daily.path("bronze", "transactions")).select(*full.columns)
    undated = full.where(F.col("ingest_date").isNull())
    assert spark_bag(landed.unionByName(undated)) == spark_bag(full)


def test_empty_history_is_a_clear_error(spark, tmp_path):
    from bankmart.sources.warehouse import VersionedTable
    table = VersionedTable(spark, str(tmp_path / "never_written"))
    assert table.history().count() == 0
    with pytest.raises(ValueError, match="no committed versions"):
        table.read(oldest=True)
