"""A delivery day taken into a warehouse and out again, against nightly runs
over the feed with and without it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.functions import delivery_date
from bankmart.plans import batch, days
from bankmart.plans.context import RunContext
from tests.helpers import bag


def stored(spark, source):
    """Every table of the warehouse as a bag of rows, load times left out."""
    ctx = RunContext.of(spark, source)
    out = {}
    for layer, table in batch.RUN_TABLES:
        rows = batch.stored_table(ctx, layer, table).drop("ingest_ts")
        out[layer, table] = bag(rows.select(sorted(rows.columns)).collect())
    return out


def test_a_day_in_and_out_equals_full_runs(spark, tmp_path, odd):
    source, day = odd, dt.date(2026, 3, 10)
    feeds, full = str(tmp_path / "feeds"), str(tmp_path / "full")
    for name in schemas.FEEDS:
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        rows.write.parquet(f"{full}/{name}.parquet")
        if name == "txn_feed":
            arriving = rows.where(delivery_date("source_file") == F.lit(day)).cache()
            rows = rows.where(~delivery_date("source_file").eqNullSafe(F.lit(day)))
        rows.write.parquet(f"{feeds}/{name}.parquet")
    assert arriving.count() > 0
    batch.nightly_batch_run(spark, full)
    want = stored(spark, full)
    batch.nightly_batch_run(spark, feeds)
    without = stored(spark, feeds)
    arriving.write.mode("append").parquet(f"{feeds}/txn_feed.parquet")
    for _ in range(2):
        counts = {(r.layer, r.table_name): (r.rows_before, r.row_count) for r in days.daily_increment_run(spark, feeds, day).collect()}
        got = stored(spark, feeds)
        assert [t for t in want if got[t] != want[t]] == []
        assert {t: n for t, (_, n) in counts.items()} == {t: sum(b.values()) for t, b in want.items()}
    assert all(before == after for before, after in counts.values())
    # Other jobs of the session read the corrected tables.
    assert bag(batch.transaction_summary(spark, feeds).collect()) == bag(batch.transaction_summary(spark, full).collect())
    for recalled in (day, dt.date(2031, 1, 1)):
        days.recall_delivery_day(spark, feeds, recalled).collect()
        got = stored(spark, feeds)
        assert [t for t in want if got[t] != without[t]] == []


def test_no_warehouse_is_an_error(spark, tmp_path, sf001):
    with pytest.raises(ValueError, match="no run has built"):
        spark.read.parquet(f"{sf001}/txn_feed.parquet").write.parquet(str(tmp_path / "txn_feed.parquet"))
        days.daily_increment_run(spark, str(tmp_path))
