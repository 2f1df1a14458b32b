"""Streaming jobs over small hand-built arrivals, stopped and restarted
midway, against the batch functions over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.plans import gold, silver
from bankmart.plans.merge import build_base
from bankmart.streaming import feeds as streams
from tests.helpers import spark_bag

ARROW = pa.schema([(f.name, pa.decimal128(18, 2) if f.name == "amount" else
                    (pa.int64() if f.name == "line_no" else pa.string())) for f in schemas.TXN_FEED_LANDED.fields])


def _row(txn, account, ts, amount, channel, status, path, line, device="D1", txn_type="DEBIT"):
    return {"txn_id": txn, "account_id": account, "txn_ts": ts, "amount": None if amount is None else Decimal(amount),
            "currency": "INR", "channel": channel, "merchant_category": "grocery", "txn_type": txn_type,
            "counterparty_account": None, "status": status, "device_id": device, "city": "Pune",
            "source_file": path, "line_no": line}


# Made-up deliveries: a repeated id inside one file, an id redelivered with a
# different amount a day later, two NULL ids, and an undated backfill file.
DAY1 = "/landing/t/dt=2026-03-01/a.csv"
DAY2 = "/landing/t/dt=2026-03-02/a.csv"
BACKFILL = "/landing/t/backfill/b.csv"
FILES = [
    [_row("T1", "AC1", "2026-03-01 10:00:00", "100.00", " upi ", "SUCCESS", DAY1, 1),
     _row("T2", "AC1", "2026-03-01 10:02:00", "50.00", "POS", "SUCCESS", DAY1, 2),
     _row("T1", "AC1", "2026-03-01 10:00:00", "999.00", "UPI", "FAILED", DAY1, 3),
     _row(None, "AC2", "2026-03-01 11:00:00", "5.00", "ATM", "SUCCESS", DAY1, 4)],
    [_row("T2", "AC1", "2026-03-01 10:02:00", "51.00", "POS", "SUCCESS", DAY2, 1),
     _row("T3", "AC2", "2026-03-02T09:00:00", "-1.00", "Atm", "SUCCESS", DAY2, 2),
     _row(None, "AC9", "not-a-time", None, None, "SUCCESS", DAY2, 3),
     _row("T4", "AC3", "2026-03-02 09:30:00", "70.00", "\tIMPS", "SUCCESS", DAY2, 4)],
    [_row("T4", "AC3", "2026-03-02 09:30:00", "1.00", "IMPS", "SUCCESS", BACKFILL, 1),
     _row("T5", "AC1", "01/03/2026 10:00", "20.00", "UPI", "SUCCESS", BACKFILL, 2)],
]


def _deliver(landing: str, files: list, start: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(files, start=start):
        path = os.path.join(landing, f"arrival-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _feed(spark, files):
    return spark.createDataFrame([tuple(r.values()) for rows in files for r in rows], schemas.TXN_FEED_LANDED)


def test_stream_dedup_and_mart_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, out, mart = (os.path.join(work, n) for n in ("landing", "dedup", "mart"))
    accounts = spark.createDataFrame([("AC1", "C1", "BR1"), ("AC2", "C2", "BR2"), ("AC3", "C3", "BR1")],
                                     "account_id string, customer_id string, branch_code string")
    labels = spark.createDataFrame([("T2", 1, None, "card"), ("T4", 0, None, None)],
                                   "txn_id string, is_fraud int, reported_date string, fraud_type string")
    consumer = streams.channel_fraud_daily_consumer(accounts, labels, mart)

    def run():
        streams.run_dedup(spark, landing, out, os.path.join(work, "cp"), [consumer])

    _deliver(landing, FILES[:1], 0)
    run()
    _deliver(landing, FILES[1:], 1)
    run()
    run()  # nothing new: no batch, no change

    feed = _feed(spark, FILES)
    want_dedup = silver.deduplicate(feed)
    assert spark_bag(streams.read_deduplicated(spark, out)) == spark_bag(want_dedup)
    kept = {r.txn_id: r for r in streams.read_deduplicated(spark, out).collect()}
    assert kept["T1"].line_no == 1 and kept["T2"].source_file == DAY1 and kept["T4"].source_file == DAY2

    silver_rows, _ = silver.silver_from_feed(feed, feed.where(F.lit(False)), accounts, labels)
    want_mart = gold.channel_fraud_daily(silver_rows)
    assert spark_bag(streams.read_channel_fraud_daily(spark, mart)) == spark_bag(want_mart)


def test_stream_emits_each_id_once_even_when_a_better_row_arrives_later(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "dedup")
    # The backfill copy of T4 arrives first here; the dated copy arrives later
    # and must not be emitted again.
    _deliver(landing, [FILES[2]], 0)
    streams.run_dedup(spark, landing, out, os.path.join(work, "cp"))
    _deliver(landing, [FILES[1]], 1)
    streams.run_dedup(spark, landing, out, os.path.join(work, "cp"))
    rows = streams.read_deduplicated(spark, out).collect()
    ids = [r.txn_id for r in rows]
    assert sorted(ids, key=str) == sorted(["T4", "T5", "T2", "T3", None], key=str)
    assert [r.source_file for r in rows if r.txn_id == "T4"] == [BACKFILL]


def test_windowed_streams_match_batch(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "dedup")
    spend, alerts = os.path.join(work, "spend"), os.path.join(work, "alerts")
    burst = [_row(f"B{i}", "AC7", f"2026-03-03 10:0{i}:00", "10.00", "UPI", "SUCCESS", "/l/dt=2026-03-03/c.csv", i + 1)
             for i in range(6)]
    files = FILES + [burst]
    _deliver(landing, files[:2], 0)
    # Compact after every batch, so reads go through base tables plus later deltas.
    consumers = [streams.daily_channel_spend_consumer(spend, compact_every=1),
                 streams.velocity_consumer(alerts, compact_every=1)]
    streams.run_dedup(spark, landing, out, os.path.join(work, "cp"), consumers)
    for i, rows in enumerate(files[2:], start=2):
        _deliver(landing, [rows], i)
        streams.run_dedup(spark, landing, out, os.path.join(work, "cp"), consumers)

    assert len(os.listdir(os.path.join(spend, "base"))) >= 2
    std = streams.standardized_rows(silver.deduplicate(_feed(spark, files)))
    ok = std.where(F.col("txn_ts").isNotNull() & (F.col("status") == "SUCCESS"))
    want = ok.groupBy(F.col("posting_date").alias("txn_date"), "channel").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    assert spark_bag(streams.read_daily_channel_spend(spark, spend)) == spark_bag(want)
    got = streams.read_velocity_alerts(spark, alerts).collect()
    assert [(r.account_id, r.window_start, r.txn_count) for r in got] == [("AC7", dt.datetime(2026, 3, 3, 10, 0), 6)]


def _many_files(landing: str, count: int = 70) -> None:
    _deliver(landing, [[_row(f"M{i}", "AC1", "2026-03-01 10:00:00", "1.00", "UPI", "SUCCESS", DAY1, i + 1)]
                       for i in range(count)], 0)


def test_many_small_files_make_one_micro_batch(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "dedup")
    _many_files(landing)
    streams.run_dedup(spark, landing, out, os.path.join(work, "cp"))
    assert os.listdir(out) == ["batch=0"]
    assert streams.read_deduplicated(spark, out).count() == 70


def test_many_small_correction_files_rewrite_silver_once(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, seen, table, rejects = (os.path.join(work, n) for n in ("landing", "seen", "silver", "quarantine"))
    accounts = spark.createDataFrame([("AC1", "C1", "BR1")], "account_id string, customer_id string, branch_code string")
    labels = spark.createDataFrame([], "txn_id string, is_fraud int, reported_date string, fraud_type string")
    build_base(spark, _feed(spark, FILES), accounts, labels, table, rejects)
    _many_files(landing)
    streams.run_corrections_upsert(spark, landing, seen, accounts, labels, table, rejects, os.path.join(work, "cp"))
    assert os.listdir(seen) == ["batch=0"]
    assert spark.read.parquet(table).where("record_source = 'CORRECTION'").count() == 70


def _deltas_of_many_files(spark, consumer_of) -> tuple[str, list[str]]:
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, mart = os.path.join(work, "landing"), os.path.join(work, "mart")
    _many_files(landing)
    streams.run_dedup(spark, landing, os.path.join(work, "dedup"), os.path.join(work, "cp"), [consumer_of(mart)])
    return mart, os.listdir(os.path.join(mart, "deltas"))


def test_many_small_files_look_accounts_up_once(spark):
    accounts = spark.createDataFrame([("AC1", "C1", "BR1")], "account_id string, customer_id string, branch_code string")
    labels = spark.createDataFrame([("M3", 1, None, "card")],
                                   "txn_id string, is_fraud int, reported_date string, fraud_type string")
    mart, deltas = _deltas_of_many_files(spark, lambda m: streams.channel_fraud_daily_consumer(accounts, labels, m))
    assert deltas == ["batch=0"]
    assert [(r.txn_count, r.fraud_count) for r in streams.read_channel_fraud_daily(spark, mart).collect()] == [(70, 1)]


def test_many_small_files_make_one_spend_delta(spark):
    mart, deltas = _deltas_of_many_files(spark, streams.daily_channel_spend_consumer)
    assert deltas == ["batch=0"]
    assert [r.txn_count for r in streams.read_daily_channel_spend(spark, mart).collect()] == [70]


def test_many_small_files_make_one_velocity_delta(spark):
    mart, deltas = _deltas_of_many_files(spark, streams.velocity_consumer)
    assert deltas == ["batch=0"]
    assert [(r.account_id, r.txn_count) for r in streams.read_velocity_alerts(spark, mart).collect()] == [("AC1", 70)]


def test_a_stream_for_one_mart_stores_only_what_the_mart_reads(spark):
    work = tempfile.mkdtemp(prefix="bankmart-stream-")
    landing, out, spend = (os.path.join(work, n) for n in ("landing", "dedup", "spend"))
    for i, rows in enumerate(FILES):
        _deliver(landing, [rows], i)
        streams.run_dedup(spark, landing, out, os.path.join(work, "cp"), [streams.daily_channel_spend_consumer(spend)],
                          streams.SPEND_INPUTS)
    assert set(spark.read.parquet(out).columns) == {"txn_id", *streams.SPEND_INPUTS, "batch"}
    ok = streams.standardized_rows(silver.deduplicate(_feed(spark, FILES))).where("txn_ts is not null and status = 'SUCCESS'")
    want = ok.groupBy("posting_date", "channel").agg(F.count(F.lit(1)), F.sum("amount"))
    assert spark_bag(streams.read_daily_channel_spend(spark, spend)) == spark_bag(want)
