"""Hand-built cases for every rule and threshold, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankmart.functions import (
    age_band,
    asset_class,
    attention_flag,
    bad_reason,
    blank_to,
    delivery_date,
    parse_txn_date,
    parse_txn_ts,
    relationship_tier,
    upper_trim,
)
from bankmart.functions.money import ratio_pct, rate_bps


def test_age_bands_are_inclusive_and_fall_back(spark):
    ages = [None, -3, 0, 17, 18, 24, 25, 34, 35, 44, 45, 59, 60, 126]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = dict(df.select("age", age_band("age").alias("b")).collect())
    assert got == {None: "60+", -3: "60+", 0: "60+", 17: "60+", 18: "18-24", 24: "18-24", 25: "25-34",
                   34: "25-34", 35: "35-44", 44: "35-44", 45: "45-59", 59: "45-59", 60: "60+", 126: "60+"}


def test_asset_class_thresholds_and_case_sensitive_status(spark):
    rows = [("CLOSED", 400), ("Closed", 0), ("ACTIVE", 0), ("ACTIVE", 1), ("ACTIVE", 30), ("ACTIVE", 31),
            ("ACTIVE", 60), ("ACTIVE", 61), ("ACTIVE", 90), ("ACTIVE", 91), ("ACTIVE", -1), ("ACTIVE", None),
            (None, 5)]
    df = spark.createDataFrame(rows, "status string, dpd int")
    got = [r[0] for r in df.select(asset_class("status", "dpd")).collect()]
    assert got == ["CLOSED", "STANDARD", "STANDARD", "SMA-0", "SMA-0", "SMA-1", "SMA-1", "SMA-2", "SMA-2",
                   "NPA", None, None, "SMA-0"]


def test_bad_reason_priority(spark):
    rows = [(Decimal("-1.00"), None), (Decimal("-1.00"), "C1"), (Decimal("0.00"), None), (None, "C1"),
            (None, None), (Decimal("5.00"), "C1")]
    df = spark.createDataFrame(rows, "amount decimal(18,2), owner string")
    got = [r[0] for r in df.select(bad_reason("amount", "owner")).collect()]
    assert got == ["NEGATIVE_AMOUNT", "NEGATIVE_AMOUNT", "ORPHAN_ACCOUNT", None, "ORPHAN_ACCOUNT", None]


def test_relationship_tier_order(spark):
    rows = [(0, Decimal("5000000.00"), "WEALTH"), (2, Decimal("1000000.00"), "RETAIL"),
            (1, Decimal("10.00"), "WEALTH"), (1, Decimal("10.00"), "Wealth"), (1, Decimal("200000.00"), None),
            (1, Decimal("199999.99"), None), (3, Decimal("0.00"), "NRI")]
    df = spark.createDataFrame(rows, "n bigint, bal decimal(18,2), seg string")
    got = [r[0] for r in df.select(relationship_tier("n", "bal", "seg")).collect()]
    assert got == ["NO_ACCOUNT", "PLATINUM", "PLATINUM", "SILVER", "GOLD", "SILVER", "SILVER"]


def test_attention_flag_is_three_valued(spark):
    rows = [(None, 0, None), (None, 0, "VERIFIED"), (91, 0, None), (90, 0, "VERIFIED"), (None, 1, None),
            (None, 0, "verified"), (None, 0, " VERIFIED")]
    df = spark.createDataFrame(rows, "dpd int, fraud bigint, kyc string")
    got = [r[0] for r in df.select(attention_flag("dpd", "fraud", "kyc")).collect()]
    assert got == [None, False, True, False, True, True, True]


def test_channel_and_category_cleaning(spark):
    rows = [(" upi ", None), ("\tPOS", ""), ("Atm", "   "), (None, " grocery "), ("card_online", "\t")]
    df = spark.createDataFrame(rows, "channel string, cat string")
    got = df.select(upper_trim("channel"), blank_to("cat")).collect()
    assert [tuple(r) for r in got] == [("UPI", "UNKNOWN"), ("\tPOS", "UNKNOWN"), ("ATM", "UNKNOWN"),
                                       (None, " grocery "), ("CARD_ONLINE", "\t")]


def test_transaction_time_formats(spark):
    texts = ["2026-03-01 10:00:00", "2026-03-01T23:59:59", "2026-03-01 10:00:00.250", "01/03/2026 10:00",
             "not-a-time", None, "2026-02-30 10:00:00", "2026-03-01", " 2026-03-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_txn_ts("t"), parse_txn_date("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 23, 59, 59),
                                   dt.datetime(2026, 3, 1, 10, 0, 0, 250000), None, None, None, None, None, None]
    assert [r[1] for r in got] == [dt.date(2026, 3, 1)] * 3 + [None] * 6


def test_delivery_date_from_path(spark):
    paths = ["/landing/t/dt=2026-03-05/a.csv", "/landing/t/backfill/b.csv", "/x/dt=2026-13-40/c.csv",
             "/x/dt=2026-03-01/y/dt=2026-03-02/d.csv", "dt=2026-3-1/e.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(delivery_date("p")).collect()]
    assert got == [dt.date(2026, 3, 5), None, None, dt.date(2026, 3, 1), None]


def test_ratios_round_half_up_and_guard_zero(spark):
    rows = [(Decimal("1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), None),
            (Decimal("0.01"), Decimal("160.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(ratio_pct("a", "b")).collect()]
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("0.00"), Decimal("0.01")]
    counts = spark.createDataFrame([(1, 8), (0, 0), (1, 160000), (1, 3)], "f bigint, n bigint")
    rates = [r[0] for r in counts.select(rate_bps("f", "n")).collect()]
    assert rates == [1250.0, None, 0.1, 3333.3]
