"""Ordinary CSV files landed as typed tables, over rows made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

from bankmart import schemas
from bankmart.plans import bronze
from bankmart.sources.csv_feeds import read_csv

CITIES = [" padded ", "comma, and \"quotes\"", "two\nlines", "two\r\nlines", "\ttab", "back\\slash", "\\", "'", None, "", "PUNE", "pune"]


def write(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([columns, *rows])


def test_csv_folder(spark, tmp_path):
    for feed, schema in schemas.FEEDS.items():
        names = [f.name for f in schema.fields if f.name not in ("source_file", "line_no")]
        if feed != "txn_feed":
            write(tmp_path / f"{feed}.csv", names, [["x"] + [None] * (len(names) - 1)] if feed == "loans" else [])
            continue
        rows = [[f"T{i}", "A", None, "12.50", *[None] * 7, city] for i, city in enumerate(CITIES)]
        write(tmp_path / "txn_feed_a_dt=2026-03-01.csv", ["other", *names[1:]], rows)
        write(tmp_path / "txn_feed_b_dt=2026-13-01.csv", names, rows[:2])
        write(tmp_path / "txn_feed_c.csv", names, [])
    feed = read_csv(spark, f"{tmp_path}/txn_feed*.csv", schemas.TXN_FEED)
    got = {r.txn_id: (r.city, r.amount) for r in feed.where("file_name like '%a_dt%'").collect()}
    assert got == {f"T{i}": (city or None, Decimal("12.50")) for i, city in enumerate(CITIES)}
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in bronze.land_csv_folder(spark, str(tmp_path), dt.datetime(2026, 4, 1)).collect()}
    assert profile["transactions", "city"] == (14, 12, 10) and profile["transactions", "amount"] == (14, 14, 1)
    assert profile["transactions", "ingest_date"] == (14, 12, 1) and profile["transactions", "txn_ts"] == (14, 0, 0)
    assert profile["loans", "loan_id"] == (1, 1, 1) and profile["loans", "emi"] == (1, 0, 0) and profile["cards", "status"] == (0, 0, 0)
    assert len(profile) == 13 + 12 + sum(len(schemas.FEEDS[f].fields) for f in schemas.REFERENCE_FEEDS)
