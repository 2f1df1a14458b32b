"""Property test: the silver build on random small feeds equals a plain
Python rendering of the same rules, row for row."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankmart import schemas
from bankmart.plans import silver

IDS = st.one_of(st.none(), st.sampled_from(["T1", "T2", "T3", "t1", " T1"]))
ACCOUNTS = st.one_of(st.none(), st.sampled_from(["A1", "A2", "A3", "A9"]))
TIMES = st.sampled_from(["2026-03-01 10:00:00", "2026-03-02T23:59:59", "2026-03-03 01:00:00.500",
                         "03/01/2026 10:00", "not-a-time", None, "2026-02-30 10:00:00"])
AMOUNTS = st.one_of(st.none(), st.sampled_from([Decimal("-5.00"), Decimal("0.00"), Decimal("12.34")]))
CHANNELS = st.one_of(st.none(), st.sampled_from(["UPI", " upi ", "\tPOS", "Atm"]))
CATEGORIES = st.one_of(st.none(), st.sampled_from(["", "   ", "grocery", " fuel "]))
PATHS = st.sampled_from(["/f/dt=2026-03-01/a.csv", "/f/dt=2026-03-02/a.csv", "/f/backfill/b.csv",
                         "/f/dt=2026-13-01/c.csv"])

FEED_ROW = st.tuples(IDS, ACCOUNTS, TIMES, AMOUNTS, CHANNELS, CATEGORIES, PATHS)

# Made-up account master: A2 has no owner, A3 appears twice, A9 is unknown.
ACCOUNT_ROWS = [("A1", "C1", "B1"), ("A2", None, "B2"), ("A3", "C3", "B3"), ("A3", "C4", "B4")]


def _feed_rows(rows, line_base=0):
    out = []
    for i, (txn, acct, ts, amount, channel, cat, path) in enumerate(rows):
        out.append((txn, acct, ts, amount, "INR", channel, cat, "DEBIT", None, "SUCCESS", None, None,
                    path, line_base + i + 1))
    return out


def _expected(feed, updates):
    def ingest(path):
        m = re.search(r"dt=(\d{4}-\d{2}-\d{2})", path)
        try:
            return dt.date.fromisoformat(m.group(1)) if m else None
        except ValueError:
            return None

    best = {}
    for r in feed:
        key = (ingest(r[12]) is None, ingest(r[12]) or dt.date.min, r[12], r[13])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    corrected_ids = {u[0] for u in updates if u[0] is not None}
    rows = [r[:12] + ("ORIGINAL",) for _, r in best.values() if r[0] is None or r[0] not in corrected_ids]
    rows += [u[:12] + ("CORRECTION",) for u in updates]

    def parse(ts):
        if ts is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?", ts):
            return None
        try:
            return dt.datetime.fromisoformat(ts.replace("T", " "))
        except ValueError:
            return None

    out = []
    for r in rows:
        ts = parse(r[2])
        channel = None if r[5] is None else r[5].strip(" ").upper()
        cat = "UNKNOWN" if r[6] is None or r[6].strip(" ") == "" else r[6]
        owners = [a for a in ACCOUNT_ROWS if r[1] is not None and a[0] == r[1]] or [(None, None, None)]
        for _, customer, branch in owners:
            reason = ("NEGATIVE_AMOUNT" if r[3] is not None and r[3] < 0
                      else "ORPHAN_ACCOUNT" if customer is None else None)
            out.append((r[0], r[1], customer, branch, ts, ts.date() if ts else None, r[3], channel, cat, reason,
                        r[12]))
    return Counter(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(FEED_ROW, min_size=1, max_size=12), updates=st.lists(FEED_ROW, max_size=4))
def test_silver_rules_match_plain_python(spark, feed, updates):
    feed_rows = _feed_rows(feed)
    update_rows = _feed_rows(updates)
    feed_df = spark.createDataFrame(feed_rows, schemas.TXN_FEED_LANDED)
    updates_df = spark.createDataFrame(update_rows, schemas.TXN_FEED_LANDED)
    accounts = spark.createDataFrame(ACCOUNT_ROWS, "account_id string, customer_id string, branch_code string")
    checked = silver.attach_accounts(silver.standardize(silver.correct(silver.deduplicate(feed_df), updates_df)),
                                     accounts)
    got = Counter((r.txn_id, r.account_id, r.customer_id, r.branch_code, r.txn_ts, r.posting_date, r.amount,
                   r.channel, r.merchant_category, r.bad_reason, r.record_source) for r in checked.collect())
    assert got == _expected(feed_rows, update_rows)
