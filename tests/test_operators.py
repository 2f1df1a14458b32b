"""Custom operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from bankmart.operators import graph, keyed
from bankmart.operators.graph import connected_components, pagerank
from bankmart.operators.keyed import dense_grid, first_row_per_key, first_row_per_rare_key
from bankmart.operators.timeline import history_sums, is_first_use, sessionize, trailing_window_counts


def _events(seed: int, keys: int = 4, n: int = 300):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1, 22, 30)
    rows = []
    for _ in range(n):
        key = f"K{rng.randrange(keys)}" if rng.random() > 0.05 else None
        # Clustered times, some exactly on hour boundaries, some repeated.
        offset = rng.choice([0, 1800, 3600, 3600, 5400, 7200]) + rng.randrange(-900, 900)
        ts = start + dt.timedelta(seconds=offset, microseconds=rng.choice([0, 250000]))
        rows.append((key, ts))
    rows += [("K0", dt.datetime(2026, 3, 1, 23, 0, 0))] * 3
    return rows


def test_trailing_window_counts_match_brute_force(spark):
    rows = _events(1)
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = [(r.k, r.ts, r.window_count) for r in trailing_window_counts(df, "k", "ts", 600).collect()]
    # NULL keys form one group, as in Spark's window partitioning (None == None here).
    want = [(k, ts, sum(1 for k2, t2 in rows if k2 == k and ts - dt.timedelta(seconds=600) <= t2 <= ts))
            for k, ts in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_history_matches_brute_force(spark):
    rng = random.Random(5)
    hour = dt.timedelta(hours=1)
    # Whole and nearly whole hours apart, so that rows lie on window edges; repeats and times before 1970 too.
    starts = [dt.datetime(2026, 3, 1, 22, 59, 59, 999999), dt.datetime(1969, 12, 31, 20)]
    rows = [(rng.choice("ab"), rng.choice(starts) + hour * rng.randrange(30) + dt.timedelta(microseconds=rng.randrange(-1, 2)),
             rng.choice([None, 1, 5]), rng.choice([None, "x", "y", "z"])) for _ in range(250)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int, used string")
    sums = {"n1": (1, F.lit(1)), "n24": (24, F.lit(1)), "v24": (24, F.col("v"))}
    got = history_sums(is_first_use(df, "k", "ts", "used", "new"), "k", "ts", sums, "latest").select(
        "k", "ts", "v", "used", "n1", "n24", "v24", "latest", "new")
    want = []
    for k, ts, v, used in rows:
        before = [r for r in rows if r[0] == k and r[1] < ts]
        day = [r for r in before if r[1] >= ts - 24 * hour]
        want.append((k, ts, v, used, sum(r[1] >= ts - hour for r in before), len(day), sum(r[2] or 0 for r in day),
                     max((r[1] for r in before), default=None), None if used is None else all(r[3] != used for r in before)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_sessions_match_brute_force(spark):
    rows = [r for r in _events(2) if r[0] is not None]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted((r.k, r.ts, r.session_no) for r in sessionize(df, "k", "ts", 1800).collect())
    want = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        session, prev = 0, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                session += 1
            want.append((key, t, session))
            prev = t
    assert got == sorted(want)


def test_first_row_per_key_keeps_nulls_as_one_key(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), (None, 2, "n1"), (None, 1, "n2"), ("b", 1, "z"), ("a", 1, "y")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(first_row_per_key(df, ["k"], [F.col("o")]).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", 1, "y"), (None, 1, "n2"), ("b", 1, "z")], key=str)


def test_dense_grid_includes_null_and_only_seen_columns(spark):
    rows = [("HOME", "NPA"), ("AUTO", "STANDARD"), (None, None), ("HOME", "STANDARD")]
    df = spark.createDataFrame(rows, "product string, asset_class string")
    got = {tuple(r) for r in dense_grid(df, "product", "asset_class", ["STANDARD", "NPA", "SMA-0"]).collect()}
    products, classes = {"HOME", "AUTO", None}, {"NPA", "STANDARD", None}
    assert got == {(p, c) for p in products for c in classes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0), ("c", "e", 1.0)]
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    out = {n: sum(w for s, _, w in edges if s == n) for n in nodes}
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dangling = sum(rank[n] for n in nodes if out[n] == 0)
        rank = {v: 0.15 / len(nodes) + 0.85 * (sum(rank[s] * w / out[s] for s, d, w in edges if d == v)
                                                + dangling / len(nodes)) for v in nodes}
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double"),
                                            tolerance=1e-12).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[n] - rank[n]) < 1e-9 for n in nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_iterates_over_inner_nodes_only(spark, monkeypatch):
    # Made-up payments: two accounts pay each other, 20 others only pay, and 20 only receive.
    edges = [("a", "b", 1.0), ("b", "a", 1.0)] + [e for i in range(20) for e in ((f"in{i}", "a", 1.0), ("b", f"out{i}", 1.0))]
    sizes = {}

    def materialise(df, name, *metrics):
        out, seen = plain(df, name, *metrics)
        sizes[name] = out.count()
        return out, seen

    plain = graph._materialise
    monkeypatch.setattr(graph, "_materialise", materialise)
    ranks = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double"), damping=0.3).collect()}
    assert {size for name, size in sizes.items() if name.removeprefix("pagerank-").isdigit()} == {2}
    base = ranks["in0"]
    assert len(ranks) == 42 and abs(sum(ranks.values()) - 1) < 1e-9
    assert abs(ranks["a"] - (base + 0.3 * (20 * base + ranks["b"] / 21))) < 1e-9
    assert abs(ranks["out7"] - (base + 0.3 * ranks["b"] / 21)) < 1e-9


def test_pagerank_without_inner_nodes(spark):
    ranks = {r.node: r.rank for r in pagerank(spark.createDataFrame([("a", "b", 1.0)], "src string, dst string, weight double")).collect()}
    assert abs(ranks["b"] - 1.85 * ranks["a"]) < 1e-9 and abs(sum(ranks.values()) - 1) < 1e-9


def test_split_hot_join_equals_plain_join(spark):
    from bankmart.operators.skew import hot_keys, split_hot_join
    rng = random.Random(5)
    # Made-up accounts: one pooled account takes a third of the rows.
    fact = [(("AC0" if rng.random() < 0.33 else f"AC{rng.randrange(1, 40)}") if rng.random() > 0.02 else None, i)
            for i in range(600)]
    dim = [(f"AC{i}", f"C{i % 7}") for i in range(0, 35)] + [("AC0", "C9"), ("AC3", None)]
    f = spark.createDataFrame(fact, "account_id string, n int")
    d = spark.createDataFrame(dim, "account_id string, owner string")
    assert "AC0" in hot_keys(f, "account_id")
    for how in ("left", "inner"):
        got = sorted(map(tuple, split_hot_join(f, d, "account_id", how).collect()), key=str)
        want = sorted(map(tuple, f.join(d, "account_id", how).collect()), key=str)
        assert got == want


def test_fraud_features_come_from_each_row(spark):
    """Rows without an id, and two rows of one id, keep their own values."""
    from bankmart.plans.models import transaction_features
    rows = spark.sql("""
        SELECT * FROM VALUES
            (NULL, 'a', 'd', TIMESTAMP '2026-01-02 03:00:00', 10.0, 'ATM'),
            (NULL, 'a', NULL, TIMESTAMP '2026-01-02 12:00:00', 20.0, 'ATM'),
            ('t', 'a', 'd', TIMESTAMP '2026-01-03 13:00:00', NULL, 'ATM'),
            ('t', 'b', 'd', TIMESTAMP '2026-01-03 14:00:00', 5.0, NULL)
        AS t(txn_id, account_id, device_id, txn_ts, amount, channel)""").selectExpr(
            "*", "DATE(txn_ts) AS posting_date", "'DEBIT' AS txn_type")
    got = {(r.txn_id, r.hour): (r.new_device, r.no_device, r.amount_missing, r.is_night)
           for r in transaction_features(rows, rows).collect()}
    assert got == {(None, 3.0): (1.0, 0.0, 0.0, 1.0), (None, 12.0): (0.0, 1.0, 0.0, 0.0),
                   ("t", 13.0): (0.0, 0.0, 1.0, 0.0), ("t", 14.0): (1.0, 0.0, 0.0, 0.0)}


def test_rows_of_single_keys_stay_where_they_are(spark, monkeypatch):
    """Only the repeated keys' rows are shuffled, however large the table is."""
    df = spark.range(1000, numPartitions=4).select(
        F.when(F.col("id") % 100 != 7, F.concat(F.lit("T"), F.col("id") - (F.col("id") % 50 == 1).cast("int"))).alias("k"), "id")
    want = sorted(first_row_per_key(df, ["k"], [F.col("id")]).collect(), key=str)
    rows = first_row_per_rare_key(df, "k", [F.col("id")])
    assert sorted(rows.collect(), key=str) == want
    alone = rows.where("id % 50 > 7").select("id", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.id // 250 for r in alone)
    monkeypatch.setattr(keyed, "FEW_KEYS", 5)
    assert sorted(first_row_per_rare_key(df, "k", [F.col("id")]).collect(), key=str) == want
