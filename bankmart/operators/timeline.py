"""Ordered per-key time analytics that stay balanced under hot keys.

A window over a whole key (an account, a device) sends every row of that
key to one task; a pooled account carrying a large share of the traffic
would then stall the job.  These operators split each key's timeline into
fixed time buckets, solve each (key, bucket) independently, and stitch the
buckets together through small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(ts_micros):
    hour = F.lit(BUCKET_SECONDS * 1_000_000)
    # Whole buckets divide without a remainder, at any distance from 1970.
    return ((ts_micros - F.pmod(ts_micros, hour)) / hour).cast("bigint")


def trailing_window_counts(df: DataFrame, key: str, ts: str, span_seconds: int,
                           out: str = "window_count") -> DataFrame:
    """For every row, the number of rows of the same key with time in
    [ts - span, ts] (ties included).  Rows near the start of a bucket see the
    tail of the previous bucket through copies tagged as context only."""
    if span_seconds > BUCKET_SECONDS:
        raise ValueError("span longer than the time bucket")
    micros = F.unix_micros(F.col(ts))
    span = span_seconds * 1_000_000
    base = df.withColumn("_us", micros).withColumn("_bucket", _bucket(F.col("_us")))
    own = base.withColumn("_own", F.lit(True))
    boundary = (F.col("_bucket") + 1) * F.lit(BUCKET_SECONDS * 1_000_000)
    context = (base.where(F.col("_us") >= boundary - F.lit(span))
               .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-span, 0)
    counted = own.unionByName(context).withColumn(out, F.count(F.lit(1)).over(w))
    return counted.where(F.col("_own")).drop("_us", "_bucket", "_own")


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Number each key's rows into sessions (1, 2, ... in time order); a new
    session starts at the first row and after any gap longer than
    `gap_seconds`.  Adds `session_no`."""
    micros = F.unix_micros(F.col(ts))
    gap = gap_seconds * 1_000_000
    rows = df.withColumn("_us", micros).withColumn("_bucket", _bucket(F.col("_us")))

    # Last time seen in the key's previous non-empty bucket.
    buckets = rows.groupBy(key, "_bucket").agg(F.max("_us").alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    buckets = buckets.withColumn("_carry", F.lag("_last").over(by_bucket))

    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_us")
    prev = F.coalesce(F.lag("_us").over(in_bucket), F.col("_carry"))
    flagged = (rows.join(buckets.select(key, "_bucket", "_carry"), [key, "_bucket"])
               .withColumn("_start", (prev.isNull() | (F.col("_us") - prev > gap)).cast("int")))

    # Sessions started before each bucket, from per-bucket start counts.
    starts = flagged.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n"))
    before = F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("_offset", F.coalesce(before, F.lit(0)))

    # Among rows with equal times only the first can start a session; order
    # starts first so that this second sort agrees with the first.
    numbering = (Window.partitionBy(key, "_bucket").orderBy("_us", F.col("_start").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum("_start").over(numbering)
    return (flagged.join(starts.select(key, "_bucket", "_offset"), [key, "_bucket"])
            .withColumn("session_no", (F.col("_offset") + running).cast("int"))
            .drop("_us", "_bucket", "_carry", "_start", "_offset"))


def leading_window_sums(df: DataFrame, key: str, ts: str, hours: int, sums: dict[str, Column]) -> DataFrame:
    """For every row, sums over the rows of its key from its own time up to
    `hours` later, both ends and ties included.  `sums` maps new columns to what
    they add up.

    A window is the rest of its first hour, the whole hours that follow, and the
    beginning of its last hour.  Only whole-hour totals are gathered by key;
    rows of the last hour come to the first as copies."""
    hour = BUCKET_SECONDS * 1_000_000
    rows = df.withColumns({"_us": F.unix_micros(F.col(ts)), **{f"_{n}": value for n, value in sums.items()}})
    rows = rows.withColumn("_bucket", _bucket(F.col("_us"))).withColumn("_own", F.lit(True))
    last = rows.withColumns({"_us": F.col("_us") - hours * hour, "_bucket": F.col("_bucket") - hours, "_own": F.lit(False)})
    totals = rows.groupBy(key, "_bucket").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums])
    between = Window.partitionBy(key).orderBy("_bucket").rangeBetween(1, hours - 1)
    totals = totals.select(key, "_bucket", *[F.sum(f"_{n}").over(between).alias(f"_whole_{n}") for n in sums])
    inside = Window.partitionBy(key, "_bucket").orderBy("_us")
    everything = inside.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, beginning = (inside.rangeBetween(Window.unboundedPreceding, end) for end in (-1, 0))

    def total(name: str, own: bool, frame) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_own") == own, F.col(f"_{name}"))).over(frame), F.lit(0))

    # The rest of an hour is all of it without what came earlier; a frame that
    # ends with its partition would be summed anew for every row.
    found = rows.unionByName(last).withColumns({
        f"_edge_{n}": total(n, True, everything) - total(n, True, earlier) + total(n, False, beginning) for n in sums})
    return (found.where("_own").join(totals, [key, "_bucket"])
            .select(*df.columns, *[(F.col(f"_edge_{n}") + F.coalesce(f"_whole_{n}", F.lit(0))).alias(n) for n in sums]))


def history_sums(df: DataFrame, key: str, ts: str, sums: dict[str, tuple[int, Column]], latest: str) -> DataFrame:
    """For every row, what its key's earlier rows add up to; rows of the same
    time are not earlier.  `sums` maps each new column to (hours, value): the
    value summed over earlier rows at most that many hours old.  `latest`
    names a column for the time of the last earlier row, NULL if there is none.
    Rows need a key and a time; NULL values count as 0.

    A window is the beginning of the row's own hour, the whole hours before it,
    and the rest of its first hour.  Only whole-hour totals are gathered by key;
    rows of the first hour come to the last one as copies."""
    hour = BUCKET_SECONDS * 1_000_000
    values = [f"_{n}" for n in sums]
    rows = df.withColumns({"_us": F.unix_micros(F.col(ts)), "_age": F.lit(0), **{f"_{n}": v for n, (_, v) in sums.items()}})
    rows = rows.withColumn("_bucket", _bucket(F.col("_us")))
    united = rows
    for hours in sorted({hours for hours, _ in sums.values()}):
        united = united.unionByName(rows.select(
            key, (F.col("_us") + hours * hour).alias("_us"), (F.col("_bucket") + hours).alias("_bucket"),
            F.lit(hours).alias("_age"), *values), allowMissingColumns=True)

    by_hour = Window.partitionBy(key).orderBy("_bucket")
    totals = rows.groupBy(key, "_bucket").agg(F.max("_us").alias("_last"), *[F.sum(v).alias(v) for v in values])
    totals = totals.select(key, "_bucket", F.lag("_last").over(by_hour).alias("_carry"), *[
        (F.sum(f"_{n}").over(by_hour.rangeBetween(1 - hours, -1)) if hours > 1 else F.lit(0)).alias(f"_whole_{n}")
        for n, (hours, _) in sums.items()])

    inside = Window.partitionBy(key, "_bucket").orderBy("_us")
    earlier = inside.rangeBetween(Window.unboundedPreceding, -1)
    everything = inside.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(name: str, age: int, frame) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_age") == age, F.col(f"_{name}"))).over(frame), F.lit(0))

    found = united.withColumns({
        "_recent": F.max(F.when(F.col("_age") == 0, F.col("_us"))).over(earlier),
        **{f"_edge_{n}": total(n, 0, earlier) + total(n, hours, everything) - total(n, hours, earlier)
           for n, (hours, _) in sums.items()}})
    return (found.where("_age = 0").join(totals, [key, "_bucket"])
            .select(*df.columns, F.timestamp_micros(F.coalesce("_recent", "_carry")).alias(latest),
                    *[(F.col(f"_edge_{n}") + F.coalesce(f"_whole_{n}", F.lit(0))).alias(n) for n in sums]))


def is_first_use(df: DataFrame, key: str, ts: str, used: str, out: str) -> DataFrame:
    """Adds `out`: whether no earlier row of the same key has this row's value
    of `used`; NULL where the value is.

    Rows meet their key's first use by time as well, so that a value used by
    most rows of a busy key gathers them nowhere."""
    first = (df.where(F.col(used).isNotNull()).groupBy(key, used).agg(F.min(ts).alias(ts)).withColumn("_first", F.lit(True)))
    return (df.join(first, [key, used, ts], "left")
            .withColumn(out, F.when(F.col(used).isNotNull(), F.col("_first").isNotNull())).drop("_first"))
