"""Joins that stay balanced when one key carries a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the fact rows makes one task do a third of the work.  Here the
busy keys are found first with a one-column partial aggregation.  Their fact
rows are dealt over `SALTS` values of a salt that is part of the join key, and
their dimension rows are repeated once per salt.  Fact rows without a key
match nothing and are dealt out the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 64


def hot_keys(df: DataFrame, key: str, min_share: float | None = None) -> list:
    """Non-NULL values of `key` carrying at least `min_share` of `df`'s rows:
    by default 1%, or a mean shuffle partition where that is less.  At most
    1/min_share values can qualify, so the list is bounded."""
    if min_share is None:
        min_share = min(HOT_SHARE, 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = df.select(key)
    total = keys.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= total * F.lit(min_share)).select(key).collect()]


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", hot: list | None = None,
                   min_share: float | None = None) -> DataFrame:
    """`fact.join(dim, key, how)`, `how` being left or inner, with the rows of
    busy keys spread over many tasks.  `hot` may be given (for example found on
    a cheaper source with the same key distribution); any choice of keys gives
    the same rows."""
    if hot is None:
        hot = hot_keys(fact, key, min_share)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False)) if hot else F.lit(False)
    # The salt follows from the row, so a repeated task deals it out alike.
    dealt = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
    salted = fact.withColumn("_salt", F.when(is_hot | F.col(key).isNull(), dealt).otherwise(0))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
