"""Keyed row selection: first row per key, top rows per group, upsert by key,
and dense grids of two dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir


# Keys that are looked up where the rows are: up to some hundred MB on each executor.
FEW_KEYS = 5_000_000


def few_rows(df: DataFrame, limit: int | None = None) -> DataFrame | None:
    """`df`, a table of keys, sent whole to every executor when it is joined, or
    None if it has more than `limit` rows (by default `FEW_KEYS`).  Spark by itself
    stops at 10 MB and then shuffles the other side, however many rows that has."""
    ensure_checkpoint_dir(df.sparkSession)
    seen = Observation()
    rows = df.observe(seen, F.count(F.lit(1)).alias("n")).checkpoint()
    return F.broadcast(rows) if seen.get["n"] <= (FEW_KEYS if limit is None else limit) else None


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under `order` (NULL keys form one group).

    Made for keys with few rows each.  The first row is the one with none before
    it: asking for `row_number() = 1` instead would have Spark sort the whole
    input once more before the shuffle, which spills and drops hardly a row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.lag(F.lit(True)).over(w).isNull()).where("_first").drop("_first")


def first_row_per_rare_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """`first_row_per_key` for a table in which most keys have one row only.
    Those rows stay where they are: keys are counted by a hash, and just the rows
    whose hash occurs again are brought together.  NULL is a key too."""
    mark = F.xxhash64(key)
    repeated = few_rows(df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"))
    if repeated is None:
        return first_row_per_key(df, [key], order)
    marked = df.withColumn("_mark", mark)
    again = marked.join(repeated, "_mark", "left_semi").drop("_mark")
    return marked.join(repeated, "_mark", "left_anti").drop("_mark").unionByName(first_row_per_key(again, [key], order))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first `n` rows of each group under `order`, numbered 1..n without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def upsert_by_key(base: DataFrame, changes: DataFrame, key: str, tag_col: str,
                  base_tag: str, change_tag: str) -> DataFrame:
    """Replace whole rows of `base` by every row of `changes` with the same key
    (NULL keys never match), and insert changes for unknown keys.  Rows are
    tagged with their origin; changes are neither merged nor deduplicated."""
    keys = changes.select(key).where(F.col(key).isNotNull()).distinct()
    kept = base.join(few_rows(keys) or keys, key, "left_anti")
    return (kept.withColumn(tag_col, F.lit(base_tag))
            .unionByName(changes.withColumn(tag_col, F.lit(change_tag))))


def dense_grid(df: DataFrame, row_key: str, col_key: str, col_values: Sequence) -> DataFrame:
    """Every pair of a distinct `row_key` value of `df` and a distinct
    `col_key` value of `df`, NULL included as a value.  The column dimension
    is a small closed set known up front (`col_values`, NULL implied), so the
    grid is built by exploding that set per row value and keeping the values
    that actually occur, with no cross join of data-sized inputs."""
    candidates = F.array(*[F.lit(v) for v in col_values], F.lit(None).cast("string"))
    rows = df.select(row_key).distinct().withColumn(col_key, F.explode(candidates))
    seen = df.select(F.col(col_key).alias("_seen")).distinct()
    return rows.join(seen, F.col(col_key).eqNullSafe(F.col("_seen")), "left_semi")
