"""Near-duplicate documents by SetSketch registers, confirmed on full sets.

1. Every document becomes the set of its word shingles and a SetSketch: per
   register, the smallest exponential variate over the set, truncated to a
   step of a geometric scale (Ertl, "SetSketch: filling the gap between
   MinHash and HyperLogLog", 2021).  Registers merge by maximum and agree
   between two sets about as often as the sets' Jaccard similarity.
2. Documents with equal sets collapse into one class, so a group of exact
   copies costs one row from here on.
3. Runs of registers (bands) are hashed; classes sharing a band are
   candidates.  Small buckets name their pairs, which a joint likelihood of
   the two sketches then screens.  Large buckets name only links to their
   first member, never all pairs.
4. Candidates gather in clusters.  Each cluster's whole texts meet in blocks
   of bounded size, where every pair is compared exactly.
5. Confirmed links are closed into components.

Bands are chosen so that a pair at the threshold is missed with a chance of
about one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.shingles import shingle_hashes
from bankmart.operators.graph import edge_components
from bankmart.session import ensure_checkpoint_dir

BASE = 1.001           # ratio of neighbouring register steps
RATE = 20.0            # rate of the exponential variates
TOP = 65_535           # largest register value
BAND = 5               # registers per band
MISSED = 1e-6          # chance that a pair at the threshold shares no band
DOUBT = 14.0           # log-likelihood by which a pair must fall short to be dismissed
SMALL_BUCKET = 8       # classes in a bucket whose pairs are named one by one
BLOCK_CLASSES = 2_000  # classes that one comparison block holds
BLOCK_SHINGLES = 1_000_000


def bands_for(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** BAND))


def hash_family(registers: int) -> tuple[np.ndarray, np.ndarray]:
    """One odd factor and one shift per register; equal in every task."""
    rng = np.random.Generator(np.random.PCG64(7))
    return (rng.integers(0, 2 ** 63, registers, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2 ** 63, registers, np.uint64) * np.uint64(2))


def sketch(hashes: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    factors, shifts = family
    lowest = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 1024):
        lowest = np.minimum(lowest, (hashes[at:at + 1024, None] * factors + shifts).min(axis=0))
    uniform = (lowest.astype(np.float64) + 0.5) / 2.0 ** 64
    variate = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(variate) / math.log(BASE)), 0, TOP).astype(np.uint16)


def could_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair of sketches (rows of `a` and `b`) leaves a similarity
    of `threshold` or more likely enough, given both set sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    # No similarity exceeds the ratio of the sizes; the threshold is tried as it is.
    grid = np.hstack([np.linspace(0, 0.995, 200) * np.minimum(u / v, v / u), np.full_like(u, threshold)])

    def step(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)

    p, q = step(u - v * grid), step(v - u * grid)
    likelihood = above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
    best_above = np.where(grid >= threshold - 1e-9, likelihood, -np.inf).max(axis=1)
    return best_above >= likelihood.max(axis=1) - DOUBT


def _sketches(docs: DataFrame, words: int, bands: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        family = hash_family(bands * BAND)
        weights = family[0].reshape(bands, BAND)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                hashes = shingle_hashes(text, words)
                if not len(hashes):
                    rows.append((key, 0, 0, 0, None, None))
                    continue
                # Two sums over the set tell sets apart with 128 bits.
                first = hashes.sum(dtype=np.uint64).view(np.int64)
                second = (hashes * (hashes | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)
                regs = sketch(hashes, family)
                keys = (regs.reshape(bands, BAND).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64) * weights[:, 0]
                rows.append((key, len(hashes), int(first), int(second), regs.tobytes(), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n", "set_a", "set_b", "regs", "bands"])

    return docs.mapInPandas(run, "id long, n long, set_a long, set_b long, regs binary, bands array<long>")


def _screened(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (src, dst) whose sketches leave the threshold in reach."""
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        def rows(s: pd.Series) -> np.ndarray:
            return np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1)
        return pd.Series(could_reach(rows(a), rows(b), size_a.to_numpy(float), size_b.to_numpy(float), threshold))

    def side(name: str, end: str) -> DataFrame:
        return classes.select(F.col("id").alias(end), F.col("regs").alias(f"{name}_regs"), F.col("n").alias(f"{name}_n"))

    # The sizes alone rule out sets too unlike in size.
    sized = (pairs.join(side("a", "src"), "src").join(side("b", "dst"), "dst")
             .where(F.least("a_n", "b_n") >= F.greatest("a_n", "b_n") * F.lit(threshold - 1e-9)))
    return sized.where(likely("a_regs", "b_regs", "a_n", "b_n")).select("src", "dst")


def _candidates(classes: DataFrame, threshold: float) -> DataFrame:
    entries = classes.select("id", F.explode("bands").alias("band"))
    buckets = (entries.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("first"))
               .where("members > 1"))
    shared = entries.join(buckets, "band").checkpoint()
    large = shared.where((F.col("members") > SMALL_BUCKET) & (F.col("id") != F.col("first"))).select(
        F.col("first").alias("src"), F.col("id").alias("dst")).distinct()
    listed = (shared.where(F.col("members") <= SMALL_BUCKET).groupBy("band")
              .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct())
    pairs = (listed.select("ids", F.explode("ids").alias("src"))
             .select("src", F.explode(F.filter("ids", lambda x: x > F.col("src"))).alias("dst")).distinct())
    return _screened(pairs, classes, threshold).unionByName(large)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first position reachable over pairs with
    100 * intersection >= percent * union, by exact counts."""
    sizes = np.array([len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 16_000_000 // len(sets))
    for at in range(0, len(values), width):
        low, high = np.searchsorted(columns, (at, at + width))
        member = np.zeros((len(sets), min(width, len(values) - at)), np.float32)
        member[rows[low:high], columns[low:high] - at] = 1
        shared += member @ member.T
    linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
    np.fill_diagonal(linked, True)
    group = np.full(len(sets), -1)
    for start in range(len(sets)):
        if group[start] < 0:
            reached = np.zeros(len(sets), bool)
            fresh = np.array([start])
            while len(fresh):
                reached[fresh] = True
                fresh = np.flatnonzero(linked[fresh].any(axis=0) & ~reached)
            group[reached] = start
    return group


def _confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links within each cluster as (src, dst = first linked class).

    A cluster beyond one block's size is cut into blocks, and each pair of
    blocks meets in one task; small clusters share tasks."""
    members = clusters.join(classes.select(F.col("id").alias("node"), "n"), "node")
    sizes = (members.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"))
             .select("component", F.greatest(F.ceil(F.col("members") / BLOCK_CLASSES),
                                             F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (members.join(sizes, "component").withColumn("block", block)
              .select("node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select(F.col("node").alias("id"), "component", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j")))
    tasks = max(1, math.ceil(clusters.count() / (BLOCK_CLASSES // 4)))
    lot = F.when(F.col("j") > 0, F.xxhash64("component", "i", "j")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby(["component", "i", "j"], sort=False):
            if len(group) > 1:
                group = group.sort_values("id")
                ids = group["id"].to_numpy()
                first = linked_groups([shingle_hashes(t, words) for t in group["text"]], percent)
                moved = first != np.arange(len(ids))
                out.append(pd.DataFrame({"src": ids[moved], "dst": ids[first[moved]]}))
        return pd.concat(out) if out else pd.DataFrame({"src": [], "dst": []}, dtype="int64")

    return (docs.join(placed, "id").withColumn("lot", lot).groupBy("lot").applyInPandas(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least `percent` per cent, directly or over others.

    Returns one row per row of `docs`: (id_col, n_shingles, component_id,
    kept); component_id is the smallest id in the group and kept marks it.
    NULL texts and texts without words have no shingles and stay alone.
    Other columns of `docs` are not read.  Rows that repeat an id must repeat
    its text; only then is an id one document."""
    ensure_checkpoint_dir(docs.sparkSession)
    threshold = percent / 100
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = _sketches(texts, words, bands_for(threshold)).checkpoint()
    classes = (sketches.where("n > 0").groupBy("set_a", "set_b", "n")
               .agg(F.min("id").alias("id"), F.first("regs").alias("regs"), F.first("bands").alias("bands"))).checkpoint()
    clusters = edge_components(_candidates(classes, threshold)).checkpoint()
    links = _confirmed(texts, classes, clusters, words, percent)
    found = edge_components(links)
    named = (classes.select("set_a", "set_b", "n", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("set_a", "set_b", "n", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", "n", "set_a", "set_b").join(named, ["set_a", "set_b", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """`docs` with one document left of each near-duplicate group: the one
    with the smallest id.  All columns and all other rows stay as they are."""
    groups = near_duplicates(docs, id_col, text_col, words, percent)
    return docs.join(groups.where("not kept").select(id_col), id_col, "left_anti")
