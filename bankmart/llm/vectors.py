"""Near-duplicate embeddings by spherical k-means cells.

Vectors are scaled to length 1 and equal ones collapse into one row with a
count.  k-means on a bounded sample places cell centres; every vector lives
in the cell of its nearest centre and also visits every cell where a close
neighbour can live, so no link is missed.  Of two cells only one sends visitors to the other, so a
pair meets once.  In each cell, blocks of residents are compared with blocks
of residents and visitors by matrix products in double precision.  Blocks
return counts and labels per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.graph import edge_components
from bankmart.session import ensure_checkpoint_dir

SAMPLE = 20_000       # vectors that place the centres
CELL = 8_000          # vectors per cell aimed at
MOST_CELLS = 2_000
BLOCK = 8_000         # vectors of each side that one task compares
STRIP = 500           # rows of a block that are multiplied at once
ROUNDING = 1e-7       # allowance of a visit for rounded products


def cell_centres(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means on unit vectors; a cell left empty keeps its centre."""
    rng = np.random.Generator(np.random.PCG64(3))
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def _unit(vectors: pd.Series, number: str) -> np.ndarray:
    """Vectors, given as their bytes, as rows of length 1."""
    x = np.frombuffer(b"".join(vectors), dtype=number).reshape(len(vectors), -1).astype(np.float64)
    # Scaling by the largest component first keeps squares within range.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _smallest(linked: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest label among the columns that each row is linked with;
    every row has a link."""
    order = np.argsort(labels)
    return labels[order][linked[:, order].argmax(axis=1)]


def linked_labels(linked: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id reachable from every row and every column of a block
    over its links (rows x columns)."""
    rows, columns = ids.copy(), other_ids.copy()
    at, to = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(at):
        return rows, columns
    linked = linked[np.ix_(at, to)]
    across = np.ascontiguousarray(linked.T)
    while True:
        low = np.minimum(rows[at], _smallest(linked, columns[to]))
        high = np.minimum(columns[to], _smallest(across, low))
        if (low == rows[at]).all() and (high == columns[to]).all():
            return rows, columns
        rows[at], columns[to] = low, high


def compare_blocks(a: np.ndarray, b: np.ndarray, ids: np.ndarray, other_ids: np.ndarray, copies: np.ndarray,
                   other_copies: np.ndarray, cosine: float) -> pd.DataFrame:
    """(id, links, label) of every vector of two blocks that has a link."""
    linked = np.zeros((len(a), len(b)), dtype=bool)
    links, other_links = np.zeros(len(a)), np.zeros(len(b))
    for start in range(0, len(a), STRIP):
        strip = slice(start, start + STRIP)
        linked[strip] = (a[strip] @ b.T >= cosine) & (ids[strip, None] != other_ids)
        row, column = np.nonzero(linked[strip])
        links[strip] = np.bincount(row, other_copies[column], len(links[strip]))
        other_links += np.bincount(column, copies[strip][row], len(b))
    low, high = linked_labels(linked, ids, other_ids)
    out = pd.DataFrame({"id": np.concatenate([ids, other_ids]), "links": np.concatenate([links, other_links]).astype(np.int64),
                        "label": np.concatenate([low, high])})
    return out[out["links"] > 0]


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least `cosine` and group them.

    Returns one row per row of `vectors`: (key, n_links, component_id, kept).
    n_links counts the other vectors linked directly, component_id is the
    smallest key reachable over links and kept marks it.  NULL and zero
    vectors and those with a NULL or non-finite component link with nothing;
    vectors of unlike lengths don't link.  Other columns are not read."""
    ensure_checkpoint_dir(vectors.sparkSession)
    given = vectors.schema[vector_col].dataType.simpleString()
    # Single-precision vectors travel as such; every product is in double.
    kind, number = ("array<float>", "<f4") if given == "array<float>" else ("array<double>", "<f8")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector_col).cast(kind).alias("v"))
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("hash", F.when(usable, F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))))
    classes = (rows.where("hash IS NOT NULL").groupBy("hash").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                               F.first("v").alias("v"))).checkpoint()
    placed = [_placed(classes.where(F.size("v") == n), cosine, number)
              for (n,) in classes.select(F.size("v")).distinct().collect()]
    out = _compared(placed, cosine, number) if placed else None
    if out is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"),
                           F.lit(True).alias("kept"))
    out = out.checkpoint()
    links = out.groupBy("id").agg(F.sum("links").alias("links"))
    groups = edge_components(out.where("id != label").select(F.col("id").alias("src"), F.col("label").alias("dst")))
    known = (classes.select("hash", "id", "copies").join(links, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("hash", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.select("id", "hash").join(known, "hash", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def _placed(classes: DataFrame, cosine: float, number: str) -> DataFrame:
    """Each vector with its own cell and the cells it visits.  The border of two
    cells is a plane through the origin.  A neighbour beyond it is at least as
    far away, in angle, as the plane, whose angle has the vector's distance from
    the plane as its sine.  So only vectors within the sine of the largest angle
    of a link have to visit, however the vectors are spread."""
    cells = min(MOST_CELLS, math.ceil(classes.count() / CELL))
    sample = classes.orderBy(F.xxhash64(F.lit(4), "id"), "id").limit(SAMPLE).select("v").toPandas()["v"]
    centres = cell_centres(_unit(sample.map(lambda v: np.asarray(v, number).tobytes()), number), cells)
    reach = math.sqrt(max(0, 1 - max(0, cosine) ** 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room = reach * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + ROUNDING
        cell = np.arange(len(centres))
        # Of two cells, the lower sends visitors if their numbers add up to an odd one, else the higher.
        sends = (cell[:, None] != cell) & ((cell[:, None] < cell) == ((cell[:, None] + cell) % 2 == 1))
        for batch in batches:
            if len(batch):
                packed = batch["v"].map(lambda v: np.asarray(v, number).tobytes())
                near = _unit(packed, number) @ centres.T
                home = near.argmax(axis=1)
                visits = (near >= near.max(axis=1, keepdims=True) - room[home]) & sends[home]
                yield batch.assign(v=packed, home=home, visits=[np.flatnonzero(v) for v in visits])

    size = F.lit(centres.shape[1])
    return (classes.select("id", "copies", "v")
            .mapInPandas(place, "id long, copies long, v binary, home int, visits array<int>")
            .select("id", "copies", "v", F.struct(size.alias("size"), F.col("home").alias("cell")).alias("home"),
                    F.transform("visits", lambda c: F.struct(size.alias("size"), c.alias("cell"))).alias("visits")))


def _compared(placed: list[DataFrame], cosine: float, number: str) -> DataFrame:
    """Per block, (id, links, label): the links of a vector found there and
    the smallest id that it reaches.

    A cell has `own` blocks of residents, numbered from 0, and `more` blocks of
    visitors after them.  Block i of residents meets every block j >= i."""
    rows = placed[0]
    for more in placed[1:]:
        rows = rows.unionByName(more)
    rows = rows.checkpoint()
    places = (rows.select("id", "copies", "v", F.col("home").alias("cell"), F.lit(True).alias("resident"))
              .unionByName(rows.select("id", "copies", "v", F.explode("visits").alias("cell"), F.lit(False).alias("resident"))))
    blocks = places.groupBy("cell").agg(F.ceil(F.count_if("resident") / BLOCK).alias("own"),
                                        F.ceil(F.count_if(~F.col("resident")) / BLOCK).alias("more"))
    hashed = F.xxhash64("id")
    # A cell that only visitors reach has no block of residents to meet.
    dealt = places.join(blocks.where("own > 0"), "cell").withColumn(
        "block", F.when(F.col("resident"), F.pmod(hashed, "own")).otherwise(F.col("own") + F.pmod(hashed, F.greatest("more", F.lit(1)))))
    left = (dealt.where("resident").withColumn("i", F.col("block"))
            .withColumn("j", F.explode(F.sequence("block", F.col("own") + F.col("more") - 1))).withColumn("side", F.lit(0)))
    right = (dealt.where("block > 0").withColumn("j", F.col("block"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.least("block", "own") - 1))).withColumn("side", F.lit(1)))
    columns = ["cell", "i", "j", "side", "id", "copies", "v"]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        within = group["i"].iat[0] == group["j"].iat[0]
        if not len(left) or not (within or len(right)):
            return pd.DataFrame({"id": [], "links": [], "label": []}, dtype="int64")
        a = _unit(left["v"], number)
        ids, copies = left["id"].to_numpy(), left["copies"].to_numpy()
        if within:  # both sides of each link are rows here
            return compare_blocks(a, a, ids, ids, copies, copies, cosine).drop_duplicates("id")
        return compare_blocks(a, _unit(right["v"], number), ids, right["id"].to_numpy(), copies, right["copies"].to_numpy(), cosine)

    return (left.select(columns).unionByName(right.select(columns)).groupBy("cell", "i", "j")
            .applyInPandas(compare, "id long, links long, label long"))


def drop_linked_vectors(vectors: DataFrame, key: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """`vectors` with one representative left of each group of linked ones."""
    return vectors.join(linked_vectors(vectors, key, vector_col, cosine).where("not kept").select(key), key, "left_anti")
