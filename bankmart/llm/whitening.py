"""Whitened embeddings: principal components scaled to equal variance.

Entries are rounded to whole steps, so that sums are exact and the result does
not depend on how rows are spread.  Every distinct vector counts once.  Tasks
sum the products of centred entries by row of the scatter matrix, and Spark adds
these sums up; only the matrix itself reaches the driver.

There, a Cholesky factorisation that takes the largest remaining variance first
writes the covariance as L L^T and ends where nothing is left, which tells the
rank.  One-sided Jacobi rotations then make the columns of L orthogonal.  Their
squared lengths are the eigenvalues and their directions the components.
Working on L instead of the covariance keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir

STEPS = 64           # steps in 1
OFFSET = 1_000_000   # makes ordinary entries positive
COMPONENTS = 16
RANK_TOLERANCE = 1e-12   # variance left over that counts as none, as a share of the largest
ROTATED = 1e-15          # cosine of two columns that counts as orthogonal


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with a = L L^T, one column for each rank of a positive semidefinite
    matrix; rows keep the order of `a`."""
    left, columns = a.diagonal().copy(), []
    limit = max(left.max(initial=0), 0) * RANK_TOLERANCE
    done = np.zeros(len(a), bool)
    while len(columns) < len(a):
        at = int(np.argmax(np.where(done, -1, left)))
        if left[at] <= limit:
            break
        known = np.array(columns).reshape(len(columns), len(a))
        column = (a[:, at] - known.T @ known[:, at]) / np.sqrt(left[at])
        column[done] = 0
        column[at] = np.sqrt(left[at])
        left -= column**2
        done[at] = True
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(a)).T


def jacobi_columns(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, components as columns) of L L^T, largest first, by
    rotating pairs of columns of L until all are orthogonal.  Each step rotates
    all pairs of a round of a tournament, which share no column."""
    x = factor.copy()
    count = x.shape[1] + x.shape[1] % 2
    if x.shape[1] % 2:
        x = np.column_stack([x, np.zeros(len(x))])
    places = np.arange(count)
    turned = count > 1
    while turned:
        turned = False
        for _ in range(count - 1):
            a, b = places[:count // 2], places[:count // 2 - 1:-1]
            left, right = x[:, a], x[:, b]
            aa, bb, ab = (left**2).sum(axis=0), (right**2).sum(axis=0), (left * right).sum(axis=0)
            turn = np.abs(ab) > ROTATED * len(x) * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                zeta = (bb - aa)[turn] / (2 * ab[turn])
                t = np.where(zeta >= 0, 1, -1) / (np.abs(zeta) + np.hypot(1, zeta))
                cos = 1 / np.hypot(1, t)
                sin = cos * t
                x[:, a[turn]] = cos * left[:, turn] - sin * right[:, turn]
                x[:, b[turn]] = sin * left[:, turn] + cos * right[:, turn]
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
    length = np.linalg.norm(x, axis=0)
    order = np.argsort(-length, kind="stable")[:factor.shape[1]]
    return length[order] ** 2, x[:, order] / length[order]


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length."""
    count: int               # distinct vectors
    middle: np.ndarray       # whole part of the mean, by dimension
    rest: np.ndarray         # sum - count * middle, by dimension
    values: np.ndarray       # eigenvalues, falling
    components: np.ndarray   # one in each column
    variance: float          # in all dimensions together

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.middle) - self.rest / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (count * x - sum)^2, exact; None beyond a long."""
        gaps = self.count * (x - self.middle) - self.rest
        if (gaps.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
            return (gaps**2).sum(axis=1).tolist()
        exact = (sum(int(g) ** 2 for g in row) for row in gaps)
        return [v if v < 2**63 else None for v in exact]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed_products(vectors: DataFrame, width: int, size: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R^T R over R = rows_of(x), `size` wide, for all vectors x.  Tasks send one
    row for each row of the matrix, and each of those is added up by itself."""
    names = [f"c{i}" for i in range(size)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(_matrix(batch, width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], ["row", *names])

    found = (vectors.select("x").mapInArrow(products, ", ".join(["row long", *(f"{n} double" for n in names)]))
             .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    return found.set_index("row").reindex(range(size), fill_value=0.0).to_numpy()


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors `x` of `width` whole numbers; None without any
    variance."""
    count, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    middle = np.array([s // count for s in sums])
    rest = np.array([s - count * (s // count) for s in sums])
    centre = Whitening(count, middle, rest, np.empty(0), np.empty((width, 0)), 0.0)
    covariance = summed_products(distinct, width, width, centre.centred) / count
    values, directions = jacobi_columns(pivoted_cholesky(covariance))
    if not len(values):
        return None
    return Whitening(count, middle, rest, values[:components], directions[:, :components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, key: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The first `components` whitened components of every vector, one row
    each: (key, component, n, deviation, whitened, explained, identity_error).

    An entry c becomes x = floor(64 * c) + 1,000,000.  n counts the distinct
    vectors x, which the components are fitted on.  deviation is the vector's
    squared distance from their sum after scaling by n, exact, NULL where it
    exceeds a long.  explained is the component's share of all variance.
    identity_error tells how far the covariance of all whitened vectors is from
    the identity at most.

    Vectors that are NULL, empty or hold a NULL or non-finite entry have no
    rows.  Vectors of unlike lengths are fitted apart.  There are no more
    components than the vectors vary in, so a single vector has none.  NULL and
    repeated keys stay as they are.  No other column is read."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col(key).alias("key"), F.col(vector_col).cast("array<double>").alias("v")).where(usable)
            .select("key", F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET).alias("x")))
    distinct = rows.select("x").distinct().checkpoint()
    key_type = rows.schema["key"].dataType.simpleString()
    schema = (f"key {key_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def whitened_rows(width: int) -> DataFrame | None:
        fitted = distinct.where(F.size("x") == width)
        model = fit_whitening(fitted, width, components)
        if model is None:
            return None
        found = len(model.values)
        error = float(np.abs(summed_products(fitted, width, found, model.whitened) / model.count - np.eye(found)).max())

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, n = _matrix(batch, width), batch.num_rows
                each = np.repeat(np.arange(n), found)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), n)),
                    "n": pa.array(np.full(n * found, model.count)), "deviation": pa.array(model.deviation(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array(model.whitened(x).ravel()), "explained": pa.array(np.tile(model.values / model.variance, n)),
                    "identity_error": pa.array(np.full(n * found, error))})

        return rows.where(F.size("x") == width).mapInArrow(write, schema)

    widths = [w for (w,) in distinct.select(F.size("x")).distinct().collect() if w]
    parts = [part for part in map(whitened_rows, sorted(widths)) if part is not None]
    return reduce(DataFrame.union, parts or [spark.createDataFrame([], schema)]).withColumnRenamed("key", key)
