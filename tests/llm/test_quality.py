"""The quality classifier's fits against plain numpy, and its scores of rows
that it has not seen.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankmart.llm import quality
from bankmart.llm.training import fit_isotonic


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)

    def text(good: bool) -> str:
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 200))]
        return " ".join(words) + "." if good else " ".join(w.upper() if rng.random() < 0.4 else "$$" for w in words)

    rows = [(i, text(i % 2 == 0), (i + 1) % 2) for i in range(300)]
    return spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int").repartition(3)


def test_weights_equal_ridge_regression(docs):
    model = quality.train_quality(docs, docs)
    rows = docs.where("quality IS NOT NULL").withColumn("part", F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.lit(4))).collect()
    stats = np.array([quality.statistics(r.text) for r in rows])
    assert np.allclose(model.centre, stats.mean(axis=0)) and np.allclose(model.scale, stats.std(axis=0) + 1e-3, atol=1e-6)
    fitted = np.array([r.part > 0 for r in rows])
    z, y = model.features(stats[fitted]), np.array([r.quality for r in rows])[fitted]
    # Ridge regression is least squares with one more row for each weight.
    z, y = np.vstack([z, np.sqrt(quality.RIDGE) * np.eye(z.shape[1])]), np.concatenate([y, np.zeros(z.shape[1])])
    assert np.allclose(model.weights, np.linalg.lstsq(z, y, rcond=None)[0], atol=1e-6)


def test_unseen_documents(docs):
    model = quality.train_quality(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    rows = quality.with_quality(docs, model).where("doc_id >= 200").collect()
    assert len(rows) == 102 and all(0 <= r.quality_score <= 1 for r in rows)
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in rows if r.quality is not None]) > 0.95


@pytest.mark.parametrize("seed", range(10))
def test_isotonic_fit_equals_its_definition(seed):
    rng = np.random.default_rng(seed)
    score = rng.permutation(40) / 40.0
    y = (rng.random(40) < score).astype(float)
    knots, shares = fit_isotonic(score, y)
    ordered = y[np.argsort(score)]
    # The best rising fit at i is the largest, over starts, of the smallest mean, over ends, of a run around i.
    best = [max(min(ordered[a:b].mean() for b in range(i + 1, 41)) for a in range(i + 1)) for i in range(40)]
    values, first, counts = np.unique(np.round(best, 9), return_index=True, return_counts=True)
    assert np.allclose(knots, [np.sort(score)[f:f + n].mean() for f, n in zip(first, counts)])
    assert np.allclose(shares, np.maximum.accumulate((values * counts + 0.5) / (counts + 1)))
