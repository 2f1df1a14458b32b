"""Labelled rows for fitting small models, and their calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir

# Labelled rows that a model is fitted on at most.  They are those with the
# smallest hash of their key, so the choice is even and reruns agree.
FITTED_ROWS = 20_000


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key's decimal text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text_col: str = "text",
                   rows: int = FITTED_ROWS) -> DataFrame:
    """(key, text, label) of at most `rows` documents whose label is 0 or 1,
    NULL texts as empty.  The chosen labels are bounded and hence broadcast, so
    that no text is shuffled.  They may be checkpointed in any session."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(F.lit(5), "key"), "key").limit(rows))
    return (docs.select(F.col(key).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "key"))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with an intercept (the last weight),
    by Newton's method.  The penalty keeps separable data finite."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots (scores, shares) of the best rising step function from scores to
    the share of label 1, joined by lines.  Each step is drawn half a row
    towards even, so that no share is exactly 0 or 1."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []
    for s, v in zip(score[order], y[order]):
        blocks.append([v, 1.0, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, (blocks[-1][2] * blocks[-1][1] + last * n) / (blocks[-1][1] + n)]
    share = np.array([(t + 0.5) / (n + 1) for t, n, _ in blocks])
    return np.array([s for *_, s in blocks]), np.maximum.accumulate(share)
