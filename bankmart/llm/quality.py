"""Quality scores by kernel ridge regression over document statistics.

Each text becomes a few dozen figures: its length, the shares of kinds of
characters, and how its words and lines look and repeat.  Random Fourier
features (Rahimi and Recht, 2007) stand for a Gaussian kernel over them, so
that a linear model can bend.  The tasks sum the normal equations of their
partitions, the driver adds these few matrices and solves them, and isotonic
regression on documents kept apart turns the result into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.training import FITTED_ROWS, fit_isotonic, labelled_texts

FEATURES = 384       # random Fourier features
WIDTH = 5.0          # width of the kernel, in standard deviations of the statistics
RIDGE = 1.0
SUMMED_PARTS = 16    # partitions that sum normal equations

# Bytes whose shares are told apart; the others count by kind.
MARKS = b" \n\t.,;:!?'\"-|*#$%&/<>()[]{}=_@\\+~^`"


def _kinds() -> np.ndarray:
    """256 x kinds: which kind each byte of a text is of."""
    kind = np.full(256, 3)
    kind[ord("a"):ord("z") + 1], kind[ord("A"):ord("Z") + 1], kind[ord("0"):ord("9") + 1] = 0, 1, 2
    kind[128:] = 4
    for i, mark in enumerate(MARKS):
        kind[mark] = 5 + i
    return np.eye(5 + len(MARKS))[kind]


KINDS = _kinds()


def statistics(text: str | None) -> np.ndarray:
    """The figures of one whole text; NULL is as empty."""
    data = (text or "").encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KINDS / max(len(data), 1)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, sizes = max(len(words), 1), np.fromiter(map(len, words), float, len(words))
    counts = Counter(words)
    plain = sum(map(bytes.isalpha, words)) / n
    looks = [np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), sizes.sum() / n,
             sizes.std() if len(words) else 0.0, np.log1p(sizes.max(initial=0)), len(counts) / n,
             max(counts.values(), default=0) / n, plain, sum(map(bytes.isupper, words)) / n,
             sum(map(bytes.istitle, words)) / n, len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1) / 100]
    return np.concatenate([np.sqrt(shares), looks])


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.column_stack([waves, x / 10, np.ones(len(x))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.knots)


def _stacked(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), -1)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  text_col: str = "text", rows: int = FITTED_ROWS) -> QualityModel:
    """Fit on at most `rows` labelled documents, a quarter of them for the
    calibration.  Without labels every text scores 0.5."""
    train = (labelled_texts(docs, labels, label, key, text_col, rows)
             .withColumn("part", F.pmod(F.xxhash64(F.lit(8), "key"), F.lit(4))))

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": list(_stacked(b["text"])), "label": b["label"], "part": b["part"]})

    figured = (train.select("text", "label", "part").mapInPandas(figures, "x array<double>, label int, part int")
               .coalesce(SUMMED_PARTS).checkpoint())
    size = len(statistics(""))

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array(b["x"].tolist()).reshape(len(b), -1)
            yield pd.DataFrame({"n": [len(x)], "s": [x.sum(axis=0)], "q": [(x * x).sum(axis=0)]})

    sums = figured.mapInPandas(moments, "n long, s array<double>, q array<double>").toPandas()
    n = max(int(sums["n"].sum()), 1)
    centre = np.sum(sums["s"].tolist(), axis=0) / n if len(sums) else np.zeros(size)
    square = np.sum(sums["q"].tolist(), axis=0) / n if len(sums) else np.ones(size)
    scale = np.sqrt(np.maximum(square - centre ** 2, 0)) + 1e-3
    rng = np.random.Generator(np.random.PCG64(11))
    model = QualityModel(centre, scale, rng.normal(size=(size, FEATURES)) / (WIDTH * np.sqrt(size / 10)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + size + 1), (np.zeros(1), np.full(1, 0.5)))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for b in batches:
            if len(b):
                z = model.features(np.array(b["x"].tolist()))
                total = total + z.T @ np.column_stack([z, b["label"].to_numpy(float)])
        if not np.isscalar(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = figured.where("part > 0").mapInPandas(equations, "sums binary").toLocalIterator()
    total = sum(np.frombuffer(r[0]).reshape(len(model.weights), -1) for r in parts)
    if np.isscalar(total):
        return model
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(len(total)), total[:, -1])
    model = QualityModel(centre, scale, model.directions, model.phases, weights, model.knots)

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"raw": model.raw(np.array(b["x"].tolist())), "label": b["label"]})

    held = figured.where("part = 0").mapInPandas(rated, "raw double, label int").toPandas()
    if not len(held):
        return model
    return QualityModel(centre, scale, model.directions, model.phases, weights,
                        fit_isotonic(held["raw"].to_numpy(float), held["label"].to_numpy(float)))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "quality_score") -> DataFrame:
    """`docs` with column `name`: the probability, from 0 to 1, that the text
    is good.  NULL and empty texts are scored by their length alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(_stacked(texts)) if len(texts) else [], dtype="float64")

    return docs.withColumn(name, score(F.col(text_col)))
