"""Toxic passages by maximum-scoring segment search.

Learning: for every word and word beginning (inflected words share one), how
much more often toxic than clean documents hold it, as log-odds under a
Dirichlet prior that follows its overall use (Monroe, Colaresi and Quinn,
"Fightin' Words", 2008).  Words whose log-odds are low or may be chance get the
small negative score of unknown words.

Scoring: toxic passages are the maximal segments of the word scores (Ruzzo
and Tompa, 1999), found in one pass.  The best score of a clean text of n
words follows an extreme-value law, P(S >= x) = 1 - exp(-K n exp(-x)), as for
matching gene sequences (Karlin and Altschul, 1990).  K is fitted on clean
documents.  Passages count by how far they exceed what chance yields at their
text's length, and a logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.training import FITTED_ROWS, fit_logistic, labelled_texts

WORD = r"\w+"
PRIOR = 10.0       # documents' worth of prior
CERTAIN = 18.0     # likelihood-ratio statistic under which a difference may be chance
TELLING = 3.0      # log-odds under which a word says too little; keeps ordinary text scoring below 0
BEGINNINGS = (4, 5, 6)
GAP = 0.1          # what a word without weight takes from a passage's score


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    chance: float              # ln K
    curve: tuple[float, float]  # slope and intercept of the logistic curve


def segments(hits: list[tuple[int, float]], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text
    whose words score -gap, but for `hits` (position, score) in order.

    Keeps for each segment the running total before it and at its end, and the
    last earlier segment that starts from a lower total.  A new segment joins
    that one if the total has risen since its end.  Following these links makes
    the search linear."""
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in hits:
        total -= gap * (position - at)
        before, total, at = total, total + score, position + 1
        if score <= 0:
            continue
        first, left = position, before
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, position, left, total, j))
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _evidence(passages: list[tuple[int, int, float]], words: int, chance: float) -> float:
    threshold = max(0.0, chance + np.log(max(words, 1)))
    return sum(max(0.0, s - threshold) for *_, s in passages)


class _Weights(dict):
    """Words with the weight of the longest part of them that has one: the
    whole word, then its beginnings.  Remembers what it has looked up."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.known = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        parts = (word, *(word[:n] for n in reversed(BEGINNINGS) if n < len(word)))
        self[word] = weight = next((self.known[p] for p in parts if p in self.known), 0.0)
        return weight


def _hits(words: list[str], weights: _Weights) -> list[tuple[int, float]]:
    return [(i, w) for i, w in enumerate(map(weights.__getitem__, words)) if w]


def _word_weights(train: DataFrame) -> dict[str, float]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                own = set(re.findall(WORD, text.lower()))
                seen[label].update(own.union(*({w[:n] for w in own} for n in BEGINNINGS)))
            words = list(seen[0] | seen[1])
            yield pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    sizes = dict.fromkeys((0, 1), 0) | {r[0]: r[1] for r in train.groupBy("label").count().collect()}
    if not sizes[0] or not sizes[1]:
        return {}
    docs = sum(sizes.values())
    held = F.col("clean") + F.col("toxic")
    prior = F.lit(PRIOR) * held / docs

    def log_odds(count: str, n: int):
        return F.log((F.col(count) + prior) / (n + PRIOR - F.col(count) - prior))

    def surprise(count: str, n: int):
        return F.when(F.col(count) > 0, 2 * F.col(count) * F.log(F.col(count) * docs / (held * n))).otherwise(0.0)

    weight = log_odds("toxic", sizes[1]) - log_odds("clean", sizes[0])
    certain = surprise("toxic", sizes[1]) + surprise("clean", sizes[0]) > CERTAIN
    return {r[0]: r[1] for r in
            train.select("text", "label").mapInPandas(count, "word string, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(certain).select("word", weight.alias("weight")).where(F.col("weight") > TELLING).collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text_col: str = "text",
                   rows: int = FITTED_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents: the words on three
    quarters, the calibration on the others.  Without both labels the model finds nothing
    and scores every text alike."""
    train = labelled_texts(docs, labels, label, key, text_col, rows).checkpoint()
    quarter = F.pmod(F.xxhash64(F.lit(6), "key"), F.lit(4))
    weights = _word_weights(train.where(quarter > 0))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Weights(weights)
        for batch in batches:
            out = []
            for text, y in zip(batch["text"], batch["label"]):
                words = re.findall(WORD, text.lower())
                out.append((y, len(words), [s for *_, s in segments(_hits(words, known))]))
            yield pd.DataFrame(out, columns=["label", "words", "scores"])

    seen = (train.where(quarter == 0).select("text", "label")
            .mapInPandas(scan, "label int, words long, scores array<double>").toPandas())
    clean, y = seen[seen["label"] == 0], seen["label"].to_numpy(float)
    spread = sum(max(n, 1) * np.exp(-max(s, default=0.0)) for n, s in zip(clean["words"], clean["scores"]))
    chance = float(np.log(max(len(clean), 1) / max(spread, 1.0)))
    if not len(y):
        return ToxicityModel(weights, chance, (1.0, -1.0))
    x = np.array([_evidence([(0, 0, v) for v in s], n, chance) for n, s in zip(seen["words"], seen["scores"])])
    slope, intercept = fit_logistic(np.log1p(x)[:, None], y)
    return ToxicityModel(weights, chance, (float(slope), float(intercept)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with a struct column `name`: score (probability of being toxic)
    and passages, an array of (start, end, score) with character positions in
    the text, for every passage beyond chance.  NULL and empty texts have no
    passage and the score of a text without any."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        known = _Weights(m.weights)
        for texts in batches:
            scores, passages = [], []
            for text in texts:
                lowered = (text or "").lower()
                words = re.findall(WORD, lowered)
                hits = _hits(words, known)
                found = segments(hits) if hits else []
                evidence = _evidence(found, len(words), m.chance)
                scores.append(1 / (1 + np.exp(-(m.curve[0] * np.log1p(evidence) + m.curve[1]))))
                found = [p for p in found if _evidence([p], len(words), m.chance) > 0]
                # Lower-casing may lengthen a text; positions are those in the original.
                spots = [w.span() for w in re.finditer(WORD, text if len(text) == len(lowered) else lowered)] if found else []
                passages.append([{"start": spots[a][0], "end": spots[b][1], "score": s} for a, b, s in found])
            yield pd.DataFrame({"score": scores, "passages": passages})

    return docs.withColumn(name, scan(F.col(text_col)))
