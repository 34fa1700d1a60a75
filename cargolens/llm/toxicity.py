"""Toxicity by positive-unlabelled learning.

Only confirmed toxic documents are labelled; the rest of the training text is
unlabelled and holds toxic documents too.  A logistic classifier over words is
trained in numpy on the non-negative risk estimator: the loss on unlabelled
text as if it were clean, less the share that the class prior attributes to
toxic text, never below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import sqrt
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import fold, share_code

#: Training documents: at most about this many confirmed toxic ones and others.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 9_000
#: A mark is a word or the stem that begins it.  It counts if this many toxic training documents
#: have it, and if its share among them stands out by this many standard errors.
LEAST_TOXIC, LEAST_ERRORS = 3, 5.0
STEMS = (5, 7)
MOST_MARKS = 5_000
#: Distinct words that count as one unit of size.
SIZE_UNIT = 100
REMEMBERED = 200_000
THRESHOLD = 0.3
WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct words, lower-cased; none for null."""
    return set(WORDS.findall(text.lower())) if isinstance(text, str) else set()


def marks_of(word: str) -> list[str]:
    """The word and, with a hyphen, its stems."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


class _WordWeights(dict):
    """Summed weight of each word's marks; worked out when first met."""

    def __init__(self, marks: dict[str, float]):
        super().__init__()
        self._marks = marks

    def __missing__(self, word: str) -> float:
        weight = sum(self._marks.get(m, 0.0) for m in marks_of(word))
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each mark for every distinct word that bears it, of the number of distinct words, and of any text."""

    marks: dict[str, float]
    size: float
    bias: float

    @cached_property
    def _words(self) -> _WordWeights:
        return _WordWeights(self.marks)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        weight = self._words.__getitem__
        words = map(words_of, texts)
        margin = np.array([self.bias + self.size * len(w) / SIZE_UNIT + sum(map(weight, w)) for w in words], float)
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _bearers(documents: Sequence[set[str]], among: Container[str] | None = None) -> Counter:
    """How many of the documents bear each mark."""
    counts: Counter = Counter()
    for words in documents:
        counts.update({m for w in words for m in marks_of(w) if among is None or m in among})
    return counts


def _chosen(toxic: Sequence[set[str]], others: Sequence[set[str]]) -> list[str]:
    """Marks that toxic documents bear clearly more often than the others."""
    inside = Counter({m: n for m, n in _bearers(toxic).items() if n >= LEAST_TOXIC})
    outside = _bearers(others, inside)
    t, u = len(toxic), len(others)

    def errors(mark: str) -> float:
        a, b = inside[mark], outside[mark]
        share = (a + b) / (t + u)
        return (a / t - b / u) / sqrt(max(share * (1 - share), 1e-9) * (1 / t + 1 / u))

    told = {m: e for m in inside if (e := errors(m)) >= LEAST_ERRORS}
    return sorted(told, key=lambda m: (-told[m], m))[:MOST_MARKS]


def learn_nonnegative(toxic: Sequence[set[str]], others: Sequence[set[str]], prior: float, steps: int = 400, rate: float = 0.05,
                      shrink: float = 1e-3) -> ToxicityModel:
    """Fit a logistic classifier to the word sets of toxic and unlabelled documents with the non-negative risk.

    ``prior`` is the share of toxic documents among the unlabelled.  Where the
    clean part of the risk falls below zero, which is a sign of overfitting,
    the step goes the other way.
    """
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not others:
        return ToxicityModel({}, 0.0, start)
    place = {m: i for i, m in enumerate(_chosen(toxic, others))}
    found = [list(Counter(place[m] for w in words for m in marks_of(w) if m in place).items()) for words in (*toxic, *others)]
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column, count = (np.array([x[k] for f in found for x in f], np.int64) for k in (0, 1))
    size = np.array([len(w) for w in (*toxic, *others)]) / SIZE_UNIT
    positive = np.arange(len(found)) < len(toxic)
    weights = np.append(np.zeros(len(place) + 1), start)
    moments = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        margin = weights[-1] + weights[-2] * size + np.bincount(row, weights[column] * count, len(found))
        chance = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        to_clean = np.where(positive, -prior / positive.sum(), 1 / (~positive).sum()) * chance
        to_toxic = np.where(positive, prior * (chance - 1) / positive.sum(), 0)
        slope = to_toxic + to_clean if clean_risk >= 0 else -to_clean
        gradient = np.append(np.bincount(column, slope[row] * count, len(place)) + shrink * prior * weights[:-2], [slope @ size, slope.sum()])
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        weights = weights - rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({m: float(weights[i]) for m, i in place.items()}, float(weights[-2]), float(weights[-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> ToxicityModel:
    """Train on a bounded sample outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic``; of the labels only confirmed toxic
    documents are used as such, and the class prior is their share of all
    judged documents.  The unlabelled side is drawn from all documents.
    """
    judged = labels.where(fold("doc_id", folds) != held_out).select("doc_id", "toxic")
    total = judged.agg(F.count("toxic").alias("judged"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    size = documents.count()
    prior = min(0.9, max(1e-4, total["toxic"] / max(total["judged"], 1)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 53)) / float(1 << 53)
    confirmed = judged.where((F.col("toxic") == 1) & (draw < min(1.0, TOXIC_SAMPLE / max(total["toxic"], 1)))).select("doc_id").distinct().withColumn("confirmed", F.lit(1))
    trained = documents.where(fold("doc_id", folds) != held_out).select("doc_id", "text")
    drawn = trained.where(draw < min(1.0, UNLABELLED_SAMPLE / max(size, 1)))

    def read(rows: DataFrame) -> list[set[str]]:
        return [set(map(intern, words_of(r["text"]))) for r in rows.select("text").toLocalIterator()]

    return learn_nonnegative(read(trained.join(F.broadcast(confirmed), "doc_id", "left_semi")), read(drawn), prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, the probability that the whole text is toxic.

    Null and empty texts get the score of a text without known words.  An
    existing column of this name is replaced; repeated rows stay repeated.
    """
    spark = documents.sparkSession
    share_code(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts)), dtype=float)

    return documents.withColumn("toxicity", score("text"))
