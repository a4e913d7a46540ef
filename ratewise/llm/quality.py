"""Document quality by co-training two classifiers.

One classifier sees only the text (character classes, repetition, word shapes), the
other only the page's metadata (language, source, declared length).  Both start from the
labelled sample.  In every round each labels the unlabelled documents that it is
sure about, and the other trains on them too.  Held-out labels then calibrate both views
and weigh them in one score, with which every document is rated.

Each round rates all unlabelled documents where they lie.  Only samples of bounded size reach
the driver, as rows of numbers: at most ``LABELLED`` labelled documents, and in each round up to
``TAUGHT`` that a view is sure about.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ratewise.llm.storage import checkpointed

LABELLED = 8000
TAUGHT = 4000
ROUNDS = 4
SURE = 0.98
REJECT_BELOW = 0.5
METADATA_SLOTS = 24

_LETTER_LOW, _LETTER_UP, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER = range(7)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[33:127] = _SYMBOL
_CLASSES[[ord(c) for c in ".,;:'\"()-?"]] = _STOP
_CLASSES[ord("a"):ord("z") + 1] = _LETTER_LOW
_CLASSES[ord("A"):ord("Z") + 1] = _LETTER_UP
_CLASSES[ord("0"):ord("9") + 1] = _DIGIT
_CLASSES[[9, 10, 11, 12, 13, 32]] = _SPACE

TEXT_FEATURES = 16


def text_features(text: str | None) -> list[float]:
    """Shape and repetition of a text; all zeros for one without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * TEXT_FEATURES
    shares = np.bincount(_CLASSES[np.frombuffer(text.encode(), np.uint8)], minlength=7)
    shares = shares / shares.sum()
    n, distinct = len(words), len(set(words))
    repeated = sum(map(eq, words, words[1:])) / n
    lines = text.split("\n")
    return [*map(float, shares), min(1.0, 20 * float(shares[_SYMBOL])), min(1.0, 3 * float(shares[_LETTER_UP])),
            math.log1p(n), len(text) / n, distinct / n, distinct / n**0.8, repeated, min(1.0, 10 * repeated),
            len(set(lines)) / len(lines)]


def metadata_features(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language and source hashed to slots, and the declared length."""
    row = [0.0] * (METADATA_SLOTS + 2)
    for value in (f"lang={lang}", f"source={source}"):
        row[zlib.crc32(value.encode()) % METADATA_SLOTS] = 1.0
    size = math.log1p(max(0.0, n_chars)) if n_chars is not None and n_chars == n_chars else 0.0
    row[-2:] = [size, size * size / 10]
    return row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton's method."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale = np.where(scale > 1e-9, scale, 1.0)
        a = np.c_[(x - mean) / scale, np.ones(len(x))]
        ridge = np.full(a.shape[1], penalty)
        ridge[-1] = 1e-6
        w = np.zeros(a.shape[1])
        for _ in range(25):
            p = _sigmoid(a @ w)
            curvature = (a * (p * (1 - p) + 1e-9)[:, None]).T @ a + np.diag(ridge)
            step = np.linalg.solve(curvature, a.T @ (p - y) + ridge * w)
            w -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -20, 20) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """Both views and their calibrated combination; without views every document scores ``prior``."""

    text: Logistic | None
    metadata: Logistic | None
    combined: Logistic | None
    prior: float

    def score(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        if self.combined is None:
            return np.full(len(text_rows), self.prior)
        return _sigmoid(self.combined.logit(np.c_[self.text.logit(text_rows), self.metadata.logit(metadata_rows)]))


Teacher = Callable[[int, Logistic, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def co_train(text_rows: np.ndarray, metadata_rows: np.ndarray, labels: np.ndarray, teach: Teacher) -> QualityModel:
    """Fit both views on rows with labels 0 and 1, and on what they teach each other.

    ``teach(view, model, size)`` returns up to ``size`` unlabelled documents that the model of a view (0 for
    text, 1 for metadata) is sure about: their rows in both views, and the labels it gives them.  Without
    labels of both kinds nothing can be told apart and all documents score 1.
    """
    if len(set(labels)) < 2 or min(np.bincount(labels.astype(int))) < 5:
        return QualityModel(None, None, None, 1.0)
    held_out = np.arange(len(labels)) % 4 == 0
    base = ~held_out
    if len(set(labels[base])) < 2 or len(set(labels[held_out])) < 2:
        held_out = base = np.full(len(labels), True)
    views = (text_rows, metadata_rows)
    models = [Logistic.fit(view[base], labels[base]) for view in views]
    for turn in range(1, ROUNDS + 1):
        # A view teaches the other one more documents each round.
        taught = [teach(i, model, TAUGHT * turn // ROUNDS) for i, model in enumerate(models)]
        models = [Logistic.fit(np.r_[views[i][base], taught[1 - i][i]], np.r_[labels[base], taught[1 - i][2]]) for i in (0, 1)]
    logits = np.c_[models[0].logit(text_rows[held_out]), models[1].logit(metadata_rows[held_out])]
    return QualityModel(*models, Logistic.fit(logits, labels[held_out]), float(labels.mean()))


@F.pandas_udf(ArrayType(DoubleType()))
def _text_rows(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts], dtype=object)


@F.pandas_udf(ArrayType(DoubleType()))
def _metadata_rows(langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([metadata_features(*row) for row in zip(langs, sources, sizes)], dtype=object)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    return np.array(rows.tolist(), float).reshape(-1, width)


VIEWS = (("text_row", TEXT_FEATURES), ("metadata_row", METADATA_SLOTS + 2))


def _sure_documents(unlabelled: DataFrame, view: int, model: Logistic, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An even choice of ``size`` among all documents that the model of a view is sure about."""

    def chance(rows: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(model.logit(_matrix(rows, VIEWS[view][1]))))

    rated = unlabelled.withColumn("chance", F.pandas_udf(chance, DoubleType())(VIEWS[view][0]))
    sure = rated.where((F.col("chance") >= SURE) | (F.col("chance") <= 1 - SURE))
    rows = sure.orderBy(F.xxhash64("id", F.lit(view)), "id", "chance").limit(size).toPandas()
    return (*(_matrix(rows[name], width) for name, width in VIEWS), (rows["chance"] >= 0.5).to_numpy(float))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on ``docs`` (with ``lang``, ``source`` and ``n_chars``) and ``labels(doc_id, quality)``.

    Null labels and labels of unknown documents are ignored; of repeated ones the lowest counts.
    """
    given = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"))
    rows = checkpointed(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), _text_rows(text_col).alias("text_row"),
                _metadata_rows("lang", "source", F.col("n_chars").cast("double")).alias("metadata_row"))
        .join(given, "id", "left"))
    known = (rows.where("quality is not null").orderBy(F.xxhash64("id", F.lit(5)), "id").limit(LABELLED)
             .toPandas().sort_values("id", kind="stable"))
    unlabelled = rows.where("quality is null").drop("quality")
    return co_train(*(_matrix(known[name], width) for name, width in VIEWS), known["quality"].to_numpy(float),
                    partial(_sure_documents, unlabelled))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score``, the chance from 0 to 1 that a document is good.

    Null and empty texts score 0: there is nothing to learn from them.
    """

    def rate(texts: pd.Series, langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts]).reshape(-1, TEXT_FEATURES)
        metadata = np.array([metadata_features(*m) for m in zip(langs, sources, sizes)]).reshape(-1, METADATA_SLOTS + 2)
        return pd.Series(np.where(rows.any(axis=1), model.score(rows, metadata), 0.0))

    rated = F.pandas_udf(rate, DoubleType())
    return docs.withColumn("quality_score", rated(text_col, "lang", "source", F.col("n_chars").cast("double")))
