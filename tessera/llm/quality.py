"""Rank texts by quality, learned from pairs of a preferred and a rejected text.

Bradley-Terry model: the chance that one text is preferred over another depends
on the difference of their scores, and a score is a weighted sum of features of
the whole text. The cut between good and poor is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.labelled import TRAINING_ROWS, fit_logistic, fold, training_texts
from tessera.llm.textbytes import BLANK_SEPARATED, byte_class, pieces, word_hashes, words
from tessera.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
OPPONENTS = 10

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_UPPER = byte_class((0x41, 0x5A))
_DIGITS = byte_class((0x30, 0x39))
_LINES = byte_class((0x0A, 0x0A))
FEATURES = ("length", "symbols", "marks", "capitals", "digits", "lines", "repeats", "word length")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` per text: logarithms of its length and of shares of its words."""
    starts, ends, bounds = words(data, offsets, BLANK_SEPARATED)
    count = np.diff(bounds)
    most = np.maximum(count, 1)

    def per_word(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.log1p(20 * (total[at[1:]] - total[at[:-1]]) / most)

    coded = word_hashes(data, starts, ends)
    again = np.zeros(len(coded), bool)
    again[1:] = coded[1:] == coded[:-1]
    again[bounds[:-1][count > 0]] = False
    size = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.column_stack(
        [
            np.log1p(count),
            *[per_word(table[data], offsets) for table in (_SYMBOLS, _MARKS, _UPPER, _DIGITS, _LINES)],
            per_word(again, bounds),
            np.log1p((size[bounds[1:]] - size[bounds[:-1]]) / most),
        ]
    )


@dataclass
class QualityModel:
    """Feature weights, and the score that separates good texts from poor ones."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.cut, -30, 30)))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: features of labelled texts."""
    for batch in batches:
        rows = [text_features(data, offsets) for _, _, data, offsets in pieces(batch.column("text"))]
        listed = [list(r) for part in rows for r in part]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(listed, pa.list_(pa.float64()))], names=["id", "label", "features"]
        )


def fit_quality(texts: DataFrame, opponents: int = OPPONENTS) -> QualityModel:
    """Learn from ``id``, ``label`` (1: good) and ``text``, a bounded table as ``training_texts`` gives it.

    Every text meets ``opponents`` texts of the other label. The cut is the
    quantile of the training scores that leaves the fewest texts on the wrong
    side. With a single label every text gets that label.
    """
    key = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(_features_of, f"id {key}, label int, features array<double>").toPandas().sort_values("id")
    label = rows["label"].to_numpy()
    if not len(rows) or label.min() == label.max():
        return QualityModel(np.zeros(len(FEATURES)), -1.0 if not len(rows) or label[0] else 1.0)
    features = np.stack(rows["features"].to_numpy())
    spread = features.std(axis=0) + 1e-6
    good, poor = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    rng = np.random.default_rng(0)
    winner = np.concatenate([np.repeat(good, opponents), rng.choice(good, len(poor) * opponents)])
    loser = np.concatenate([rng.choice(poor, len(good) * opponents), np.repeat(poor, opponents)])
    difference = (features[winner] - features[loser]) / spread
    sign = np.where(np.arange(len(difference)) % 2, 1.0, -1.0)  # half of the pairs the other way round
    weights = fit_logistic(
        difference * sign[:, None], (sign > 0).astype(float), np.full(len(sign), 1 / opponents), np.eye(features.shape[1])
    )
    weights = weights / spread
    score = features @ weights
    order = np.argsort(score, kind="stable")
    wrong = np.concatenate([[0], np.cumsum(label[order] == 1)]) + (label == 0).sum()
    wrong = wrong - np.concatenate([[0], np.cumsum(label[order] == 0)])
    best = int(np.argmin(wrong))
    ranked = np.concatenate([[score.min() - 1], score[order], [score.max() + 1]])
    return QualityModel(weights, float(ranked[best] + ranked[best + 1]) / 2)


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", column: str = "quality") -> DataFrame:
    """``documents`` with a score from 0 to 1 in ``column``, which replaces a column of that name.

    Whole texts are scored. Null and empty texts are texts of length 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pieces(batch.column(text_column))
            parts = [model.score(text_features(data, offsets)) for _, _, data, offsets in texts]
            yield batch.append_column(column, pa.array(np.concatenate([np.zeros(0), *parts])))

    kept = documents.drop(column)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """The model that the labels give without those of the held-out fold."""
    return fit_quality(training_texts(documents, labels, "quality", FOLDS, HELD_OUT, rows))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out of learning."""
    docs = read_table(spark, root, "documents")
    model = learn_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
