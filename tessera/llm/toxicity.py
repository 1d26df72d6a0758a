"""Score texts for toxicity without punishing neutral mentions of groups of people.

A logistic model over single words is learned from labelled documents. Words
that name a group of people are swapped for others of their kind, and the change
this makes to a text's score is part of the loss. The model therefore can't lean
on who a text is about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.intermediate import stored
from tessera.llm.labelled import TRAINING_ROWS, copy_weights, fit_logistic, fold, training_texts
from tessera.llm.near_duplicates import shingle_sets
from tessera.llm.textbytes import LETTERS_DIGITS, lower_ascii, mix, pieces, word_hashes, words
from tessera.sources.tables import read_table

#: Words that name groups of people; those of one line stand in for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man"),
    ("women", "men"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("black", "white", "asian", "latino", "arab"),
    ("american", "mexican", "african", "chinese", "indian", "european"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)
FOLDS, HELD_OUT = 5, 0
WORDS = 400
EVIDENCE = 20.0
SWAP_PENALTY = 10.0


def hash_words(terms: list[str]) -> np.ndarray:
    """The hashes that single lower-case words have in texts."""
    out = np.zeros(len(terms), np.uint64)
    for first, _, data, offsets in pieces(pa.array(terms, pa.string())):
        out[first : first + len(offsets) - 1] = word_hashes(data, offsets[:-1], offsets[1:])
    return out


@dataclass
class ToxicityModel:
    """Word weights; a text's score is the sum over the distinct words it holds."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data = lower_ascii(data)
        starts, ends, bounds = words(data, offsets, LETTERS_DIGITS)
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.vocabulary) and len(starts):
            coded = word_hashes(data, starts, ends)
            place = np.minimum(np.searchsorted(self.vocabulary, coded), len(self.vocabulary) - 1)
            known = np.flatnonzero(self.vocabulary[place] == coded)
            row = np.searchsorted(bounds, known, side="right") - 1
            pair = np.unique(row * len(self.vocabulary) + place[known])
            np.add.at(total, pair // len(self.vocabulary), self.weights[pair % len(self.vocabulary)])
        return 1 / (1 + np.exp(-total))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the distinct word hashes of each text, and keys that near copies share."""
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column("text")):
            lower = lower_ascii(data)
            starts, ends, bounds = words(lower, offsets, LETTERS_DIGITS)
            coded = word_hashes(lower, starts, ends).view(np.int64)
            values, where = shingle_sets(data, offsets, 3)
            keys = [
                [int(mix(own ^ np.uint64(k)).min().view(np.int64)) for k in range(4)] if len(own) else [0] * 4
                for own in np.split(values, where[1:-1])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, end - first),
                    batch.column("label").slice(first, end - first),
                    pa.array([np.unique(w) for w in np.split(coded, bounds[1:-1])], pa.list_(pa.int64())),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "label", "words", "keys"],
            )


def fit_toxicity(
    texts: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, most_words: int = WORDS
) -> ToxicityModel:
    """Learn from ``id``, ``label`` (1: toxic) and ``text``, a bounded table as ``training_texts`` gives it.

    Only words whose use differs clearly between the labels enter the model, at
    most ``most_words`` of them, besides identity terms. Near copies of one text
    count together as one. With a single label the score is the same for all.
    The driver gets labels, copy keys and the chosen words, never whole texts.
    """
    key = texts.schema["id"].dataType.simpleString()
    schema = f"id {key}, label int, words array<bigint>, keys array<bigint>"
    examples = stored(texts.dropDuplicates(["id"]).mapInArrow(_distinct_words, schema), "toxicity-words")
    rows = examples.select("id", "label", "keys").orderBy("id").toArrow().combine_chunks()
    label = rows["label"].to_numpy().astype(np.float64)
    if not len(rows) or label.min() == label.max():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 4.0 if len(rows) and label[0] else -4.0)
    weight = copy_weights(np.concatenate([c.flatten().to_numpy() for c in rows["keys"].chunks]).reshape(len(rows), -1))
    share = float(weight @ label / weight.sum())

    # Evidence: the log-likelihood ratio between one rate for all texts and one for each label.
    weights = texts.sparkSession.createDataFrame(pa.table([rows["id"], weight], names=["id", "weight"]))
    used = examples.join(weights, "id").select("label", "weight", F.explode("words").alias("word"))
    counted = used.groupBy("word").agg(
        F.sum(F.col("weight") * F.col("label")).alias("toxic"), F.sum(F.col("weight") * (1 - F.col("label"))).alias("clean")
    )

    def part(count: str, rate: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * rate
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    evidence = F.round(2 * (part("toxic", share) + part("clean", 1 - share)), 6)
    telling = counted.select("word", evidence.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    best = telling.orderBy(F.desc("evidence"), "word").limit(most_words).toArrow()["word"].to_numpy()
    groups = [np.unique(hash_words(list(g))) for g in identity_terms]
    chosen = np.unique(np.concatenate([best.view(np.uint64), *groups]))

    wanted = F.array(*[F.lit(int(w)) for w in chosen.view(np.int64)])
    held = examples.select("id", F.array_intersect("words", wanted).alias("words")).orderBy("id").toArrow()["words"]
    matrix = np.zeros((len(rows), len(chosen) + 1), np.uint8)
    matrix[:, -1] = 1
    row = 0
    for part in held.chunks:
        lengths = np.diff(part.offsets.to_numpy())
        found = np.searchsorted(chosen, part.flatten().to_numpy().view(np.uint64))
        matrix[row + np.repeat(np.arange(len(part)), lengths), found] = 1
        row += len(part)

    penalty = np.diag(np.append(np.full(len(chosen), 0.1), 1e-6))
    for group in groups:
        members = np.searchsorted(chosen, group)
        for k, own in enumerate(members):
            # A text that holds one term is compared with itself holding the next one instead.
            change = np.zeros(matrix.shape[1])
            change[own] += 1
            change[members[(k + 1) % len(members)]] -= 1
            penalty += SWAP_PENALTY * (1 + weight @ matrix[:, own]) * np.outer(change, change)
    model = fit_logistic(matrix, label, weight, penalty)
    return ToxicityModel(chosen, model[:-1], float(model[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", column: str = "toxicity"
) -> DataFrame:
    """``documents`` with a score from 0 to 1 in ``column``, which replaces a column of that name.

    Whole texts are scored; null and empty texts get the score of a text without
    any telling word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(data, offsets) for _, _, data, offsets in pieces(batch.column(text_column))]
            yield batch.append_column(column, pa.array(np.concatenate([np.zeros(0), *parts])))

    kept = documents.drop(column)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """The model that the labels give without those of the held-out fold."""
    return fit_toxicity(training_texts(documents, labels, "toxic", FOLDS, HELD_OUT, rows))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out of learning."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
