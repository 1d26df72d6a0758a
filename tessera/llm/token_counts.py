"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

The best segmentation of a word is the one with the highest sum of piece scores.
An Aho-Corasick automaton lists every vocabulary piece that ends at a position;
dynamic programming carries only the best score and its number of pieces. Pieces
never span a blank, so words are counted on their own, and each task remembers
the counts of words it has met in a table of fixed size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.llm.textbytes import BLANK_SEPARATED, pieces, word_hashes, words
from tessera.sources.tables import read_table

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MEMORY_SLOTS = 1 << 20


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model file with unigram scores.

    A model that stores merge ranks has no probabilities; its pieces get those
    of Zipf's law by rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(float(s).is_integer() for s in scores):
        order = sorted(range(len(ids)), key=lambda k: -scores[k])
        for rank, k in enumerate(order):
            scores[k] = -math.log(rank + 2)
    return [(model.id_to_piece(i), s) for i, s in zip(ids, scores, strict=True)]


class PieceCounter:
    """Number of pieces of the best segmentation of a word.

    Ties follow the usual unigram decoder: of equal sums that end at one place,
    the one whose last piece starts first wins. A character that is no piece
    costs the lowest score less a penalty, and neighbours of that kind are one
    token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.keys = np.zeros(MEMORY_SLOTS, np.uint64)
        self.counts = np.zeros(MEMORY_SLOTS, np.int64)

    def count(self, text: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        if len(self.automaton):
            for last, found in self.automaton.iter(text):
                ending[last + 1].append(found)
        best, count, open_ = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            top, pieces_, unknown = -math.inf, 0, False
            for length, score in sorted(ending[end], reverse=True):
                total = best[end - length] + score
                if total > top:
                    top, pieces_, unknown = total, count[end - length] + 1, False
            if text[end - 1] not in self.single:
                total = best[end - 1] + self.unknown
                if total > top:
                    top, pieces_, unknown = total, count[end - 1] + (not open_[end - 1]), True
            best.append(top)
            count.append(pieces_)
            open_.append(unknown)
        return count[-1]

    def count_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of every word of a byte array, each with its leading word mark."""
        coded, first, place = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        slot = (coded & np.uint64(MEMORY_SLOTS - 1)).astype(np.int64)
        known = self.keys[slot] == coded
        found = self.counts[slot]
        for k in np.flatnonzero(~known):
            word = data[starts[first[k]] : ends[first[k]]].tobytes().decode()
            found[k] = self.count(WORD_START + word)
        self.keys[slot], self.counts[slot] = coded, found
        return found[place]


def count_tokens(
    documents: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, ``n_words`` and ``n_tokens`` of every document; null and empty texts have none. Other columns are ignored."""
    docs = documents.select(id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1)):
                starts, ends, bounds = words(data, offsets, BLANK_SEPARATED)
                total = np.concatenate([[0], np.cumsum(counter.count_words(data, starts, ends))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))],
                    names=[id_column, "n_words", "n_tokens"],
                )

    long = [T.StructField(name, T.LongType()) for name in ("n_words", "n_tokens")]
    return docs.mapInArrow(run, T.StructType([docs.schema[0], *long]))


def token_count_report(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary is a model file, by default that in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), read_vocabulary(path))
