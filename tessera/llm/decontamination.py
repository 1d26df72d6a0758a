"""Find benchmark passages in training texts and cut them out.

Each task indexes its own part of the corpus: words that no benchmark item uses
become separators, and an FM-index over the rest is searched backwards for all
phrases at once. The corpus is never shuffled. Phrases travel to the tasks in
blocks of bounded size, one pass over the texts for each block, so a benchmark
of any size can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.fm_index import FMIndex
from tessera.llm.textbytes import LETTERS_DIGITS, lower_ascii, pieces, word_hashes, words
from tessera.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8_000_000

_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("first_byte", pa.int64()), ("last_byte", pa.int64())])
_SPAN_DDL = "array<struct<first: bigint, last: bigint, first_byte: bigint, last_byte: bigint>>"


class Phrases:
    """The distinct word windows of a block of benchmark items, and the items of each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        hashes, owners = [], []
        texts = pa.array([text for _, text in items], pa.string())
        for first, end, data, offsets in pieces(texts):
            data = lower_ascii(data)
            starts, ends, bounds = words(data, offsets, LETTERS_DIGITS)
            coded = word_hashes(data, starts, ends)
            for row in range(first, end):
                own = coded[bounds[row - first] : bounds[row - first + 1]]
                for k in range(max(1, len(own) - window + 1) if len(own) else 0):
                    hashes.append(tuple(own[k : k + window].tolist()))
                    owners.append(row)
        self.items = [name for name, _ in items]
        self.vocabulary = np.unique(np.array([h for phrase in hashes for h in phrase], np.uint64))
        distinct: dict[tuple, list[int]] = {}
        for phrase, owner in zip(hashes, owners, strict=True):
            distinct.setdefault(phrase, []).append(owner)
        self.lengths = np.array([len(p) for p in distinct], np.int64)
        self.matrix = np.zeros((len(distinct), window), np.int64)
        for row, phrase in enumerate(distinct):
            self.matrix[row, : len(phrase)] = np.searchsorted(self.vocabulary, np.array(phrase, np.uint64)) + 1
        self.owners = list(distinct.values())

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words outside the phrases."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, word position)`` of every occurrence that lies within one document."""
        n = len(numbers)
        edge = np.ones(n + 1, bool)
        edge[1:n] = (numbers[1:] == 0) | (numbers[:-1] == 0)
        edge[bounds] = True
        starts = np.flatnonzero(edge)
        size = np.diff(starts)
        starts = starts[:-1]
        worth = (numbers[starts] > 0) & (size >= self.lengths.min())
        starts, size = starts[worth], size[worth]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Stretches of phrase words, one separator after each; `source` leads back to the text.
        offset = np.cumsum(size + 1) - (size + 1)
        source = np.repeat(starts - offset, size + 1) + np.arange((size + 1).sum())
        symbols = numbers[np.minimum(source, n - 1)]
        symbols[offset + size] = 0
        phrase, at = FMIndex(symbols).search(self.matrix, self.lengths)
        return phrase, source[at]


def _search(phrases: Phrases, text_column: str):
    """Arrow function: add the occurrences of one block of phrases to those found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(text_column)):
                part = batch.slice(first, end - first)
                data = lower_ascii(data)
                starts, ends, bounds = words(data, offsets, LETTERS_DIGITS)
                phrase, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if len(phrases.lengths) and len(starts):
                    phrase, at = phrases.find(phrases.number(word_hashes(data, starts, ends)), bounds)
                row = np.searchsorted(bounds, at, side="right") - 1
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(end - first + 1))
                for k in np.unique(row):
                    own = order[cuts[k] : cuts[k + 1]]
                    low = at[own] - bounds[k]
                    spans = [(s["first"], s["last"]) for s in hits[k]]
                    spans += zip(low.tolist(), (low + phrases.lengths[phrase[own]]).tolist(), strict=True)
                    merged: list[list[int]] = []
                    for a, b in sorted(spans):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], b)
                        else:
                            merged.append([a, b])
                    byte = lambda word, table, k=k: int(table[bounds[k] + word] - offsets[k])
                    hits[k] = [
                        {"first": a, "last": b, "first_byte": byte(a, starts), "last_byte": byte(b - 1, ends)}
                        for a, b in merged
                    ]
                    found = {phrases.items[i] for p in np.unique(phrase[own]) for i in phrases.owners[p]}
                    items[k] = sorted(found.union(items[k]) - {None})
                found_here = {
                    "n_words": pa.array(np.diff(bounds)),
                    "hits": pa.array(hits, pa.list_(_SPAN)),
                    "items": pa.array(items, pa.list_(pa.string())),
                }
                columns = [found_here.get(name, part.column(k)) for k, name in enumerate(part.schema.names)]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return run


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with their words that lie inside a benchmark passage.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter one; words are runs of letters, digits and non-ASCII characters,
    compared without ASCII case. Adds ``n_words``, ``hits`` (merged spans, as word
    and as byte positions, ends exclusive) and ``items`` (ids of the items found,
    as sorted strings); columns of these names are replaced. Null and empty texts
    have no words and match nothing; an item without an id still marks words.
    Repeated rows are answered row by row.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(total) // block_bytes
    out = documents.drop("n_words", "hits", "items").select(
        "*",
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr(f"cast(array() as {_SPAN_DDL})").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = Phrases(sorted((tuple(r) for r in chosen.toLocalIterator()), key=str), window)
        out = out.mapInArrow(_search(phrases, text_column), schema)
    return out


def cut_benchmark_text(found: DataFrame, text_column: str = "text") -> DataFrame:
    """The result of :func:`find_benchmark_text` with the passages taken out of its texts.

    Spark cuts the texts itself: a second Python function after the search would
    keep twice as many Python workers, with all their memory, on every executor.
    """
    raw = F.col(text_column).cast("binary")

    def left_before(k: Column) -> Column:
        """The text between passage ``k - 1`` and passage ``k``; passages end at word borders, never inside a character."""
        first = F.when(k > 0, F.get("hits", k - 1)["last_byte"]).otherwise(0)
        last = F.coalesce(F.get("hits", k)["first_byte"], F.octet_length(text_column))
        return F.substring(raw, (first + 1).cast("int"), (last - first).cast("int")).cast("string")

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size("hits")), left_before), "")
    return found.withColumn(text_column, F.when(F.size("hits") > 0, rest).otherwise(F.col(text_column)))


def benchmark_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items it holds."""
    found = find_benchmark_text(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
