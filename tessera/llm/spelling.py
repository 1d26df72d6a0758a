"""Group spelling variants: rare words that are one letter away from a much more common one.

One inserted, deleted or replaced letter changes the letter counts of a word by
one letter more, one letter fewer, or both. Words of one length are therefore
kept in a k-d tree over their letter counts. A search visits only boxes that such
a step can reach, and the order of the letters decides there.

A tree fitted on a sample deals the words of each length out to boxes of bounded
size, one group of rows each. Every word goes to its own box and asks all boxes
within reach, so no near word is missed, whatever the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.intermediate import stored
from tessera.llm.textbytes import byte_class, lower_ascii, pieces, slices, words

LEAST_LETTERS = 7
LEAST_COUNT = 2
COMMON_RATIO = 10

BOX_WORDS = 8000
SAMPLE_WORDS = 20_000
SPARSEST_SAMPLE = 1000
_LEAF_WORDS = 16
_COMPARED_LETTERS = 8_000_000
_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))


def count_words(documents: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: runs of Latin letters (to U+00FF) with at least ``least_letters``, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                # In UTF-8, U+00C0 to U+00FF are the byte C3 and one more.
                lead = data == 0xC3
                inside = _LETTERS[data] | lead
                inside[1:] |= lead[:-1]
                starts, ends, _ = words(inside.view(np.uint8), offsets, np.array([False, True]))
                wide = np.concatenate([[0], np.cumsum(lead)])
                long = ends - starts - (wide[ends] - wide[starts]) >= least_letters
                found = slices(lower_ascii(data), starts[long], ends[long]).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"]
                )

    return documents.select(text_column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(some: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each, in the smallest type that holds them."""
    codes = np.array(some, dtype=f"U{len(some[0])}").view(np.uint32).reshape(len(some), -1)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row has each of a to z; all other characters share six counters."""
    wide = codes.astype(np.int64)
    letter = np.where((wide >= 97) & (wide <= 122), wide - 97, 26 + wide % 6)
    place = letter + 32 * np.arange(len(codes))[:, None]
    return np.bincount(place.ravel(), minlength=32 * len(codes)).reshape(-1, 32)


class LetterTree:
    """A k-d tree over letter counts; its leaves are numbered boxes."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.nodes: list[tuple[int, int, int, int]] = []  # letter, limit, child up to the limit, child above it
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int) -> int:
        """Number of the new node; leaves count down from -1."""
        if len(rows) > leaf_size:
            here = counts[rows]
            letter = int(np.argmax(here.var(axis=0)))
            values = here[:, letter]
            low, high = int(values.min()), int(values.max())
            if low < high:
                middle = int(np.median(values))
                limits = {min(max(v, low), high - 1) for v in (middle - 1, middle)}
                limit = min(limits, key=lambda v: abs(2 * np.count_nonzero(values <= v) - len(rows)))
                place = len(self.nodes)
                self.nodes.append((letter, limit, 0, 0))
                below = self._grow(counts, rows[values <= limit], leaf_size)
                above = self._grow(counts, rows[values > limit], leaf_size)
                self.nodes[place] = (letter, limit, below, above)
                return place
        self.leaves.append(rows)
        return -len(self.leaves)

    def reach(self, counts: np.ndarray, more: bool, fewer: bool) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, rows)``: the boxes that each row gets to with one letter ``more``, one ``fewer``, or none."""
        none = np.full(len(counts), -1)
        open_ = [(self.root, np.arange(len(counts)), none, none)]
        while open_:
            node, rows, gained, lost = open_.pop()
            if len(rows) == 0:
                continue
            if node < 0:
                yield -node - 1, rows
                continue
            letter, limit, below, above = self.nodes[node]
            value = counts[rows, letter] + (gained == letter) - (lost == letter)
            up, down = value > limit, value <= limit
            if more:
                step = (value == limit) & (gained < 0) & (lost != letter)
                gained_up, up = np.where(step, letter, gained), up | step
            else:
                gained_up = gained
            if fewer:
                step = (value == limit + 1) & (lost < 0) & (gained != letter)
                lost_down, down = np.where(step, letter, lost), down | step
            else:
                lost_down = lost
            open_.append((above, rows[up], gained_up[up], lost[up]))
            open_.append((below, rows[down], gained[down], lost_down[down]))


def _packed(codes: np.ndarray) -> list[np.ndarray]:
    """The characters of each row, eight bytes to a number, as one array per column."""
    filled = np.pad(codes, ((0, 0), (0, -codes.shape[1] % (8 // codes.itemsize))))
    return list(np.ascontiguousarray(np.ascontiguousarray(filled).view(np.uint64).T))


def _one_replaced(a: list[np.ndarray], b: list[np.ndarray], i: np.ndarray, j: np.ndarray, char_bits: int) -> np.ndarray:
    """Whether rows ``i`` of ``a`` and ``j`` of ``b``, both packed, differ in one character."""
    lowest = np.uint64(sum(1 << k for k in range(0, 64, char_bits)))
    differing = np.zeros(len(i), np.uint64)
    for left, right in zip(a, b, strict=True):
        bits = left[i] ^ right[j]
        shift = char_bits // 2
        while shift:
            bits |= bits >> np.uint64(shift)
            shift //= 2
        differing += np.bitwise_count(bits & lowest)
    return differing == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer row is the shorter one with one character more."""
    length = short.shape[1]
    ahead, behind = short != long[:, :-1], (short != long[:, 1:])[:, ::-1]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    last = np.where(behind.any(axis=1), length - 1 - behind.argmax(axis=1), -1)
    return last < first


def near_in_box(asking: list[str], held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two lists, each of one length; those held are as long or one letter longer."""
    a, b = _codes(asking), _codes(held)
    same = a.shape[1] == b.shape[1]
    if a.itemsize != b.itemsize:
        a, b = a.astype(np.uint32), b.astype(np.uint32)
    packed = (_packed(a), _packed(b)) if same else None
    tree = LetterTree(letter_counts(b), _LEAF_WORDS)
    left, right, size = [], [], 0
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare() -> None:
        x, y = np.concatenate(left), np.concatenate(right)
        step = max(1, _COMPARED_LETTERS // b.shape[1])
        for k in range(0, len(x), step):
            i, j = x[k : k + step], y[k : k + step]
            near = _one_replaced(*packed, i, j, 8 * a.itemsize) if packed else _one_inserted(a[i], b[j])
            found.append((i[near], j[near]))

    for leaf, rows in tree.reach(letter_counts(a), True, same):
        members = tree.leaves[leaf]
        # Only words with equal letter counts can fill a leaf beyond its size.
        for k in range(0, len(rows), max(1, _COMPARED_LETTERS // len(members))):
            some = rows[k : k + max(1, _COMPARED_LETTERS // len(members))]
            left.append(np.repeat(some, len(members)))
            right.append(np.tile(members, len(some)))
            size += len(left[-1])
            if size * b.shape[1] > _COMPARED_LETTERS:
                compare()
                left, right, size = [], [], 0
    if size:
        compare()
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _boxes(counted: DataFrame) -> dict[int, LetterTree]:
    """A tree per word length that has more words than one box takes, fitted on a sample.

    The sample holds about 20,000 words, or a thousandth of all where that is more.
    """
    sizes = counted.groupBy(F.length("word").alias("letters")).count().where(F.col("count") > BOX_WORDS).collect()
    total = sum(r["count"] for r in sizes)
    if not total:
        return {}
    every = max(1, min(SPARSEST_SAMPLE, total // SAMPLE_WORDS))
    long = [r["letters"] for r in sizes]
    sample = counted.where(F.length("word").isin(long) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("word")
    by_length: dict[int, list[str]] = {}
    for (word,) in sample.collect():
        by_length.setdefault(len(word), []).append(word)
    return {k: LetterTree(letter_counts(_codes(w)), max(1, BOX_WORDS // every)) for k, w in by_length.items()}


def near_words(counted: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words of ``word, n`` that one edit turns into each other, both ways round."""
    trees = counted.sparkSession.sparkContext.broadcast(_boxes(counted))
    one_box = LetterTree(np.zeros((0, 32), int), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = np.array(batch.column(0).to_pylist(), object)
            lengths = np.fromiter(map(len, some), np.int64, len(some))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(_codes(some[rows].tolist()))
                own, longer = trees.value.get(length, one_box), trees.value.get(length + 1, one_box)
                home = np.zeros(len(rows), np.int64)
                for box, there in own.reach(counts, False, False):
                    home[there] = box
                for held_length, tree, fewer in ((length, own, True), (length + 1, longer, False)):
                    for box, there in tree.reach(counts, True, fewer):
                        held = (home[there] == box) & fewer
                        place = pa.array(rows[there])
                        same = [pa.array(np.full(len(there), v, np.int64)) for v in (held_length, box)]
                        columns = [*same, pa.array(held), batch.column(0).take(place), batch.column(1).take(place)]
                        yield pa.RecordBatch.from_arrays(columns, names=["letters", "box", "held", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        length = table["letters"][0].as_py()
        held = table.filter(table["held"])
        shorter = pc.less(pc.utf8_length(table["word"]), length)
        found = []
        for asking, both_ways in ((table.filter(pc.invert(shorter)), False), (table.filter(shorter), True)):
            if len(asking) and len(held):
                i, j = near_in_box(asking["word"].to_pylist(), held["word"].to_pylist())
                a, b = asking.take(pa.array(i)), held.take(pa.array(j))
                found.append(pa.table([a["word"], b["word"], b["n"]], names=["word", "near", "near_n"]))
                if both_ways:
                    found.append(pa.table([b["word"], a["word"], a["n"]], names=["word", "near", "near_n"]))
        schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
        return pa.concat_tables([t.cast(schema) for t in found]) if found else schema.empty_table()

    dealt = counted.select("word", "n").mapInArrow(deal, "letters long, box long, held boolean, word string, n long")
    return dealt.groupBy("letters", "box").applyInArrow(search, "word string, near string, near_n long")


def spelling_groups(
    documents: DataFrame,
    text_column: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    ratio: int = COMMON_RATIO,
) -> DataFrame:
    """One row per word with the spelling it is a variant of.

    ``form`` is the near word that occurs most (ties: the first in code-point
    order), if it occurs at least ``ratio`` times as often, else null; ``root``
    follows the forms to the last. ``n``, ``form_n`` and ``n_near`` count
    occurrences of the word and its form, and near words. Null and empty texts
    have no words, repeated rows count each time, and other columns are ignored.
    """
    counted = stored(count_words(documents, text_column, least_letters).where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= F.lit(ratio) * F.col("n")
    judged = stored(
        counted.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    forms = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step of a chain multiplies the count, and each round doubles the steps taken.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio))) if ratio > 1 else 64
    for _ in range(math.ceil(math.log2(steps))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
