"""Find the phrases of a corpus whose words belong together, per language.

A suffix pointer marks a word and all that follows it within a sentence part.
Pointers are routed by their leading word, and each task partitions those it got
by three-way quicksort, one word after another: the pointers that equal the pivot
are the occurrences of one phrase, and a partition with fewer than the least
count is given up. Very common leading words are spread by the words after them.

Before the shuffle, equal pointers of a piece of text become one with a weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.intermediate import stored
from tessera.llm.textbytes import byte_class, lower_ascii, mix, pieces, slices, words
from tessera.sources.tables import read_table

LEAST_COUNT = 10
MOST_WORDS = 3
COVERED_PERCENT = 50
BEST_PER_LANGUAGE = 2000

_BLANK = byte_class((0x20, 0x20), (0x09, 0x09))
_BREAK = byte_class((0x0A, 0x0D))
_BREAK[list(b".,;:!?")] = True
_WORD = ~(_BLANK | _BREAK)
_PIECE_BYTES = 4_000_000
_ROW_BYTES = 4096
_RANKING_PARTS = 256


class _Words:
    """The words of a piece of text as numbers, with the language of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array):
        data = lower_ascii(data)
        starts, ends, bounds = words(data, offsets, _WORD)
        coded = slices(data, starts, ends).dictionary_encode()
        self.texts, self.numbers = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        spoken = languages.dictionary_encode()
        self.languages = spoken.dictionary
        self.language = np.repeat(spoken.indices.to_numpy().astype(np.int64), np.diff(bounds))
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        #: Whether the next word belongs to the same part of the same document.
        self.goes_on = np.zeros(len(starts), bool)
        self.goes_on[:-1] = breaks[starts[1:]] == breaks[ends[:-1]]
        self.goes_on[bounds[(bounds > 0)] - 1] = False

    def following(self, steps: int) -> list[np.ndarray]:
        """Numbers of the words up to ``steps`` places on, -1 beyond the end of the part."""
        found, open_ = [], np.ones(len(self.numbers), bool)
        for k in range(1, steps + 1):
            open_ = open_ & np.concatenate([self.goes_on[k - 1 :], np.zeros(k - 1, bool)])[: len(open_)]
            later = np.concatenate([self.numbers[k:], np.full(min(k, len(open_)), -1)])
            found.append(np.where(open_, later, -1))
        return found


def count_words(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``lang, word, n``: occurrences of every word; a null language is ``und``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1), _PIECE_BYTES):
                piece = _Words(data, offsets, batch.column(0).slice(first, end - first))
                size = max(1, len(piece.texts))
                keys, counts = np.unique(piece.language * size + piece.numbers, return_counts=True)
                columns = [piece.languages.take(pa.array(keys // size)), piece.texts.take(pa.array(keys % size)).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=["lang", "word", "n"])

    docs = documents.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), text_column)
    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _spread(counted: DataFrame) -> dict[str, dict[str, int]]:
    """Into how many groups to spread the pointers of each very common word, by language.

    A group gets about a 2,000th of all words, but no more than four million. At
    most half a million words can be that common.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    limit = max(min(total // 2000, 4_000_000), total // 500_000, 1)
    found: dict[str, dict[str, int]] = {}
    for row in counted.where(F.col("n") > limit).collect():
        found.setdefault(row.lang, {})[row.word] = row.n // limit + 1
    return found


def _pointer_rows(piece: _Words, spread: dict[str, dict[str, int]], most_words: int) -> pa.RecordBatch:
    """Weighted pointers with their next words, one row per leading word and group of at most a few KB.

    ``rest`` holds the following words of each pointer with a line feed after each
    word (which no word contains), and ``weights`` their 32-bit weights.
    """
    next_words = piece.following(most_words - 1)
    at = np.flatnonzero(next_words[0] >= 0)
    next_words = [w[at] for w in next_words]
    size = len(piece.texts) + 1
    key = piece.language[at] * size + piece.numbers[at]
    for w in next_words:
        key = np.unique(key, return_inverse=True)[1] * size + w + 1
    _, place, weights = np.unique(key, return_index=True, return_counts=True)
    next_words = [w[place] for w in next_words]
    language, leading = piece.language[at][place], piece.numbers[at][place]

    groups = np.ones((len(piece.languages), size), np.int64)
    for k, name in enumerate(piece.languages.to_pylist()):
        common = spread.get(name)
        if common:
            found = pc.index_in(piece.texts.cast(pa.string()), pa.array(list(common))).fill_null(-1).to_numpy()
            groups[k, :-1] = np.where(found >= 0, np.array([*common.values(), 1])[found], 1)
    n_groups = groups[language, leading]
    codes = np.array([*map(zlib.crc32, piece.texts.to_pylist()), 0], np.uint64)
    mixed = np.zeros(len(leading), np.uint64)
    for w in next_words:
        mixed = mix(mixed + codes[w])
    group = np.where(n_groups > 1, (mixed % n_groups.astype(np.uint64)).astype(np.int64), -1)
    order = np.lexsort([group, leading, language])
    language, leading, group, weights = language[order], leading[order], group[order], weights[order]

    parts = [piece.texts.take(pa.array(w[order], mask=w[order] < 0)).fill_null(b"") for w in next_words]
    rest = pc.binary_join_element_wise(*parts, b"", b"\n")
    if len(rest) == 0:
        borders, chars, content = np.zeros(1, np.int64), np.zeros(1, np.int32), b""
    else:
        chars = np.frombuffer(rest.buffers()[1], np.int32)[: len(rest) + 1]
        content = rest.buffers()[2]
        new = np.ones(len(rest), bool)
        new[1:] = (np.diff(language) != 0) | (np.diff(leading) != 0) | (np.diff(group) != 0)
        in_group = chars[:-1] - np.maximum.accumulate(np.where(new, chars[:-1], 0))
        new[1:] |= np.diff(in_group // _ROW_BYTES) != 0
        borders = np.append(np.flatnonzero(new), len(rest))
    first = borders[:-1]
    columns = [
        piece.languages.take(pa.array(language[first])),
        piece.texts.take(pa.array(leading[first])).cast(pa.string()),
        pa.array(group[first]),
        pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(chars[borders]), pa.py_buffer(content)]),
        pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer((4 * borders).astype(np.int32)), pa.py_buffer(weights.astype(np.uint32))]
        ),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "word", "spread", "rest", "weights"])


def partition_pointers(
    keys: np.ndarray, weights: np.ndarray, group: np.ndarray, whole: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of rows of ``keys``; returns ``(row, depth, weight)`` of each equal partition.

    Rows come sorted by ``group``, which stands for the key before the first
    column. A negative key ends a row. All partitions are split at once, each
    around its own middle row. Those under ``least`` are given up; where a group
    is not ``whole``, only rows with equal keys are sure to be together, so its
    lighter partitions are returned too, except at full depth.
    """
    deepest = keys.shape[1]
    rows, part, depth = np.arange(len(keys)), group, np.zeros(len(keys), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(rows):
        new = np.ones(len(rows), bool)
        new[1:] = np.diff(part) != 0
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        enough = np.add.reduceat(weights[rows], starts) >= np.where(whole[rows[starts]] | (depth[starts] == deepest - 1), least, 1)
        keep = np.repeat(enough, sizes)
        pivots = keys[rows[starts + sizes // 2], depth[starts + sizes // 2]]
        pivot = np.repeat(pivots, sizes)[keep]
        part = np.repeat(np.arange(len(starts)), sizes)[keep]
        rows, depth = rows[keep], depth[keep]
        key = keys[rows, depth]
        same = (key == pivot) & (key >= 0)
        if same.any():
            equal, level = rows[same], depth[same] + 1
            new = np.ones(len(equal), bool)
            new[1:] = np.diff(part[same]) != 0
            starts = np.flatnonzero(new)
            total = np.add.reduceat(weights[equal], starts)
            enough = total >= least
            partial = ~whole[equal[starts]]
            told = enough | (partial & (level[starts] < deepest))
            found.append((equal[starts][told], level[starts][told], total[told]))
            further = (enough & (level[starts] < deepest)) | (partial & (level[starts] + 1 < deepest))
            deeper = np.repeat(further, np.diff(np.append(starts, len(equal))))
            equal, level, equal_part = equal[deeper], level[deeper], part[same][deeper]
        else:
            equal, level, equal_part = rows[:0], depth[:0], part[:0]
        less, greater = (key < pivot) & (key >= 0), key > pivot
        n = len(sizes)
        part = np.concatenate([part[less], equal_part + n, part[greater] + 2 * n])
        rows = np.concatenate([rows[less], equal, rows[greater]])
        depth = np.concatenate([depth[less], level, depth[greater]])
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _count_group_phrases(table: pa.Table, most_words: int, least: int) -> pa.Table:
    """Phrases of two words or more, from all rows of some leading words."""
    table = table.combine_chunks()
    rest, weights = (pa.concat_arrays(table[name].chunks) for name in ("rest", "weights"))
    where = np.frombuffer(rest.buffers()[1], np.int32)[rest.offset : rest.offset + len(rest) + 1]
    data = np.frombuffer(rest.buffers()[2], np.uint8)[where[0] : where[-1]]
    ends = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    borders = pa.py_buffer(ends.astype(np.int32))
    coded = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, borders, pa.py_buffer(data)]).dictionary_encode()
    texts = pc.utf8_slice_codeunits(coded.dictionary.cast(pa.string()), 0, -1)
    number = coded.indices.to_numpy().astype(np.int64)
    number[np.equal(texts.to_numpy(zero_copy_only=False), "")[number]] = -1
    keys = number.reshape(-1, most_words - 1)
    shares = pc.binary_length(weights).to_numpy() // 4
    start = np.frombuffer(weights.buffers()[1], np.int32)[weights.offset]
    weight = np.frombuffer(weights.buffers()[2], np.uint32, len(keys), int(start)).astype(np.int64)

    lead = pa.concat_arrays(table["word"].chunks).dictionary_encode()
    spoken = pa.concat_arrays(table["lang"].chunks).dictionary_encode()
    spread = table["spread"].to_numpy()
    named = [lead.indices.to_numpy(), spoken.indices.to_numpy(), spread]
    new = np.zeros(len(table), np.int64)
    new[1:] = np.any([np.diff(column) != 0 for column in named], axis=0)
    row = np.repeat(np.arange(len(table)), shares)
    found, depth, count = partition_pointers(keys, weight, np.cumsum(new)[row], (spread < 0)[row], least)
    tables = []
    for level in range(1, most_words):
        at = found[depth == level]
        of = pa.array(row[at])
        later = [texts.take(pa.array(keys[at, k])) for k in range(level)]
        phrase = pc.binary_join_element_wise(lead.dictionary.take(lead.indices.take(of)), *later, " ")
        language = spoken.dictionary.take(spoken.indices.take(of))
        size = pa.array(np.full(len(at), level + 1, np.int32))
        tables.append(pa.table([language, phrase, size, pa.array(count[depth == level])], names=["lang", "phrase", "words", "n"]))
    return pa.concat_tables(tables)


def count_phrases(
    documents: DataFrame,
    counted: DataFrame,
    least_count: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases from two to ``most_words`` words that occur ``least_count`` times.

    ``counted`` is the result of :func:`count_words`.
    """
    spread = documents.sparkSession.sparkContext.broadcast(_spread(counted))

    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1), _PIECE_BYTES):
                piece = _Words(data, offsets, batch.column(0).slice(first, end - first))
                if piece.goes_on.any():
                    yield _pointer_rows(piece, spread.value, most_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if len(table) == 0:
                continue
            # The last leading word may go on in the next batch.
            last = [pc.equal(table[name], table[name][-1]) for name in ("lang", "word", "spread")]
            start = pc.index(pc.and_(pc.and_(last[0], last[1]), last[2]), True).as_py()
            held = table.slice(start)
            if start:
                yield from _count_group_phrases(table.slice(0, start), most_words, least_count).to_batches()
        if held is not None:
            yield from _count_group_phrases(held, most_words, least_count).to_batches()

    docs = documents.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), text_column)
    pointers = docs.mapInArrow(point, "lang string, word string, spread long, rest binary, weights binary")
    routed = pointers.repartition("lang", "word", "spread").sortWithinPartitions("lang", "word", "spread")
    found = routed.mapInArrow(count, "lang string, phrase string, words int, n long")
    summed = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= least_count)


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in exact arithmetic."""
    whole = F.lit(1_000_000).cast("decimal(7,0)")
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", whole * (a * a), left * right)


def collocations(
    documents: DataFrame,
    least_count: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    covered_percent: int = COVERED_PERCENT,
    best: int = BEST_PER_LANGUAGE,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    ``n`` all words of the language. A phrase goes if a longer one that contains
    it covers ``covered_percent`` of its occurrences. Null and empty texts have no
    words, a null language is ``und``, repeated rows count each time, and other
    columns are ignored. Ties rank by count, then by the phrase in byte order.
    """
    counted = stored(count_words(documents, text_column, language_column), "phrase-words")
    phrases = stored(count_phrases(documents, counted, least_count, most_words, text_column, language_column), "phrases")
    single = counted.where(F.col("n") >= least_count).select("lang", F.col("word").alias("phrase"), "n")
    known = single.unionByName(phrases.select("lang", "phrase", "n"))

    parts = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        F.concat_ws(" ", F.slice(parts, F.lit(1), F.col("cut"))).alias("first"),
        F.concat_ws(" ", F.slice(parts, F.col("cut") + 1, F.col("words"))).alias("last"),
    )
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "last", "r"), ["lang", "last"])
    weakest = F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("weakest"))

    inner = F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.concat_ws(" ", F.slice(parts, start, size))
        ),
    )
    longer = phrases.where(F.col("words") > 2).select("lang", F.explode(F.flatten(inner)).alias("phrase"), "n")
    covered = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    order = [F.col("weakest.score").desc(), F.col("a").desc(), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))
    best_of_part = left.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    ranked = best_of_part.where(F.col("place") <= best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    )
    total = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= best).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
