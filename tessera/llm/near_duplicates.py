"""Group documents whose word shingles overlap by at least a given share.

Candidates come from fast similarity sketches (Dahlgaard, Knudsen and Thorup,
FOCS 2017): shingles are thrown into bins in rounds, later rounds filling only
what earlier ones left empty, so every coordinate gets a value and the share of
equal coordinates concentrates around the similarity. Bands of coordinates find
candidate pairs; every link is then confirmed on the full shingle sets.

Large groups never turn into all their pairs. Documents with equal sets become
one. Each remaining document is first compared with one partner, then with the
most central document of every bucket it shares with another component. Of what
is still apart, only documents that differ from the centre in the same rare
shingles are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.intermediate import stored
from tessera.llm.textbytes import BLANK_SEPARATED, lower_ascii, mix, pieces, word_hashes, words
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

PERCENT = 80
#: A pair at 80 % shares a band with a probability of 1 - (1 - 0.8 ** 8) ** 60, all but 2 in 100,000.
BANDS = 60
BAND_ROWS = 8

_STEP = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents, and where each document's begin."""
    data = lower_ascii(data)
    starts, ends, bounds = words(data, offsets, BLANK_SEPARATED)
    coded = word_hashes(data, starts, ends)
    count = np.diff(bounds)
    joined = np.zeros(max(0, len(coded) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * _STEP + coded[k : k + len(joined)]
    joined = mix(joined)
    size = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    where = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(bounds[:-1] - where[:-1], size) + np.arange(where[-1])
    values = joined[np.minimum(at, len(joined) - 1)] if len(joined) else np.zeros(len(at), np.uint64)
    for row in np.flatnonzero((count > 0) & (count < width)):
        whole = np.uint64(count[row])
        for word in coded[bounds[row] : bounds[row + 1]]:
            whole = (mix(np.array([whole ^ word])) * _STEP)[0]
        values[where[row]] = whole
    for row in np.flatnonzero(size > 1):
        values[where[row] : where[row + 1]].sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    first[where[:-1][size > 0]] = True
    return values[first], np.concatenate([[0], np.cumsum(first)])[where]


def similarity_sketch(values: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """A matrix of ``owners`` rows with ``size`` coordinates; rows of equal sets are equal.

    In round ``r`` below ``size`` every value falls into a random bin; in the
    ``size`` rounds after it, all values fall into one bin each round, so that
    none stays empty. A bin keeps its smallest value, earlier rounds first.
    """
    bins = np.full(owners * size, _EMPTY)
    for round_ in range(2 * size):
        if not len(values):
            break
        drawn = mix(values + np.uint64((round_ + 1) * int(_STEP) % 2**64))
        low = (drawn & np.uint64((1 << 40) - 1)) | np.uint64(round_ << 40)
        bin_ = ((drawn >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        bin_ = bin_.astype(np.int64) if round_ < size else np.int64(round_ - size)
        np.minimum.at(bins, owner * size + bin_, low)
        open_ = (bins.reshape(owners, size) == _EMPTY).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
    return bins.reshape(owners, size)


def _sketches(width: int, bands: int, rows: int):
    """Arrow function: set size, fingerprint and band keys of every text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1)):
                values, where = shingle_sets(data, offsets, width)
                size = np.diff(where)
                some = np.flatnonzero(size)
                if not len(some):
                    continue
                owner = np.repeat(np.arange(len(some)), size[some])
                sketch = similarity_sketch(values, owner, len(some), bands * rows)
                keys = np.zeros((len(some), bands), np.uint64)
                for k in range(rows):
                    keys = keys * _STEP + mix(sketch[:, k::rows])
                keys = mix(keys + np.arange(bands, dtype=np.uint64) * _STEP)
                prints = [np.add.reduceat(mix(values * m), where[some]) for m in (_STEP, np.uint64(1))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(some + first)),
                        pa.array(size[some]),
                        *[pa.array(p.view(np.int64)) for p in prints],
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(some) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))
                        ),
                    ],
                    names=["id", "n", "print_a", "print_b", "bands"],
                )

    return run


def _sets(width: int):
    """Arrow function: the full shingle set of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1)):
                values, where = shingle_sets(data, offsets, width)
                listed = pa.ListArray.from_arrays(pa.array(where, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), listed], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose full sets overlap enough."""
    left = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    enough = both * 100 >= (F.size("a") + F.size("b") - both) * percent
    return pairs.join(left, "u").join(right, "v").where(enough).select("u", "v")


def _pairs_around_centres(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` of different components that may be linked although ``u`` isn't linked to their bucket's centre.

    Seen from the centre ``c``, a document lacks some shingles and adds others.
    With ``load`` = 100 * lacking + percent * added, two documents are linked
    exactly if they have at least (load of both - (100 - percent) * size of c) /
    (100 + percent) of these differences in common, and ``u`` has a load above
    (100 - percent) * size of c. So each needs a certain number of common
    differences, and one of them is among its rarest. Only those are joined.
    """
    own = ["centre", "id"]
    around = apart.select(
        F.col("centre.id").alias("centre"), "id", "component", (F.col("component") != F.col("centre.component")).alias("outside")
    ).where("id != centre")
    middle = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("c"))
    lacking, added = F.array_except("c", "shingles"), F.array_except("shingles", "c")
    differing = stored(
        around.distinct()
        .join(middle, "centre")
        .join(sets, "id")
        .select(
            *own,
            "component",
            "outside",
            (F.size("c").cast("long") * (100 - percent)).alias("free"),
            (F.size(lacking).cast("long") * 100 + F.size(added).cast("long") * percent).alias("load"),
            F.concat(lacking, added).alias("differences"),
        ),
        "near-differences",
    )
    single = differing.select(*own, "outside", F.explode("differences").alias("shingle"))
    known = single.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("n"), F.max("outside").alias("met"))
    common = single.join(known.where("n > 1 and met"), ["centre", "shingle"]).groupBy(*own)
    rarest = common.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))

    least = F.floor((F.col("load") - F.when(F.col("outside"), F.col("free")).otherwise(0)) / (100 + percent)) + 1
    spare = (F.size("common") - least + 1).cast("int")
    tried = stored(
        differing.drop("differences")
        .join(rarest, own)
        .where(spare > 0)
        .withColumn("most", F.size("common").cast("long"))
        .withColumn("shingle", F.explode(F.slice("common", F.lit(1), spare)["shingle"]))
        .drop("common"),
        "near-rarest",
    )
    u, v = tried.where("outside").alias("u"), tried.alias("v")
    once = ~F.col("v.outside") | (F.col("u.id") < F.col("v.id"))
    needed = F.col("u.load") + F.col("v.load") - F.col("u.free")
    enough = F.least("u.most", "v.most") * (100 + percent) >= needed
    same = (F.col("u.centre") == F.col("v.centre")) & (F.col("u.shingle") == F.col("v.shingle"))
    joined = u.join(v, same & (F.col("u.component") != F.col("v.component")) & once & enough)
    return joined.select(F.col("u.id").alias("u"), F.col("v.id").alias("v")).distinct()


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    percent: int = PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` % of their union in common; ``component_id`` is the smallest
    id reachable over links. Words are separated by blanks and compared without
    ASCII case. A text of fewer words is one shingle. Null, empty and blank texts
    have no shingle and stand alone, and so does a document without an id, whose
    ``component_id`` is null. Rows that share an id count as one document.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = T.StructField("id", docs.schema["id"].dataType)
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    hashes = T.ArrayType(T.LongType())

    sketched = stored(
        docs.where("id is not null").mapInArrow(
            _sketches(width, bands, band_rows),
            T.StructType([key, *long("n", "print_a", "print_b"), T.StructField("bands", hashes)]),
        ),
        "near-sketches",
    )
    same = ["n", "print_a", "print_b"]
    classes = sketched.groupBy(*same).agg(F.min("id").alias("one"))
    members = stored(
        sketched.join(classes, same).select("id", "n", "one", F.when(F.col("id") == F.col("one"), F.col("bands")).alias("bands")),
        "near-classes",
    )
    keys = members.where("bands is not null").select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("size"))
    entries = stored(keys.join(shared.where("low != high").drop("high"), "key"), "near-buckets")

    # The document that others were copied from meets more of them than its copies do.
    nodes = stored(entries.groupBy(F.col("id").alias("node")).agg(F.sum("size").alias("met")), "near-nodes")
    met = nodes.select(F.col("node").alias("id"), "met")
    nodes = nodes.select("node")
    sets = stored(
        docs.join(nodes, docs["id"] == nodes["node"], "left_semi")
        .mapInArrow(_sets(width), T.StructType([key, T.StructField("shingles", hashes)]))
        .dropDuplicates(["id"]),
        "near-sets",
    )

    first = entries.groupBy(F.col("id").alias("u")).agg(F.min("low").alias("v")).where("u != v")

    def joined(parts: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """Components after confirming ``pairs``; those found before stand in for the links that made them."""
        links = _confirmed(pairs, sets, percent)
        if parts is not None:
            links = links.unionByName(parts.where("node != component").select(F.col("node").alias("u"), F.col("component").alias("v")))
        return stored(connected_components(nodes, links).select("node", "component"), "near-parts")

    # Buckets that still hold several components: compare with the bucket's best-met document.
    def still_apart(parts: DataFrame) -> DataFrame:
        placed = entries.select("id", "key").join(parts.withColumnRenamed("node", "id"), "id").join(met, "id")
        buckets = placed.groupBy("key").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.max(F.struct("met", "id", "component")).alias("centre"),
        )
        return stored(placed.join(buckets.where("low != high").drop("low", "high"), "key"), "near-open")

    parts = joined(None, first)
    apart = still_apart(parts)
    other = apart.where("component != centre.component")
    parts = joined(parts, other.select(F.col("id").alias("u"), F.col("centre.id").alias("v")).distinct())
    parts = joined(parts, _pairs_around_centres(still_apart(parts), sets, percent))

    parts = parts.withColumnRenamed("node", "one")
    grouped = (
        members.join(parts, "one", "left")
        .groupBy("id")
        .agg(F.max("n").alias("n"), F.min(F.coalesce("component", "one")).alias("component"))
        .withColumnRenamed("id", "_id")
    )
    return docs.join(grouped, docs["id"] == grouped["_id"], "left").select(
        docs["id"].alias(id_column),
        F.coalesce("n", F.lit(0).cast("long")).alias("n_shingles"),
        F.coalesce("component", docs["id"]).alias("component_id"),
    )


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document over pairs of words, and whether it is the one that stays."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), width=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
