"""Remove long passages that occur more than once anywhere in a corpus.

Every byte covered by a string of ``min_bytes`` bytes that also starts at some
other position of the corpus is removed. Sorting every suffix of the corpus
would move each byte's suffix tuple through a sort many times the size of the
input, so only sampled suffixes are compared, in a way that misses nothing:

1. Each window of ``min_bytes`` bytes is named by the smallest hash among the
   shorter strings inside it. Equal windows have equal names, and neighbouring
   windows mostly share theirs, so a text is a short list of runs of windows.
2. Runs whose name occurs once are done: none of their windows repeats.
3. A run whose whole stretch of text occurs again is removed as it is.
4. The remaining runs, at the edges of repeated passages, are compared window
   by window, one run standing for all that are equal.

No step collects the places of one string: names, stretches and windows are
counted by aggregation and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.intermediate import stored
from tessera.llm.textbytes import PrefixHash, mix, pieces
from tessera.sources.tables import read_table

MIN_BYTES = 400


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(min_bytes: int):
    """Arrow function: the runs of equally named windows of each text."""
    inner = max(1, min_bytes * 3 // 4)
    spread = min_bytes - inner + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, offsets in pieces(batch.column(1)):
                long = np.flatnonzero(np.diff(offsets) >= min_bytes)
                if not len(long):
                    continue
                hashes = PrefixHash(data)
                inner_names = mix(hashes.windows(inner))
                names = inner_names
                span = 1
                while span < spread:  # smallest of `spread` neighbours, by doubling
                    step = min(span, spread - span)
                    names = np.minimum(names[:-step], names[step:])
                    span += step
                fresh = np.ones(len(names), bool)
                # A run ends where its smallest string drops out, so no window repeats within a run.
                fresh[1:] = (names[1:] != names[:-1]) | (inner_names[: len(names) - 1] == names[:-1])
                begins, ends = offsets[long], offsets[long + 1] - min_bytes + 1
                fresh[begins] = True
                fresh[ends[ends < len(names)]] = True
                start = np.flatnonzero(fresh)
                end = np.append(start[1:], len(names))
                row = np.searchsorted(begins, start, side="right") - 1
                inside = (row >= 0) & (start < ends[np.maximum(row, 0)])
                start, end, row = start[inside], end[inside], row[inside]
                stretch = mix(hashes.raw(start, end + min_bytes - 1) + (end - start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(long[row] + first)),
                        pa.array(start - begins[row]),
                        pa.array(end - begins[row]),
                        _signed(names[start]),
                        _signed(stretch),
                    ],
                    names=["id", "first", "last", "name", "stretch"],
                )

    return run


def _windows(min_bytes: int):
    """Arrow function: one hash for each window of the listed runs of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed = batch.column(0), batch.column(2)
            for row, end, data, _ in pieces(batch.column(1), max_bytes=1):
                if end - row != 1:
                    raise AssertionError("one text at a time")
                hashes = mix(PrefixHash(data).windows(min_bytes))
                starts = [np.arange(x["first"], min(x["last"], len(hashes))) for x in listed[row].as_py()]
                at = np.concatenate([np.zeros(0, np.int64), *starts])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.full(len(at), row))), pa.array(at), _signed(hashes[at])],
                    names=["id", "first", "window"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: merge the listed stretches of each text and take them out."""
    for batch in batches:
        texts, listed = batch.column(1).cast(pa.binary()), batch.column(2)
        kept, spans = [], []
        for row in range(len(batch)):
            text = texts[row].as_py() or b""
            merged: list[list[int]] = []
            for x in sorted((s["first"], s["last"]) for s in listed[row].as_py() or ()):
                if merged and x[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], x[1])
                else:
                    merged.append(list(x))
            rest, done = [], 0
            for first, last in merged:
                rest.append(text[done:first])
                done = last
            kept.append(b"".join([*rest, text[done:]]))
            spans.append([{"first": a, "last": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t.as_py() or b"") for t in texts], pa.int64()),
                pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ],
            names=["id", "n_bytes", "kept", "removed"],
        )


def remove_repeated_text(
    documents: DataFrame, min_bytes: int = MIN_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document without its repeated passages: id, ``n_bytes``, ``kept`` and ``removed``.

    ``kept`` holds the remaining UTF-8 bytes (binary, since a passage can end
    inside a character), ``removed`` the maximal removed stretches as byte
    positions ``first`` to ``last`` (exclusive). Strings are judged on the input
    as it is; every copy goes, the first one too. Null and empty texts give zero
    bytes. Other columns are ignored. Rows that share an id must share a text;
    such copies repeat each other.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = T.StructField("id", docs.schema["id"].dataType)
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    runs = docs.mapInArrow(_runs(min_bytes), T.StructType([key, *long("first", "last", "name", "stretch")]))

    names = stored(
        runs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
        .where("n > 1")
        .select("name", (F.col("a") != F.col("b")).alias("mixed")),
        "repeat-names",
    )
    again = stored(runs.join(names, "name").select("id", "first", "last", "stretch", "mixed"), "repeat-runs")

    stretches = stored(
        again.where("mixed")
        .groupBy("stretch")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "last")).alias("one")),
        "repeat-stretches",
    )
    edges = stretches.select("one.*").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = stored(
        docs.join(edges, docs["id"].eqNullSafe(edges["id"]))
        .select(docs["id"], "text", "runs")
        .mapInArrow(_windows(min_bytes), T.StructType([key, *long("first", "window")])),
        "repeat-windows",
    )
    twice = windows.groupBy("window").count().where("count > 1").select("window")

    whole = again.where("not mixed").select("id", "first", "last")
    shared = again.where("mixed").join(stretches.where("n > 1").select("stretch"), "stretch").select("id", "first", "last")
    edge = windows.join(twice, "window").select("id", "first", (F.col("first") + 1).alias("last"))
    reach = F.struct("first", (F.col("last") + (min_bytes - 1)).alias("last"))
    spans = stored(
        whole.unionByName(shared).unionByName(edge).groupBy("id").agg(F.collect_list(reach).alias("spans")),
        "repeat-spans",
    )
    span = T.StructType(long("first", "last"))
    schema = T.StructType(
        [key, *long("n_bytes"), T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(span))]
    )
    return (
        docs.join(spans, docs["id"].eqNullSafe(spans["id"]), "left")
        .select(docs["id"], "text", "spans")
        .mapInArrow(_cut, schema)
        .withColumnRenamed("id", id_column)
    )


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes in, bytes and stretches removed, the SHA-256 of what is left, and that text.

    In ``text``, the bytes of a character that a removal cut apart read as U+FFFD;
    the hash covers the exact bytes.
    """
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return remove_repeated_text(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
