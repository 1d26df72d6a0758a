"""Token ids of a corpus as equal-length sequences in Arrow files that training jobs map into memory.

Documents are sorted by id and encoded one after another, each with an end id
behind it. The ids are cut into sequences of one length, whatever the document
borders, and written as fixed-size lists together with a mask of one bit an id,
false for the filling after a file's last id. Any sequence of a file is therefore
found by its number, without reading or copying the ones before.

One task writes one file as a stream. Only files named in the returned list
count, so a task that ran twice leaves at most an unused file behind.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tessera.llm.intermediate import stored
from tessera.llm.textbytes import BLANK_SEPARATED, pieces, ragged, words
from tessera.sources.storage import new_work_dir
from tessera.sources.tables import read_table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 0
_REMEMBERED_BYTES = 160_000_000
_PIECE_BYTES = 8_000_000


def _after_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is white space outside ASCII."""
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    general = (second == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
    return (
        ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
        | ((third == 0xE1) & (second == 0x9A) & (last == 0x80))
        | ((third == 0xE2) & (general | ((second == 0x81) & (last == 0x9F))))
        | ((third == 0xE3) & (second == 0x80) & (last == 0x80))
    )


class TextEncoder:
    """Ids of whole texts, with the pieces between blanks encoded once and remembered.

    A byte-level tokenizer without prefix or normaliser never joins a character
    with a blank after it, so a text may be cut there. Other tokenizers get the
    texts whole. The strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and all(token["special"] for token in parts.get("added_tokens", []))
        )
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, self.id_type)
        self.starts = array("q", [0])
        self.used_bytes = 0

    def _learn(self, texts: list[str]) -> None:
        for first in range(0, len(texts), 10_000):
            part = texts[first : first + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            start = self.starts[-1]
            ends = start + np.cumsum(list(map(len, found)))
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[start : ends[-1]] = np.fromiter(chain.from_iterable(found), self.id_type, ends[-1] - start)
            self.known.update(zip(part, count(len(self.known))))
            self.starts.extend(ends.tolist())
            self.used_bytes += sum(map(len, part)) + 200 * len(part)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]`` in a row, and their number in each text."""
        if len(data) == 0:
            return np.zeros(0, self.id_type), np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        if self.by_word:
            _, ends, _ = words(data, offsets, BLANK_SEPARATED)
            cut[ends[~_after_wide_space(data, ends)]] = True
        cuts = np.flatnonzero(cut)
        borders = pa.py_buffer(cuts.astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, borders, pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        texts = coded.dictionary.to_pylist()
        if self.used_bytes > _REMEMBERED_BYTES:
            self._forget()
        place = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(place < 0)
        place[new] = np.arange(len(self.known), len(self.known) + len(new))
        self._learn([texts[k] for k in new.tolist()])
        place = place[coded.indices.to_numpy()]
        starts = np.frombuffer(self.starts, np.int64).copy()
        lengths = starts[place + 1] - starts[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ragged(self.ids, starts[place], lengths), np.diff(before[np.searchsorted(cuts, offsets)])


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The worker process's encoder, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


class SequenceWriter:
    """One Arrow file of sequences with their masks, and the documents that end in each with the place of their last id."""

    def __init__(self, sink, id_type: np.dtype, document_type: pa.DataType, length: int):
        self.length = length
        self.tokens, self.ends = np.zeros(0, id_type), np.zeros(0, np.int64)
        self.documents = pa.array([], document_type)
        self.n_tokens = self.n_documents = 0
        self.schema = pa.schema(
            [
                ("tokens", pa.list_(pa.from_numpy_dtype(id_type), length)),
                ("mask", pa.list_(pa.bool_(), length)),
                ("documents", pa.list_(document_type)),
                ("ends", pa.list_(pa.int32())),
            ]
        )
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, tokens: np.ndarray, ends: np.ndarray, documents: pa.Array) -> None:
        """Append whole documents; ``ends`` are the places of their last ids in ``tokens``."""
        self.n_tokens += len(tokens)
        self.n_documents += len(documents)
        self.ends = np.concatenate([self.ends, len(self.tokens) + ends])
        self.tokens = np.concatenate([self.tokens, tokens])
        self.documents = pa.concat_arrays([self.documents, documents])
        step = self.length * SEQUENCES_PER_BATCH
        full = len(self.tokens) // step * step
        for first in range(0, full, step):
            self._write(self.tokens[first : first + step], step)
        self.tokens = self.tokens[full:]

    def _write(self, tokens: np.ndarray, filled: int) -> None:
        borders = np.searchsorted(self.ends, np.arange(0, len(tokens) + 1, self.length)).astype(np.int32)
        here = int(borders[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < filled), self.length),
            pa.ListArray.from_arrays(pa.array(borders), self.documents.slice(0, here)),
            pa.ListArray.from_arrays(pa.array(borders), pa.array((self.ends[:here] % self.length).astype(np.int32))),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.documents, self.ends = self.documents.slice(here), self.ends[here:] - len(tokens)

    def close(self) -> None:
        if len(self.tokens):
            self._write(np.pad(self.tokens, (0, -len(self.tokens) % self.length)), len(self.tokens))
        self.file.close()


def write_token_files(
    documents: DataFrame,
    definition: str,
    path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode all texts and write their ids to Arrow files under ``path``; one row per file.

    ``definition`` is the JSON text of a tokenizer. The rows hold ``part`` (the
    order of the files), ``file``, ``n_tokens`` and ``n_documents``. Null and
    empty texts have only the end id. Ids may be null, which sorts first, and
    repeat; equal ids are ordered by a hash of their text. Other columns are
    ignored, and an empty table makes no file.
    """
    spark = documents.sparkSession
    row = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = row.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    shared = spark.sparkContext.broadcast(definition)
    document_type = to_arrow_type(row.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        writer = None
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1), _PIECE_BYTES):
                ids, sizes = encoder.encode(data, offsets)
                ends = np.cumsum(sizes + 1) - 1
                inside = np.ones(len(ids) + len(sizes), bool)
                inside[ends] = False
                tokens = np.full(len(inside), end_id, encoder.id_type)
                tokens[inside] = ids
                if writer is None:
                    store, folder = pyarrow.fs.FileSystem.from_uri(path)
                    store.create_dir(folder, recursive=True)
                    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
                    sink = store.open_output_stream(f"{folder}/{name}")
                    writer = SequenceWriter(sink, encoder.id_type, document_type, length)
                writer.add(tokens, ends, batch.column(0).slice(first, end - first).cast(document_type))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [name], "n_tokens": [writer.n_tokens], "n_documents": [writer.n_documents]}
            )

    return stored(ordered.select("id", "text").mapInArrow(run, "part long, file string, n_tokens long, n_documents long"), "token-files")


class TokenFile:
    """Random access to the sequences of one file, as views of the mapped file."""

    def __init__(self, uri: str):
        store, place = pyarrow.fs.FileSystem.from_uri(uri)
        local = isinstance(store, pyarrow.fs.LocalFileSystem)
        self.source = pa.memory_map(place) if local else store.open_input_file(place)
        self.reader = pa.ipc.open_file(self.source)

    def batches(self) -> Iterator[tuple[np.ndarray, pa.BooleanArray, pa.Array, np.ndarray]]:
        """``(tokens, mask, documents, ends)`` of each batch, one after another; ``ends`` are places in ``tokens``."""
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            tokens, mask, documents, ends = (column.flatten() for column in batch.columns)
            sequence = np.repeat(np.arange(len(batch)), np.diff(batch.column(3).offsets.to_numpy()))
            places = sequence * batch.schema.field("tokens").type.list_size + ends.to_numpy()
            yield tokens.to_numpy(zero_copy_only=True), mask, documents, places

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of one sequence."""
        batch = self.reader.get_batch(number // SEQUENCES_PER_BATCH).slice(number % SEQUENCES_PER_BATCH, 1)
        return batch.column(0).flatten().to_numpy(zero_copy_only=True), batch.column(1).flatten()


def read_token_documents(files: DataFrame, path: str, id_type: T.DataType | None = None) -> DataFrame:
    """What the files of :func:`write_token_files` hold, one row per document.

    ``doc_id``; ``start``, the number of ids of all documents before it;
    ``n_tokens`` with the end id; ``ids_crc32`` over the ids as little-endian
    32-bit numbers. Only the list of files, one row each, passes the driver.
    """
    spark = files.sparkSession
    listed = files.orderBy("part").collect()
    starts = np.cumsum([0, *(r.n_tokens for r in listed)]).tolist()
    jobs = spark.createDataFrame([(r.file, s) for r, s in zip(listed, starts, strict=False)], "file string, start long")
    document = T.StructField("doc_id", id_type or T.LongType())
    schema = T.StructType([document, *[T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32")]])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                start, size, crc = job["start"], 0, 0
                for tokens, mask, documents, ends in TokenFile(f"{path}/{job['file']}").batches():
                    ids = tokens.astype("<u4")
                    rows, first = [], 0
                    for last in (ends + 1).tolist():
                        size += last - first
                        rows.append((start, size, zlib.crc32(ids[first:last], crc)))
                        start, size, crc, first = start + size, 0, 0, last
                    rest = mask.true_count - first
                    size, crc = size + rest, zlib.crc32(ids[first : first + rest], crc)
                    if rows:
                        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                        yield pa.RecordBatch.from_arrays([documents, *columns], names=names)

    return jobs.repartition(max(1, len(listed))).mapInArrow(run, schema)


def token_file_report(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what they hold per document.

    The tokenizer is a JSON file, by default that in the folder ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = new_work_dir(spark, "token-sequences")
    if "://" not in path and not path.startswith("file:"):
        path = f"file://{path}"
    return read_token_documents(write_token_files(read_table(spark, root, "documents"), definition, path), path)
