"""Token files against the tokenizer itself, and random access to their sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_files import TextEncoder, TokenFile, read_token_documents, write_token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cut_texts_encode_like_whole_ones(definition):
    rng = random.Random(3)
    marks = [" ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\x85", "\x1c", "'s", "'ll", "é", "”", "語", "12", "a", "Word", "!?", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(coded), np.uint8)
    encoder = TextEncoder(definition)
    assert encoder.by_word
    ids, sizes = encoder.encode(data, np.cumsum([0, *map(len, coded)]))
    encode = plain(definition)
    want = [encode(t) for t in texts]
    assert sizes.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_files_hold_every_document_in_order(spark, scratch_dir, definition):
    rng = random.Random(5)
    texts = {None: "no id", 3: None, 4: "", 5: "  \n", 6: "word " * 40_000, 7: "x" * 20_000}
    texts |= {i: " ".join(rng.choice(["the", "cat", "sat!", "où"]) for _ in range(rng.randint(0, 90))) for i in range(8, 700)}
    rows = [(i, t, "s", 1) for i, t in texts.items()] + [(8, "another text", "s", 1), (9, texts[9], "s", 1)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, part string, tie int").repartition(5)
    path = f"file://{scratch_dir}/tokens"
    files = write_token_files(df, definition, path, length=64)
    got = sorted(read_token_documents(files, path).collect(), key=lambda r: r.start)
    encode = plain(definition)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted((str(r[0]), len(encode(r[1])) + 1, zlib.crc32(np.array([*encode(r[1]), 0], "<u4"))) for r in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == want

    listed = files.orderBy("part").collect()
    assert sum(f.n_documents for f in listed) == len(rows)
    file = TokenFile(f"{path}/{listed[0].file}")
    parts = list(file.batches())
    whole = np.concatenate([tokens for tokens, _, _, _ in parts]).reshape(-1, 64)
    masks = np.concatenate([mask.to_numpy(zero_copy_only=False) for _, mask, _, _ in parts]).reshape(-1, 64)
    assert np.count_nonzero(masks) == listed[0].n_tokens
    assert sum(len(ends) for _, _, _, ends in parts) == listed[0].n_documents
    for k in (0, len(whole) // 2, len(whole) - 1):
        tokens, mask = file.sequence(k)
        assert (tokens == whole[k]).all() and mask.to_pylist() == masks[k].tolist() and not tokens.flags.owndata


def test_empty_table_makes_no_file(spark, scratch_dir, definition):
    df = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(df, definition, f"file://{scratch_dir}/none")
    assert files.count() == 0 and read_token_documents(files, f"file://{scratch_dir}/none").count() == 0
