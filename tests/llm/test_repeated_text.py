"""Removal of repeated passages against a brute-force search for equal windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tessera.llm.repeated_text import remove_repeated_text, repeated_text_report


def brute(texts, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        hit = bytearray(len(r))
        for i in range(len(r) - size + 1):
            if seen[r[i : i + size]] > 1:
                hit[i : i + size] = b"\1" * size
        out.append(bytes(c for c, h in zip(r, hit) if not h))
    return out


def corpus(seed):
    rng = random.Random(seed)
    letters = "abc dé"
    new = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [new(rng.randint(15, 90)) for _ in range(6)]
    texts = [None, "", "a", "ab" * 60, "x" * 100, new(25)]
    for _ in range(60):
        texts.append("".join(rng.choice([new(rng.randint(0, 40)), rng.choice(passages)]) for _ in range(5)))
    return texts + texts[6:12] + [new(3000)]


@pytest.mark.parametrize("seed,size", [(1, 20), (2, 33), (3, 12)])
def test_equals_brute_force(spark, seed, size):
    texts = corpus(seed)
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_text(df, size).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute(texts, size)):
        assert bytes(got[i].kept) == want, i
        assert got[i].n_bytes - sum(s["last"] - s["first"] for s in got[i].removed) == len(want)


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_text(spark.createDataFrame([], schema), 10).count() == 0
    df = spark.createDataFrame([(None, "0123456789abc"), (7, "x0123456789")], schema)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(df, 10).collect()}
    assert got == {None: b"abc", 7: b"x"}


def test_report_returns_the_remaining_text(spark, tmp_path):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=500))
    # The fourth and fifth text share the first byte of their last character, which goes with the passage.
    other = passage[::-1]
    texts = [f"One {passage}é", f"{passage} two", None, f"{other}é", f"{other}è", "Three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in repeated_text_report(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(6)] == ["One é", " two", "", "\ufffd", "\ufffd", "Three"]
    assert [got[i].n_removed for i in range(6)] == [500, 500, 0, 501, 501, 0]
    assert got[3].kept_sha256 == hashlib.sha256("é".encode()[1:]).hexdigest()
