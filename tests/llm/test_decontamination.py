"""Benchmark passages in texts, against a search of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm.decontamination import cut_benchmark_text, find_benchmark_text
from tessera.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def brute(text, items, window):
    words = split(text)
    hit, found = set(), set()
    for name, item in items:
        own = split(item)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[k : k + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_index_finds_every_phrase(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, 4, 400)
    phrases = rng.integers(1, 5, (60, 4))
    lengths = rng.integers(1, 5, 60)
    got = sorted(zip(*(x.tolist() for x in FMIndex(text).search(phrases, lengths)), strict=True))
    want = [
        (p, at)
        for p in range(60)
        for at in range(len(text) - lengths[p] + 1)
        if (text[at : at + lengths[p]] == phrases[p, : lengths[p]]).all()
    ]
    assert got == want


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_equals_brute_force(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["the", "Über", "naïve", "x1", "42", "of", "And", "zeta", "rho", "b"]
    new = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, new(rng.randint(5, 9))) for i in range(12)] + [(12, "rho, rho"), (13, None), (14, "--"), (15, "")]
    texts = [None, "", "...", "rho RHO rho", new(4000)]
    texts += [f"{new(rng.randint(0, 9))}\n{rng.choice(items[:12])[1].upper()}! {new(5)}" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_text(docs.repartition(3), bench, window=5, block_bytes=block_bytes)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        # The upper-cased copies change the case of non-ASCII letters, which then differ.
        hits = sum(s["last"] - s["first"] for s in got[i].hits)
        assert (got[i].n_words, hits, got[i]["items"]) == brute(text, items, 5), i
    cut = {r.doc_id: r.text for r in cut_benchmark_text(found).collect()}
    assert cut[3] == "" and cut[0] is None and cut[2] == "..."


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits) for r in find_benchmark_text(docs, bench).collect()] == [(3, [])]
    assert find_benchmark_text(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_cut_leaves_the_text_around_passages(spark):
    docs = spark.createDataFrame(
        [(1, "Été – one two three, ß one two three!"), (2, "one two three é"), (3, "é one two"), (4, None), (5, "one two three")],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame([("x", "one two three")], "item_id string, text string")
    cut = cut_benchmark_text(find_benchmark_text(docs, bench))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Été – , ß !", 2: " é", 3: "é one two", 4: None, 5: ""}


def test_search_and_cut_take_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    bench = spark.createDataFrame([("x", "one two")], "item_id string, text string")
    plan = cut_benchmark_text(find_benchmark_text(docs, bench))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
