"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm.near_duplicates import near_duplicate_groups, similarity_sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute(texts, width):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("width", [2, 5])
def test_equals_brute_force(spark, width):
    rng = random.Random(width)
    new = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzäöü") * rng.randint(1, 9) for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A  b\tc d", "x " * 4000]
    for _ in range(12):  # groups whose members drift away from the first one
        base = new(rng.randint(12, 120))
        for _ in range(rng.randint(1, 25)):
            base = list(base)
            base[rng.randrange(len(base))] = new(1)[0]
            texts.append(" ".join(base))
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df.repartition(6), width).collect()}
    want = dict(enumerate(brute(texts, width)))
    assert got == want


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for common, only in ((900, 50), (40, 5), (8, 1)):
        a, b = pool[: common + only], np.concatenate([pool[:common], pool[common + only : common + 2 * only]])
        owner = np.repeat([0, 1], [len(a), len(b)])
        sketch = similarity_sketch(np.concatenate([a, b]), owner, 2, 512)
        assert abs((sketch[0] == sketch[1]).mean() - common / (common + 2 * only)) < 0.09


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (9, "a b c")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (5, 5), (5, 5), (9, 5)]
