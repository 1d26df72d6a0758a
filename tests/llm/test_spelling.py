"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm import spelling
from tessera.llm.spelling import near_in_box, spelling_groups


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(texts, least_letters, least_count, ratio):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def made_up_texts(rng, stems, count):
    """Invented words of few letters, with damaged copies, from very common to rare."""
    texts = [None, "", "  ", "x" * 5000, "x" * 4999 + " " + "x" * 4999 + " " + "x" * 5000]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 60)):
            w = stems[min(int(rng.expovariate(0.05)), len(stems) - 1)]
            for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
                k = rng.randrange(len(w))
                w = w[:k] + rng.choice(["", w[k] + rng.choice("abé"), rng.choice("abÉé")]) + w[k + 1 :]
            words.append(rng.choice([w, w.upper(), w.capitalize()]))
        texts.append(rng.choice([" ", "-", "1", "語"]).join(words))
    return texts


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    stems = ["".join(rng.choice("abcdé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    texts = made_up_texts(rng, stems, 700)
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    want = brute_force(texts, 4, 2, 3)
    assert len(want) > 1000 and len({r[2] for r in want if r[1] and r[1] != r[2]}) > 3
    for box_words in (8000, 40):
        monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
        got = [tuple(r) for r in spelling_groups(df, least_letters=4, ratio=3).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert spelling_groups(df.limit(0)).count() == 0


def test_words_with_equal_letters_are_told_apart():
    words = ["abcabc", "abcacb", "abcbca", "bbcabc", "abéabc", "abèabc"]
    for some in (words, [*words, "abŁabc", "łbcabc"]):
        i, j = near_in_box(words, some)
        got = {(words[a], some[b]) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
        assert got == {(a, b) for a in words for b in some if is_near(a, b)}
