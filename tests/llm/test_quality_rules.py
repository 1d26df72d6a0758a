"""Counts of the quality rules against their definitions, and what the rules keep."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.quality_rules import apply_quality_rules, ngram_ratios, quality_rules_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts(spark):
    rng = random.Random(8)
    new = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n))
    texts = [None, "", "\n \n", "é\x85ß x", "a " * 9, "a b " * 30, "<b>\n<b>\r\n\n#a\n#a\n#a", new(19), new(20), new(6000)]
    for _ in range(60):
        part = new(rng.randint(6, 14))
        texts.append("\n".join(rng.choice([part, new(rng.randint(1, 30))]) for _ in range(rng.randint(1, 8))))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    got = {r.doc_id: r for r in apply_quality_rules(df, ngram_ratios(df, buckets=50)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == counts(text), (i, text)
        assert not (got[i].kept and got[i].base_failed)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id int, text string")
    assert ngram_ratios(df, buckets=5) == pytest.approx([0] * 5)
    assert apply_quality_rules(df, [0.0] * 5).count() == 0


def test_keeps_good_texts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality_rules_report(spark, root).join(labels, "doc_id").collect()
    rows = [r for r in rows if not r.base_failed]
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.995
    assert sum(poor) / len(poor) < 0.4
