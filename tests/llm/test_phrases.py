"""Phrase counts and ranks against counting in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import phrases
from tessera.llm.phrases import cohesion, collocations, count_words


def brute_force(rows, least, most_words, percent, best):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts, total, found = {}, Counter(), []
    for _, text, lang in rows:
        lang = lang or "und"
        f = counts.setdefault(lang, Counter())
        for part in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall(r"[^ \t]+", part)
            total[lang] += len(w)
            for size in range(1, most_words + 1):
                f.update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covered[p] >= percent * a and covered[p]:
                continue
            cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-cut[0], -a, " ".join(p), cut[2], cut[3]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows(rng):
    """Invented sentences over few words; one word starts a third of all phrases."""
    common = [f"w{k}" for k in range(25)] + ["É", "ñu", "語"]
    rows = [(0, None, "a"), (1, "", None), (2, " . ,", "b"), (3, "lonely", "b"), (4, "Hot " * 3000, "a")]
    for i in range(5, 900):
        text = []
        for _ in range(rng.randint(0, 40)):
            text.append(rng.choice(["Hot", "hot", rng.choice(common), rng.choice(common[:4]), "New York city", "north\tstar"]))
            text.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]))
        rows.append((i, "".join(text), rng.choice(["a", "a", "b", None])))
    return rows


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows(random.Random(4))
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string").withColumn("phrase", F.lit(1)).repartition(4)
    for most_words, best, piece in ((3, 60, 4_000_000), (4, 5000, 3000), (2, 5000, 3000)):
        monkeypatch.setattr(phrases, "_PIECE_BYTES", piece)
        got = [tuple(r) for r in collocations(df, 6, most_words, 50, best).collect()]
        want = brute_force(rows, 6, most_words, 50, best)
        assert len(want) > 100 and sorted(got) == want
    assert collocations(df.limit(0)).count() == 0


def test_words_are_counted_per_language(spark):
    df = spark.createDataFrame([("A b a", "x"), ("a", None), ("a", "x"), (None, "x")], "text string, lang string")
    assert {tuple(r) for r in count_words(df).collect()} == {("x", "a", 3), ("x", "b", 1), ("und", "a", 1)}


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(300):
        left, right = rng.randint(10, 10**13), rng.randint(10, 10**13)
        rows.append((rng.randint(10, min(left, right)), left, right))
    rows += [(10**13, 10**13, 10**13), (10**12 - 1, 10**12, 10**12)]
    df = spark.createDataFrame(rows, "a long, l long, r long")
    got = df.select("a", "l", "r", cohesion(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert all(r.s == 1_000_000 * r.a * r.a // (r.l * r.r) for r in got)
