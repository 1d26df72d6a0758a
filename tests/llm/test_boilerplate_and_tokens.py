"""Shared lines against exact counts, token counts against a reference decoder."""

from __future__ import annotations

import random

from tokenizers.models import Unigram

from tessera.llm.boilerplate import remove_boilerplate
from tessera.llm.token_counts import WORD_START, PieceCounter, count_tokens


def test_shared_lines(spark):
    rng = random.Random(2)
    rows = [(0, None, "s1", 1), (1, "", None, 1), (2, "\n\n", "s2", 1)]
    for i in range(3, 900):
        lines = [f"line {k}" + " " * rng.randint(0, 2) for k in range(60) if rng.random() < 0.004 * k]
        rows.append((i, "\n".join([*lines, f"own {i}", ""]), rng.choice([*(f"s{k}" for k in range(40)), None]), 1))
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, line int")
    sites = {}
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).update({site} - {None})
    got = {r.doc_id: r for r in remove_boilerplate(df, least_sites=25).collect()}
    assert len(got) == len(rows) and sum(r.n_removed for r in got.values()) > 500
    for i, text, _, _ in rows:
        if text is None:
            assert got[i].text is None and got[i].n_lines == 0
        else:
            want = [line for line in text.split("\n") if not line.strip() or len(sites[line.strip()]) < 25]
            assert got[i].text == "\n".join(want), i
    assert remove_boilerplate(df.limit(0)).count() == 0


def test_pieces_follow_the_reference_decoder():
    rng = random.Random(7)
    for _ in range(30):
        pieces = {WORD_START} | {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(25)}
        pieces |= {WORD_START + p for p in list(pieces)[:8] if WORD_START not in p}
        # Few different scores, so that ties are common.
        vocabulary = [(p, -float(rng.randint(1, 4))) for p in sorted(pieces)]
        reference = Unigram([("<unk>", 0.0), *vocabulary], 0, False)
        counter = PieceCounter([("<unk>", 0.0), *vocabulary])
        for _ in range(200):
            word = WORD_START + "".join(rng.choice("abcéz") for _ in range(rng.randint(0, 12)))
            assert counter.count(word) == len(reference.tokenize(word)), (word, vocabulary)


def test_counts_whole_texts(spark):
    vocabulary = [(WORD_START, -1.0), ("a", -1.0), ("b", -1.0), (WORD_START + "ab", -1.5)]
    texts = [None, "", " ab  b\n", "ab " * 30000, "ü"]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    got = sorted(tuple(r) for r in count_tokens(df, vocabulary).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (2, 2, 3), (3, 30000, 30000), (4, 1, 2)]
    assert count_tokens(df, []).count() == 5 and count_tokens(df.limit(0), vocabulary).count() == 0
