"""Similarity joins, anchors and name clusters against brute force computed in Python."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.similarity import (
    STRATEGIES,
    _deletion_candidates,
    _segment_candidates,
    assign_anchors,
    distinct_values,
    similar_value_pairs,
    similarity_join,
)
from tessera.plans import similarity as sim
from tessera.sources.tables import read_table


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_pairs(values, t):
    vals = sorted({v for v in values if v is not None})
    out = set()
    for a, b in itertools.combinations(vals, 2):
        if abs(len(a) - len(b)) <= t:
            d = lev(a, b)
            if d <= t:
                out.add((a, b, d))
    return out


def spark_brute_pairs(spark, values, t):
    """All pairs checked by Spark's own levenshtein: an independent reference for larger inputs."""
    df = spark.createDataFrame([(v,) for v in sorted(set(values))], "value string")
    return {tuple(r) for r in similar_value_pairs(df, t, "cartesian").collect()}


# Small invented names with accents, case changes, swaps, spaces, empty strings,
# NULLs and long joined lists, made up for the test.
ODD_NAMES = [
    "Anna", "anna", "Ana", "Anna ", " Anna", "Hanna", "Anan", "", "A", "B", "ab", "ba", None, None,
    "José García", "Jose García", "José Garcia", "Jöse García", "García, José", "Ñandú", "Nandu",
    "Li", "Lu", "Le", "Lee", "Müller", "Mueller", "Muller",
    "Smith, John; Doe, Jane; Roe, Richard; Poe, Edgar Allan; Gray, Thomas; Blake, William",
    "Smith, John; Doe, Jane; Roe, Richard; Poe, Edgar Allan; Gray, Thomas; Blake, Willian",
    "Smith, John; Doe, Jane; Roe, Richard; Poe, Edgar Alan; Gray, Thomas; Blake, William",
    "x" * 70, "x" * 69 + "y", "x" * 71, "y" + "x" * 69,
]


@pytest.mark.parametrize("t", [1, 2, 3])
@pytest.mark.parametrize("strategy", STRATEGIES)
def test_strategies_match_brute_force_on_odd_names(spark, t, strategy):
    if strategy == "deletions" and t == 3:
        pytest.skip("deletion signatures of 80-character strings at t = 3 number about 10^5 per value")
    df = spark.createDataFrame([(i, n) for i, n in enumerate(ODD_NAMES)], "rec_id bigint, name string")
    got = {tuple(r) for r in similar_value_pairs(distinct_values(df, "name"), t, strategy).collect()}
    assert got == brute_pairs(ODD_NAMES, t)


def test_code_points_not_bytes(spark):
    df = spark.createDataFrame([("é",), ("e",), ("😀a",), ("a",)], "name string")
    got = {tuple(r) for r in similarity_join(df, "name", 1).collect()}
    assert ("e", "é", 1) in got and ("a", "😀a", 1) in got


@pytest.mark.parametrize("t", [1, 2])
def test_all_strategies_agree_on_author_names(spark, sf001, t):
    values = distinct_values(read_table(spark, sf001, "author_names"), "name").cache()
    reference = {tuple(r) for r in similar_value_pairs(values, t, "cartesian").collect()}
    assert reference
    for strategy in ("auto", "segments", "anchor"):
        assert {tuple(r) for r in similar_value_pairs(values, t, strategy).collect()} == reference


def test_symmetric_pairs_are_closed_under_swap(spark, sf001):
    rows = {tuple(r) for r in sim.author_near_spellings(spark, sf001).collect()}
    assert rows and all((b, a, d) in rows for a, b, d in rows)
    assert all(a != b for a, b, _ in rows)


def test_record_pairs_count_products(spark, sf001):
    names = read_table(spark, sf001, "author_names")
    got = sim.author_record_pairs(spark, sf001).collect()
    recs = names.where(F.col("name").isNotNull()).collect()
    counts = {}
    for r in recs:
        counts[r["name"]] = counts.get(r["name"], 0) + 1
    pairs = {(a, b) for a, b, _ in spark_brute_pairs(spark, list(counts), 1)}
    assert len(got) == sum(counts[a] * counts[b] for a, b in pairs)
    assert all(r["left_rec_id"] < r["right_rec_id"] and r["distance"] == 1 for r in got)


def test_supplier_pairs_match_brute_force(spark, sf001):
    supp = read_table(spark, sf001, "tpch_supplier").collect()
    expected = {
        (a["s_suppkey"], b["s_suppkey"], a["s_name"], b["s_name"], lev(a["s_name"], b["s_name"]))
        for a in supp
        for b in supp
        if a["s_name"] is not None and b["s_name"] is not None and a["s_name"] != b["s_name"]
        and lev(a["s_name"], b["s_name"]) <= 1
    }
    got = {tuple(r) for r in sim.supplier_name_pairs(spark, sf001).collect()}
    assert got == expected


def test_anchor_assignment_roles(spark, sf001):
    rows = sim.author_anchor_assignment(spark, sf001).collect()
    anchors = {r["anchor"] for r in rows}
    assert len(anchors) == 10
    by_name = {}
    for r in rows:
        by_name.setdefault(r["name"], []).append(r)
    for name, rs in by_name.items():
        homes = [r for r in rs if r["role"] == "home"]
        assert len(homes) == 1
        dists = {a: lev(name, a) for a in anchors}
        best = min(dists.values())
        assert homes[0]["anchor"] == min(a for a, d in dists.items() if d == best)
        expected_outer = {a for a, d in dists.items() if d <= best + 2} - {homes[0]["anchor"]}
        assert {r["anchor"] for r in rs if r["role"] == "outer"} == expected_outer
        assert all(r["distance"] == dists[r["anchor"]] for r in rs)


def test_assign_anchors_fewer_values_than_anchors(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    rows = assign_anchors(df, "name", 10, 1).collect()
    assert {r["anchor"] for r in rows} == {"a", "b"}


def test_name_clusters_match_union_find(spark, sf001):
    names = read_table(spark, sf001, "author_names")
    got = {r["name"]: (r["cluster_id"], r["cluster_size"]) for r in sim.author_name_clusters(spark, sf001).collect()}
    values = sorted({r["name"] for r in names.collect() if r["name"] is not None})
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in spark_brute_pairs(spark, values, 1):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in values:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(members[find(v)]), len(members[find(v)])) for v in values}
    assert got == expected


def test_chain_clusters(spark):
    # a-b and b-c are one edit apart; a-c are two apart.
    df = spark.createDataFrame([("abc",), ("abd",), ("aed",), ("zzzz",)], "name string")
    got = {r["name"]: (r["cluster_id"], r["cluster_size"]) for r in sim.name_clusters(df).collect()}
    assert got == {"abc": ("abc", 3), "abd": ("abc", 3), "aed": ("abc", 3), "zzzz": ("zzzz", 1)}


def test_document_words(spark, sf0001):
    import re

    import duckdb

    docs = read_table(spark, sf0001, "documents").select("text").collect()
    words = set()
    for d in docs:
        if d["text"] is None:
            continue
        for tok in d["text"].split(" "):
            if re.fullmatch(r"[a-z]{4,20}", tok):
                words.add(tok)
    # Words are ASCII, so DuckDB's byte-based levenshtein is exact here.
    con = duckdb.connect()
    con.execute("CREATE TABLE w (v VARCHAR)")
    con.executemany("INSERT INTO w VALUES (?)", [(x,) for x in sorted(words)])
    expected = set(
        con.execute(
            "SELECT a.v, b.v, CAST(levenshtein(a.v, b.v) AS INTEGER) FROM w a, w b "
            "WHERE a.v < b.v AND abs(length(a.v) - length(b.v)) <= 1 AND levenshtein(a.v, b.v) <= 1"
        ).fetchall()
    )
    got = {tuple(r) for r in sim.similar_document_words(spark, sf0001).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("anchors,seed", [(1, 1), (3, 7), (50, 100)])
def test_anchor_strategy_independent_of_anchor_choice(spark, anchors, seed):
    df = spark.createDataFrame([(n,) for n in ODD_NAMES], "name string")
    values = distinct_values(df, "name")
    got = {tuple(r) for r in similar_value_pairs(values, 1, "anchor", anchors=anchors, seed=seed).collect()}
    assert got == brute_pairs(ODD_NAMES, 1)


def test_pairs_survive_repartition(spark, sf001):
    names = read_table(spark, sf001, "author_names")
    a = {tuple(r) for r in similarity_join(names, "name", 1).collect()}
    b = {tuple(r) for r in similarity_join(names.repartition(13, "rec_id"), "name", 1).collect()}
    assert a == b


@pytest.mark.parametrize("t", [1, 2])
def test_pairs_across_the_deletion_cutoff(spark, t):
    from tessera.operators.similarity import deletion_cutoff

    cut = deletion_cutoff(t)
    # Invented strings just below, at and just above the cut-off, one or two edits apart.
    base = "ab" * cut
    values = set()
    for n in range(cut - 2, cut + 3):
        s = base[:n]
        values.update({s, s[:-1], s + "z", "q" + s[1:], s[:3] + s[4:], s[:2] + "zz" + s[4:]})
    df = spark.createDataFrame([(v,) for v in sorted(values)], "value string")
    got = {tuple(r) for r in similar_value_pairs(df, t).collect()}
    assert got == brute_pairs(values, t)


@pytest.mark.parametrize("threshold", [1, 2])
def test_shared_starts_make_few_candidates(spark, threshold):
    # Invented titles that begin alike: without rare pieces, all of them would be compared with each other.
    rng = random.Random(5)
    title = "The collected letters and papers of "
    names = [title + "".join(rng.choice("abcdefghij") for _ in range(30)) for _ in range(2000)]
    sizes = []
    for count in (500, 2000):
        values = spark.createDataFrame([(n,) for n in names[:count]], "value string")
        sizes.append(_segment_candidates(values, threshold, 24).distinct().count())
    assert sizes[1] < 8 * max(sizes[0], 50) and sizes[1] < 2000
    near = [n[:40] + "x" + n[41:] for n in names[:50]] + [n[:20] + n[20 + threshold :] for n in names[50:100]]
    values = spark.createDataFrame([(n,) for n in names + near], "value string")
    got = {tuple(r)[:2] for r in similar_value_pairs(values, threshold).collect()}
    assert got == {tuple(sorted((n, m))) for n, m in zip(names, near)}


@pytest.mark.parametrize("threshold", [1, 2])
def test_signatures_are_not_broadcast(spark, sf001, threshold):
    names = read_table(spark, sf001, "author_names")
    plan = similarity_join(names, "name", threshold)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_signatures_are_read_once(spark):
    values = spark.createDataFrame([("abab",), ("abba",), ("ab",), ("",)], "value string")
    met = _deletion_candidates(values, 2, 24)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    # "abab" without its first two letters is "abab" without its last two: a value doesn't meet itself.
    assert {tuple(r) for r in met.collect()} == {("", "ab"), ("ab", "abab"), ("ab", "abba"), ("abab", "abba")}
