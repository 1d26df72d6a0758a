"""Sharding and mixing against their definitions, on rows with nulls, repeats and one large source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources, repeat_documents, source_targets
from tessera.llm.sharding import assign_shards, number_slots


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).withColumn("shard", F.lit("old"))
    weights = [1.0, 2.0, 1.0, 0.0]
    both = assign_shards(assign_shards(keys, "id", weights), "id", [*weights, 1.0], "grown").collect()
    assert all(r.grown in (r.shard, 4) for r in both)
    share = Counter(r.shard for r in both)
    assert share[3] == 0 and 0.47 < share[1] / 20000 < 0.53
    assert 0.17 < sum(r.grown == 4 for r in both) / 20000 < 0.23
    text_key = assign_shards(keys.select(F.col("id").cast("string")), "id", weights).collect()
    assert [r.shard for r in text_key] == [r.shard for r in both]


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 if i % 9 else None, i, "x") for i in range(700)]
    df = assign_shards(spark.createDataFrame(rows, "key int, n int, slot string").repartition(7), "key", [1.0] * 3)
    first = number_slots(df, "key", ["n"], buckets=4).collect()
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 700
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = number_slots(df.repartition(2), "key", ["n"], buckets=4).collect()
    assert sorted((r.n, r.slot) for r in first) == sorted((r.n, r.slot) for r in again)
    with pytest.raises(ValueError):
        assign_shards(df, "key", [])


def shared_out(sizes, weights, share, most):
    """Targets by repeated sharing until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) * share - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 900, "c": 40, "d": 5, None: 70}, {"a": 1000, "b": 1, "": 3}, {"only": 7}, {"a": 0, "b": 8}]
)
def test_targets(spark, sizes):
    rows = [(s, n) for s, n in sizes.items()]
    df = spark.createDataFrame(rows, "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(shared_out(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix(spark):
    texts = [None, "", " \t", "a b c", "d e f", "word " * 500]
    rows = [(i, texts[i % 6], ["a", "b", None][i % 7 % 3], "m", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string, size int")
    mixed = mix_sources(df)
    got = mixed.collect()
    assert len(got) == 3000 and {r.mix.size for r in got} == {0, 3, 2, 500}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.mix.copies <= 2
        taken[r.source] += r.mix.copies * r.mix["size"]
    for r in {(r.source, r.mix.target) for r in got}:
        assert taken[r[0]] == pytest.approx(r[1], rel=0.1)
    copies = Counter(r.doc_id for r in repeat_documents(mixed).collect())
    assert copies == Counter({r.doc_id: r.mix.copies for r in got if r.mix.copies})
    assert repeat_documents(mixed).columns == ["doc_id", "text", "source", "size"]
    assert mix_sources(df.limit(0)).count() == 0
