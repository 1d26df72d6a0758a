"""The corpus pipeline from end to end, on real tables and on odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stages(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root).cache()
        assert out.columns[: len(docs.columns)] == docs.columns, name
        assert out.join(docs.select("doc_id").distinct(), "doc_id", "left_anti").count() == 0
        sizes.append(out.count())
        docs = out
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.agg(F.min("shard"), F.max("shard")).first()[:] == (0, 23)


def test_run_equals_stages(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"] and out.count() > 50


def test_empty_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0


def test_given_columns_and_odd_rows_survive(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(60).drop("n_chars")
    extra = {c: F.lit(c) for c in ("n_words", "items", "hits", "_size", "_source", "_toxicity", "mix", "toxicity", "rows")}
    odd = spark.createDataFrame(
        [(-1, None, "en", None), (-2, "", "en", "s"), (-3, "word " * 200_000, None, "s"), (None, None, None, None)], docs.schema
    )
    once = docs.unionAll(odd).withColumns(extra)
    docs = once.unionAll(once)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        assert docs.where(" or ".join(f"`{c}` is null or `{c}` != '{c}'" for c in extra)).isEmpty(), name
        counts.append(docs.where("doc_id = -1").count())
    assert counts[:3] == [2, 1, 1]
