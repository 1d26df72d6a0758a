"""From raw documents to a training corpus in shards: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on,
with the columns it was given; the last one adds the shard. ``root`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import cut_benchmark_text, find_benchmark_text
from tessera.llm.intermediate import stored
from tessera.llm.mixing import mix_sources, repeat_documents
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.sharding import SHARDS, assign_shards
from tessera.llm.toxicity import learn_toxicity, score_toxicity
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; texts without words stay."""
    model = learn_toxicity(docs, read_table(spark, root, "labels"))
    score = "toxicity" + "_" * max(map(len, docs.columns))
    return score_toxicity(docs, model, column=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one of equal rows.

    Documents without words or without an id stay. Rows that share an id but differ
    belong to one document and stay or go together.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Only rows whose id occurs again are compared as a whole.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates()).select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take benchmark passages out of the texts; a document that held nothing else goes.

    ``n_chars`` follows the text where there is such a column. Null and empty texts
    stay as they are.
    """
    # The search adds columns of its own, so those of the documents take other names meanwhile.
    names = {c: c if c == "text" else f"own_{c}" for c in docs.columns}
    found = cut_benchmark_text(find_benchmark_text(docs.toDF(*names.values()), read_table(spark, root, "benchmark")))
    hit = F.size("hits") > 0
    left = found.where(~hit | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    if "n_chars" in names:
        left = left.withColumn("own_n_chars", F.when(hit, F.length("text")).otherwise(F.col("own_n_chars")))
    return left.select(*[F.col(names[c]).cast(t).alias(c) for c, t in docs.dtypes])


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target; a null source is one of them."""
    own = "own_mix" + "_" * max(map(len, docs.columns))
    mixed = repeat_documents(mix_sources(docs.withColumnRenamed("mix", own)))
    return mixed.withColumnRenamed(own, "mix").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the ``shard`` of every document."""
    return assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
