"""Similarity reports over author names, supplier names and document words.

Each ``(spark, root)`` function reads the stored tables under ``root`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.similarity import (
    assign_anchors,
    distinct_values,
    similar_value_pairs,
    similarity_join,
    similar_rows,
)
from tessera.sources.schemas import NAME_FILE_DDL, ddl_schema
from tessera.sources.storage import cut_lineage, new_work_dir
from tessera.sources.tables import read_name_file, read_table

# Tokens kept as words: 4 to 20 lower-case ASCII letters, nothing else.
WORD_PATTERN = r"\A[a-z]{4,20}\z"


def author_pairs_within_two(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of distinct author names at most two edits apart, each pair once (``left < right``)."""
    names = read_table(spark, root, "author_names")
    return similarity_join(names, "name", 2)


def author_near_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Author names one edit apart in both orientations, for direct look-up of a name's variants."""
    names = read_table(spark, root, "author_names")
    return similarity_join(names, "name", 1, symmetric=True, left_name="name", right_name="similar_name")


def author_record_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of author records (``left_rec_id < right_rec_id``) whose names differ by exactly one edit."""
    names = read_table(spark, root, "author_names")
    return similar_rows(names, "name", "rec_id", 1)


def supplier_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of supplier records whose different names are within one edit, both orientations."""
    supp = read_table(spark, root, "tpch_supplier").select("s_suppkey", "s_name")
    one_way = similar_rows(supp, "s_name", "s_suppkey", 1)
    other_way = one_way.select(
        F.col("right_s_suppkey").alias("left_s_suppkey"),
        F.col("left_s_suppkey").alias("right_s_suppkey"),
        F.col("right_s_name").alias("left_s_name"),
        F.col("left_s_name").alias("right_s_name"),
        "distance",
    )
    both = one_way.unionByName(other_way)
    return both.select(
        F.col("left_s_suppkey").alias("left_suppkey"),
        F.col("right_s_suppkey").alias("right_suppkey"),
        F.col("left_s_name").alias("left_name"),
        F.col("right_s_name").alias("right_name"),
        "distance",
    )


def author_anchor_assignment(spark: SparkSession, root: str, k: int = 10, threshold: int = 1) -> DataFrame:
    """Ten anchor names; each name's nearest anchor (home) and the anchors that could hold its matches (outer)."""
    names = read_table(spark, root, "author_names")
    return assign_anchors(names, "name", k, threshold)


def document_words(documents: DataFrame) -> DataFrame:
    """Distinct words of the documents: tokens split on single spaces that are 4-20 lower-case ASCII letters."""
    tokens = documents.where(F.col("text").isNotNull()).select(F.explode(F.split("text", " ")).alias("value"))
    return tokens.where(F.col("value").rlike(WORD_PATTERN)).distinct()


def similar_document_words(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct document words one edit apart (``left_word < right_word``)."""
    words = document_words(read_table(spark, root, "documents"))
    pairs = similar_value_pairs(words, 1)
    return pairs.select(
        F.col("left").alias("left_word"), F.col("right").alias("right_word"), F.col("distance").cast("int")
    )


def name_clusters(names: DataFrame, column: str = "name", threshold: int = 1) -> DataFrame:
    """Cluster names linked by chains of near matches: ``name, cluster_id, cluster_size``.

    ``cluster_id`` is the smallest name of the cluster in code-point order.
    """
    values = distinct_values(names, column)
    pairs = similar_value_pairs(values, threshold)
    comps = connected_components(
        values.select(F.col("value").alias("node")),
        pairs.select(F.col("left").alias("u"), F.col("right").alias("v")),
    )
    return comps.select(
        F.col("node").alias("name"), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def author_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Author names grouped into clusters of spelling variants (links of one edit, chained)."""
    return name_clusters(read_table(spark, root, "author_names"))


def similarity_join_job(spark: SparkSession, input_path: str, threshold: int, output_path: str) -> DataFrame:
    """Read a one-column name file (no header), write every pair of distinct names within ``threshold``.

    Writes ``left_name, right_name, distance`` as Parquet to ``output_path``
    and returns the written table.
    """
    if int(threshold) != threshold or threshold < 0:
        raise ValueError("threshold must be a non-negative integer")
    names = read_name_file(spark, input_path)
    expected = ddl_schema(NAME_FILE_DDL)
    if [f.name for f in names.schema.fields] != [f.name for f in expected.fields]:
        raise ValueError(f"unexpected name file schema {names.schema.simpleString()}")
    pairs = similarity_join(names, "name", int(threshold))
    pairs.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def correct_names(names: DataFrame, column: str = "name", threshold: int = 1) -> tuple[DataFrame, DataFrame]:
    """Replace each name by its most common near name, if that is more common: ``(records, replacements)``.

    ``records`` are the rows of ``names`` with ``corrected_name`` and ``support``, how
    often the corrected name occurs as stored. Of near names that occur equally
    often the first in code-point order wins. Corrections look at stored names
    only, so they don't chain. Null and empty names stay and replace nothing.
    ``replacements`` lists each replaced name once, with both counts.
    """
    count = names.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("own")).agg(F.count(F.lit(1)).alias("own_support"))
    count = cut_lineage(count)
    near = similarity_join(count.where("own != ''"), "own", threshold, symmetric=True, left_name="own", right_name="near")
    found = near.join(count.select(F.col("own").alias("near"), F.col("own_support").alias("near_support")), "near")
    best = found.groupBy("own").agg(F.min(F.struct((-F.col("near_support")).alias("n"), F.col("near").alias("name"))).alias("best"))
    judged = count.join(best, "own", "left").select("own", "own_support", "best.name", (-F.col("best.n")).alias("name_support"))
    # Both results need the near names, which are costly to find.
    judged = cut_lineage(judged)
    better = F.col("name_support") > F.col("own_support")
    replacements = judged.where(better).select(
        F.col("own").alias(column), F.col("own_support").alias("support"), F.col("name").alias("corrected_name"),
        F.col("name_support").alias("corrected_support"),
    )
    choice = judged.select(
        F.col("own").alias("_own"),
        F.when(better, F.col("name")).otherwise(F.col("own")).alias("corrected_name"),
        F.when(better, F.col("name_support")).otherwise(F.col("own_support")).alias("support"),
    )
    return names.join(choice, names[column] == choice["_own"], "left").drop("_own"), replacements


def author_correction(spark: SparkSession, root: str) -> DataFrame:
    """Correct likely misspellings of author names; writes the records and the list of replacements."""
    work = new_work_dir(spark, "author-correction")
    records, replacements = correct_names(read_table(spark, root, "author_names"))
    records.select("rec_id", "name", "corrected_name", "support").write.parquet(f"{work}/records")
    replacements.write.parquet(f"{work}/replacements")
    return spark.read.parquet(f"{work}/records")
