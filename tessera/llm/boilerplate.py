"""Remove lines that many sites share, such as menus, notices and licence lines.

How many distinct sites carry a line is estimated with a HyperLogLog sketch for
each line hash. Sketches merge in the aggregation, so a line that stands in every
document still costs one small sketch per task. Only lines whose estimate lies
near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.intermediate import stored
from tessera.sources.tables import read_table

LEAST_SITES = 10
SKETCH_BITS = 12
#: Estimates this close to the limit, relative to it, are counted exactly: six standard errors at 12 bits.
NEAR = 0.1


def _line_hash(line: Column) -> Column:
    """Hash of a line without the blanks around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\f\x0b"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The hashes in ``line`` that occur with at least ``least_sites`` different values of ``site``."""
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= least_sites * (1 - NEAR) - 1),
        "line-spread",
    )
    sure = F.col("sites") > least_sites * (1 + NEAR) + 1
    near = lines.join(spread.where(~sure).select("line"), "line").distinct()
    exact = near.groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= least_sites)
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def remove_boilerplate(
    documents: DataFrame,
    least_sites: int = LEAST_SITES,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Id, ``n_lines``, ``n_removed`` and the ``text`` left of every document.

    Lines end at a line feed and are compared without the blanks around them.
    Blank lines stay, and so does a null text. A missing site counts as no site.
    Other columns are ignored. Rows with equal ids lose the same lines.
    """
    docs = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(site_column).cast("string").alias("site")
    )
    lines = docs.select("id", "site", F.explode(F.transform(F.split("text", "\n"), _line_hash)).alias("line"))
    lines = lines.where("line is not null")
    common = stored(widespread_lines(lines.select("line", "site"), least_sites), "common-lines")
    hits = lines.join(common, "line").groupBy("id").agg(F.collect_set("line").alias("common"))
    hits = hits.withColumnRenamed("id", "_id")
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", _line_hash(line)), F.lit(False)))
    return (
        docs.join(hits, docs["id"].eqNullSafe(hits["_id"]), "left")
        .select("id", F.split("text", "\n").alias("lines"), "common")
        .withColumn("kept", kept)
        .select(
            F.col("id").alias(id_column),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
            F.array_join("kept", "\n").alias("text"),
        )
    )


def boilerplate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, root, "documents"))
