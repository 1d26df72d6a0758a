"""Mix document sources to target weights by repeating or thinning out documents.

Words are summed per source, targets follow from the weights, and each document
is emitted ``floor(rate)`` times plus once more with the probability of the
remaining fraction, drawn from a hash of its id. Runs therefore agree, and a
source of any size is handled row by row. All of it is DataFrame operations; the
only rows that meet in one task are the totals, one per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.intermediate import stored
from tessera.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Up to this many sources, their totals go to every task, so that no text is shuffled.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` times the size of all. No target exceeds ``most_copies``
    times its source; what that cuts off is shared again by weight among the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limited = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # Sources fill up in the order of limit to weight. The first that the level
    # of the rest does not fill sets the level for itself and all after it.
    by_limit = Window.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(
        F.sum("most").over(earlier), F.lit(0.0)
    )
    levels = limited.select(
        "*", (left / F.sum("weight").over(later)).alias("level"), F.row_number().over(by_limit).alias("place")
    )
    open_ = F.col("level") <= F.col("most") / F.col("weight")
    level = F.min(F.when(open_, F.struct("place", "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("common", level).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``documents`` with a struct ``mix`` of ``size, source_size, target, copies``.

    ``copies`` says how often the mix takes the document. Documents of a source
    without a single word are taken once. Rows with equal ids draw alike. A
    column named ``mix`` is replaced.
    """
    size = word_count(F.col(text_column))
    sizes = documents.select(F.col(source_column).alias("source"), size.alias("size"))
    found = stored(source_targets(sizes, weights, total_share, most_copies), "source-targets")
    total = F.struct(F.col("source").alias("name"), "source_size", "target").alias("mix")
    totals = found.select(total)
    if found.count() <= BROADCAST_SOURCES:
        totals = F.broadcast(totals)
    sized = documents.drop("mix")
    own, target = F.col("mix.source_size"), F.col("mix.target")
    rate = F.when(own > 0, target / own).otherwise(F.lit(1.0))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")
    joined = sized.join(totals, sized[source_column].eqNullSafe(totals["mix"]["name"]))
    mix = F.struct(size.alias("size"), own.alias("source_size"), target.alias("target"), copies.alias("copies"))
    return joined.withColumn("mix", mix)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of :func:`mix_sources` as often as its ``copies`` say."""
    columns = [c for c in mixed.columns if c != "mix"]
    copies = F.col("mix")["copies"]
    return mixed.where(copies > 0).select(*columns, F.explode(F.sequence(F.lit(1), copies)).alias("mix")).drop("mix")


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"),
    )
