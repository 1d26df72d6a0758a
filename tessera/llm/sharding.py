"""Deal records out to weighted shards so that few move when the shards change.

Rendezvous hashing: every shard gets a score from the record's key and its own
number, and the highest score wins. A record's shard depends on nothing else,
so a new shard takes records only into itself. All of it is column expressions;
choosing shards needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SHARDS = 24
SLOT_BUCKETS = 256


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard of a key, an int from 0; shard ``i`` gets a share of keys in proportion to ``weights[i]``.

    The key counts as text, so its shard stays when its column changes type. A
    null key has a shard like any other value. A weight of 0 closes a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, one at least positive")
    text = F.coalesce(key.cast("string"), F.lit("\u0000"))

    def score(number: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text, F.lit(number)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(number).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def assign_shards(records: DataFrame, key: str, weights: list[float], column: str = "shard") -> DataFrame:
    """``records`` with their shard in ``column``, which replaces a column of that name."""
    return records.withColumn(column, rendezvous_shard(F.col(key), weights))


def number_slots(sharded: DataFrame, key: str, order: list[str], buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Number the records of each ``shard`` from 0 without a gap, in the column ``slot``.

    A shard is ranked in ``buckets`` parts by a hash of the key, each starting
    where the one before ends, so no task holds a whole shard. ``order`` names
    further columns that settle the order of rows with equal keys.
    """
    part = sharded.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        part.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    rank = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key, *order))
    return (
        part.withColumn("_rank", rank)
        .join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_rank") - 1)
        .drop("_part", "_rank", "_start")
    )


def document_shards_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 24 equal shards, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = assign_shards(docs, "doc_id", [1.0] * SHARDS)
    grown = assign_shards(sharded, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return number_slots(grown, "doc_id", ["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
