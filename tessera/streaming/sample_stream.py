"""A stratified sample kept up to date while rows arrive as a stream.

Every received row draws a random key, and each stratum keeps the rows with the
smallest keys. Keys of old and new rows are alike, so the sample of a longer
stream follows from the stored sample and the new batch alone, and every row of
a stratum is equally likely to be in it, early or late.

The sample is a :class:`~tessera.sources.storage.VersionedTable` that records the
last batch folded in. A batch replayed after a failure is skipped, so a stop and
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sampling import SAMPLE_ROWS, STRATUM_ROWS, WEIGHT
from tessera.sources.storage import VersionedTable

DRAW = "_draw"


def _smallest_draws(rows: DataFrame, strata: Sequence[str], size: int) -> DataFrame:
    """The ``size`` rows with the smallest keys per stratum; Spark cuts each partition down before the shuffle."""
    order = Window.partitionBy(*strata).orderBy(DRAW)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")


def fold_sample_batch(
    table: VersionedTable, batch: DataFrame, batch_id: int, strata: Sequence[str], size: int, seed: int = 100
) -> None:
    """Fold one batch into the stored sample unless it was folded in before."""
    spark = batch.sparkSession
    last = table.latest(spark)
    if last is not None and int(last["batch_id"]) >= batch_id:
        return
    received = batch.groupBy(*strata).agg(F.count(F.lit(1)).alias(STRATUM_ROWS))
    drawn = _smallest_draws(batch.withColumn(DRAW, F.rand(seed + batch_id)), strata, size)
    stored = table.read(spark)
    if stored is not None:
        # Every stratum has at least one stored row, and each carries the stratum's total.
        known = stored.groupBy(*strata).agg(F.max(STRATUM_ROWS).alias(STRATUM_ROWS))
        received = received.unionByName(known).groupBy(*strata).agg(F.sum(STRATUM_ROWS).alias(STRATUM_ROWS))
        drawn = _smallest_draws(drawn.unionByName(stored.drop(STRATUM_ROWS)), strata, size)
    totals = received.select(*[F.col(c).alias(f"_of_{c}") for c in strata], STRATUM_ROWS)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in strata]
    table.commit(drawn.join(totals, same).drop(*[f"_of_{c}" for c in strata]), batch_id)


def run_sample_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    strata: Sequence[str],
    size: int,
    table_path: str,
    checkpoint_path: str,
    seed: int = 100,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1000,
) -> VersionedTable:
    """Fold every Parquet file present in ``source_dir`` into the sample at ``table_path`` and stop.

    Run it again with the same checkpoint to take in files that arrived since.
    ``source_dir`` is a folder or a pattern.
    """
    table = VersionedTable(table_path)
    query = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .writeStream.foreachBatch(lambda df, batch_id: fold_sample_batch(table, df, batch_id, strata, size, seed))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table


def weighted_sample(stored: DataFrame, strata: Sequence[str]) -> DataFrame:
    """The stored sample with ``_stratum_rows``, ``_sample_rows`` and ``_weight``."""
    size = F.count(F.lit(1)).over(Window.partitionBy(*strata))
    columns = [c for c in stored.columns if c not in (DRAW, STRATUM_ROWS)]
    return stored.select(*columns, STRATUM_ROWS, size.alias(SAMPLE_ROWS)).withColumn(
        WEIGHT, F.col(STRATUM_ROWS).cast("double") / F.col(SAMPLE_ROWS)
    )
