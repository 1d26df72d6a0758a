"""A data cube kept up to date while rows arrive as a stream.

Each micro-batch is cubed with every mergeable statistic (row count, count of
non-NULL measures, sum, min, max) and folded into the stored cube, which is a
:class:`~tessera.sources.storage.VersionedTable`. The stored cube records the
id of the last batch folded into it; Structured Streaming replays a batch
after a failure with the same id, and a batch already folded in is skipped,
so a stop and restart neither loses nor double-counts rows. Source progress
lives in the stream's checkpoint folder.

Folding a batch costs a pass over the stored cube, whose size is the number
of cells, not the number of rows received. A batch therefore takes many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cube import cube_state, merge_cube_state
from tessera.sources.storage import VersionedTable


def fold_batch(table: VersionedTable, batch: DataFrame, batch_id: int, dims: Sequence[str], measure: str) -> None:
    """Fold one batch into the stored cube unless it was folded in before."""
    spark = batch.sparkSession
    last = table.latest(spark)
    if last is not None and int(last["batch_id"]) >= batch_id:
        return
    delta = cube_state(batch, dims, measure)
    stored = table.read(spark)
    merged = delta if stored is None else merge_cube_state(stored, delta, dims)
    table.commit(merged, batch_id)


def start_cube_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    dims: Sequence[str],
    measure: str,
    table: VersionedTable,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1000,
    until_caught_up: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the stream that folds Parquet files arriving in ``source_dir`` into ``table``.

    ``source_dir`` is a folder, or a pattern that matches files and folders.

    With ``until_caught_up`` it processes what is present and stops
    (``availableNow``); otherwise it runs every ``interval`` until stopped.
    """
    dims = list(dims)
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .select(*dims, measure)
    )
    writer = stream.writeStream.foreachBatch(lambda df, bid: fold_batch(table, df, bid, dims, measure)).option(
        "checkpointLocation", checkpoint_path
    )
    if until_caught_up:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def run_cube_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    dims: Sequence[str],
    measure: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1000,
) -> VersionedTable:
    """Fold every file present in ``source_dir`` into the cube at ``table_path`` and stop.

    Run it again with the same checkpoint to pick up files that arrived since.
    """
    table = VersionedTable(table_path)
    query = start_cube_stream(
        spark, source_dir, schema, dims, measure, table, checkpoint_path, file_glob, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table


def cube_report(state: DataFrame, dims: Sequence[str], measure_name: str) -> DataFrame:
    """Present a stored cube state as ``dims, grouping_id, rows, sum_, min_, max_, avg_<measure>``."""
    return state.select(
        *dims,
        "grouping_id",
        F.col("rows").cast("bigint"),
        F.col("sum_measure").alias(f"sum_{measure_name}"),
        F.col("min_measure").alias(f"min_{measure_name}"),
        F.col("max_measure").alias(f"max_{measure_name}"),
        F.try_divide(F.col("sum_measure").cast("double"), F.col("rows")).alias(f"avg_{measure_name}"),
    )
