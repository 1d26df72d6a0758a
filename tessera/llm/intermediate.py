"""Intermediate tables of multi-step text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources.storage import new_work_dir

_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the written table.

    The plan after it starts from files that every executor can read, so a lost
    executor repeats nothing before this point. The shuffle files of the write
    are dropped as soon as it ends, which keeps the disk a job needs at the size
    of its largest step.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_FILE_CLEANUP, None)
    spark.conf.set(_FILE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FILE_CLEANUP)
        else:
            spark.conf.set(_FILE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
