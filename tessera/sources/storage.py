"""Where jobs keep intermediate and stored tables.

Intermediate tables, checkpoints and stream state go under the shared folder
the cluster names in ``spark.checkpoint.dir``; every executor and a restarted
driver can read it. Only a local-mode session (a test or a laptop) without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new private folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return it with a short plan.

    Used by iterative jobs; the checkpoint lives in the shared folder, so a
    lost executor does not force recomputation from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and return the written table.

    Its true size is known from then on, so joins with it are planned by that size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table whose updates become visible all at once.

    Each version is written to a new folder of its own; it counts only once a
    one-row commit record naming that folder has been written after the data. A
    job that fails part-way leaves a folder that no record names: readers ignore
    it, and the next commit writes elsewhere.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema("version bigint, batch_id bigint, folder string").parquet(f"{self.path}/_commits/*")
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def latest(self, spark: SparkSession) -> dict | None:
        commits = self._commits(spark)
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc(), "folder").limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        last = self.latest(spark)
        if last is None:
            return None
        return spark.read.parquet(f"{self.path}/{last['folder']}")

    def commit(self, df: DataFrame, batch_id: int = -1) -> int:
        """Write ``df`` as the next version and make it current; returns the version.

        The table remembers the highest ``batch_id`` it was ever given, so a
        commit without one doesn't make a stream fold its last batch in again.
        """
        spark = df.sparkSession
        last = self.latest(spark) or {"version": -1, "batch_id": -1}
        version = int(last["version"]) + 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        record = spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"),
            F.lit(max(int(batch_id), int(last["batch_id"]))).cast("bigint").alias("batch_id"),
            F.lit(folder).alias("folder"),
        )
        record.write.mode("errorifexists").parquet(f"{self.path}/_commits/{folder}")
        self._written.append(folder)
        self._drop_superseded(spark)
        return version

    def _drop_superseded(self, spark: SparkSession) -> None:
        """Delete versions that this object wrote, except the current one and the one before, which may still be read."""
        while len(self._written) > 2:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self._written.pop(0)}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class TableSet:
    """Several Parquet tables whose updates become visible together.

    All tables of a version are written first, then one commit record that names
    their folder. A job that fails before the record leaves every table as it was.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def latest(self, spark: SparkSession) -> dict | None:
        """The current ``version`` and its ``folder``, or None before the first commit."""
        try:
            commits = spark.read.schema("version bigint, folder string").parquet(f"{self.path}/_commits/*")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = commits.orderBy(F.col("version").desc(), "folder").first()
        return row.asDict() if row else None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        last = self.latest(spark)
        if last is None:
            raise ValueError(f"nothing was committed to {self.path}")
        return spark.read.parquet(f"{self.path}/{last['folder']}/{name}")

    def commit(self, spark: SparkSession, tables: dict[str, DataFrame]) -> int:
        """Write all ``tables`` as the next version and make them current; returns the version."""
        last = self.latest(spark)
        version = int(last["version"]) + 1 if last else 0
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{folder}/{name}")
        record = spark.createDataFrame([(version, folder)], "version bigint, folder string").coalesce(1)
        record.write.mode("errorifexists").parquet(f"{self.path}/_commits/{folder}")
        return version
