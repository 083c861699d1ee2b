"""Session settings and shared storage locations.

Jobs that write layers, checkpoints or streaming state put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so a lost executor or a restarted driver can
still reach them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over this catalogue wants; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written as INT64 micros carry usable min/max statistics for pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (dedup sets, per-id versions) grows with the catalogue: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reelhouse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings (plus any given as keyword arguments)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for layers and checkpoints"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/reelhouse/{name}-{uuid.uuid4().hex[:12]}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The rows written as a table in the shared folder, or in ``folder``, and read again.

    Like ``checkpoint()``, this cuts lineage and survives lost executors.  It also frees
    later plans from what Spark has inferred about the rows, which grows with every round
    of a loop until planning takes longer than the work.  The executors' shuffle files of
    this step are deleted as soon as the table is complete, since nothing reads them again.
    """
    spark = df.sparkSession
    folder = folder or new_run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


class RunTables:
    """Intermediate tables of one run, which can be dropped as soon as no later step reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._written = spark, new_run_dir(spark, name), set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        self._written.add(name)
        return stored(df, name, f"{self._folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run has stored; tables made from it must be stored by now, too."""
        self._written.remove(name)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
