"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffles and
# splitting skewed join partitions at run time), UTC timestamps and ANSI SQL. The
# streaming degree keeps every distinct (doctor, specialist) pair in state, so
# state lives in RocksDB (on local disk, checkpointed to the shared folder)
# rather than on the executor heap. A checkpoint keeps the provider it was started
# with, so this applies to new streaming checkpoints.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, streaming checkpoints and job outputs without an
    explicit path go below it. The folder must be visible to every executor, so a
    missing setting is an error rather than a silent fallback to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, so that later reads do not recompute it.

    A session without that folder gets an error instead of a silent recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, run-unique folder for one job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/cohortlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of its own below the checkpoint root and read again.

    For long loops: a checkpoint keeps what the planner derived from the plan before it,
    which grows with every pass until planning takes longer than the work.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
