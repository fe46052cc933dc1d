"""Streaming tables kept as per-batch updates plus periodic snapshots.

A micro-batch writes the rows it changed under ``updates/batch_id=<id>``. An aggregate
gives the current value of a key from all values written for it: the largest one, for
totals that only grow, or a sum of parts, or the first row. Every ``snapshot_every`` batches the batch
also writes the whole current table under ``snapshots/batch_id=<id>`` and then a
one-row commit marker under ``snapshot_commits``. Readers take the newest committed
snapshot and only the updates after it, so reading stays proportional to the table
and the recent batches rather than to every batch ever written. A snapshot without
its marker is ignored. Replaying a batch rewrites the same folders with the same
rows, so a restart neither loses nor repeats an update.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Batches between snapshots of a growing-only table.
SNAPSHOT_EVERY = 50


def _latest_snapshot(spark: SparkSession, out_path: str, below: int | None) -> int | None:
    """The newest committed snapshot id (strictly below ``below`` if given), or None."""
    try:
        commits = spark.read.parquet(f"{out_path}/snapshot_commits")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    if below is not None:
        commits = commits.where(F.col("batch_id") < below)
    return commits.agg(F.max("batch_id").alias("b")).collect()[0]["b"]


Values = str | Mapping[str, Callable]


def _merged(value: Values) -> Mapping[str, Callable]:
    """The aggregate of each value column; a name alone stands for its largest value."""
    return {value: F.max} if isinstance(value, str) else value


def read_current(spark: SparkSession, out_path: str, keys: Sequence[str], value: Values,
                 upto: int | None = None, within: DataFrame | None = None) -> DataFrame:
    """Per key, the merged values written: the newest committed snapshot (before ``upto``
    when given) and the updates after it, up to ``upto``.

    ``within`` keeps only the keys that it lists; it may hold some of the key columns."""
    values = _merged(value)
    snapshot = _latest_snapshot(spark, out_path, upto)
    updates = spark.read.parquet(f"{out_path}/updates")
    if snapshot is not None:
        updates = updates.where(F.col("batch_id") > snapshot)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    rows = updates.select(*keys, *values)
    if snapshot is not None:
        rows = rows.unionByName(
            spark.read.parquet(f"{out_path}/snapshots/batch_id={snapshot}").select(*keys, *values))
    if within is not None:
        rows = rows.join(within, within.columns, "left_semi")
    return rows.groupBy(*keys).agg(*[merge(name).alias(name) for name, merge in values.items()])


def write_batch(batch: DataFrame, batch_id: int, out_path: str, keys: Sequence[str],
                value: Values, snapshot_every: int | None = SNAPSHOT_EVERY) -> None:
    """Write one micro-batch's changed rows, and a snapshot when one is due."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{out_path}/updates/batch_id={batch_id}")
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        current = read_current(spark, out_path, keys, value, upto=batch_id)
        current.write.mode("overwrite").parquet(f"{out_path}/snapshots/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write \
            .mode("overwrite").parquet(f"{out_path}/snapshot_commits/batch={batch_id}")
