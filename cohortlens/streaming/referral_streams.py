"""Streaming referral jobs: same-region edges and same-region degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.referrals import same_region_referrals
from cohortlens.sources.schemas import FULL_REFERRALS
from cohortlens.streaming.sources import parquet_stream
from cohortlens.streaming.updates import SNAPSHOT_EVERY, read_current, write_batch


def run_same_region_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append same-region edges to a Parquet table as referral files arrive.

    The file sink records committed files in its own log, so readers of
    ``out_path`` see each input row exactly once, also across restarts.
    Returns the started query; with ``available_now`` it stops by itself once the
    files present at start are processed.
    """
    edges = same_region_referrals(parquet_stream(spark, source, FULL_REFERRALS,
                                                 max_files_per_trigger))
    writer = edges.writeStream.format("parquet").outputMode("append") \
        .option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_out_degree_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          snapshot_every: int | None = SNAPSHOT_EVERY):
    """Keep every doctor's same-region degree current as referral files arrive.

    State: the distinct (doctor, specialist) pairs seen so far, held by Spark's
    deduplication operator and partitioned by the pair, then a running count per
    doctor. Repeated or late rows of a known pair change nothing. Each micro-batch
    emits the doctors whose degree changed; they are written under
    ``updates/batch_id=<id>``, overwriting on replay, with a snapshot of the whole
    table every ``snapshot_every`` batches (``cohortlens.streaming.updates``).
    Degrees never decrease, so the current degree is the largest one written (see
    ``read_out_degree``).
    """
    edges = same_region_referrals(parquet_stream(spark, source, FULL_REFERRALS,
                                                 max_files_per_trigger))
    degrees = edges.select("doctor", "specialist").dropDuplicates(["doctor", "specialist"]) \
        .groupBy(F.col("doctor").alias("npi")).agg(F.count(F.lit(1)).alias("deg"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out_path, ["npi"], "deg", snapshot_every)

    writer = degrees.writeStream.outputMode("update").foreachBatch(write_updates) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_out_degree(spark: SparkSession, out_path: str) -> DataFrame:
    """The current degree table from the newest snapshot and the updates after it."""
    current = read_current(spark, out_path, ["npi"], "deg")
    return current.select("npi", F.col("deg").cast("long").alias("deg"))
