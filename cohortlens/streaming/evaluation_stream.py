"""Streaming confusion-matrix tallies for the six prediction methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import evaluation as ev
from cohortlens.sources.schemas import RACE_PREDICTIONS
from cohortlens.streaming.sources import parquet_stream
from cohortlens.streaming.updates import SNAPSHOT_EVERY, read_current, write_batch


TALLY_KEYS = ["method", "prediction", "truth"]


def run_tally_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     snapshot_every: int | None = SNAPSHOT_EVERY):
    """Accumulate (method, prediction, truth) counts as prediction files arrive.

    The running counts live in the streaming aggregation's state; each micro-batch
    writes the tallies it changed under ``updates/batch_id=<id>`` (overwritten on
    replay), with a snapshot of all tallies every ``snapshot_every`` batches
    (``cohortlens.streaming.updates``). Counts only grow, so the current count of a tally is its largest
    written value. Labels, validity and the zero-filled grid are derived from the
    tallies when read (``read_cells``), exactly as in the batch evaluation.
    """
    rows = parquet_stream(spark, source, RACE_PREDICTIONS, max_files_per_trigger)
    tallies = ev.method_tallies(ev.clean_predictions(rows))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out_path, TALLY_KEYS, "n", snapshot_every)

    writer = tallies.writeStream.outputMode("update").foreachBatch(write_updates) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_tallies(spark: SparkSession, out_path: str) -> DataFrame:
    """Current tallies from the newest snapshot and the updates after it."""
    return read_current(spark, out_path, TALLY_KEYS, "n")


def read_cells(spark: SparkSession, out_path: str) -> DataFrame:
    """Confusion cells of all valid methods from the accumulated tallies."""
    groups = ev.method_table(spark).select("method")
    return ev.evaluate(read_tallies(spark, out_path), groups, ["method"]).cells
