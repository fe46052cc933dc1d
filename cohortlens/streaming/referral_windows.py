"""Cumulative referral windows of moving doctors, kept current while rows stream in.

A doctor's window of a Year holds all its rows up to that Year. Rows may arrive in any
order, however late. Three facts about a doctor are enough for every window, and none of
them depends on the order of rows: the first Year with each specialist, the sum of shared
patients in each Year, and how many of its rows state them.

Each micro-batch writes these facts for its own rows, then works out all windows of the
doctors it touched and writes them as updates. The latest update of a window counts. A
batch that runs again after a stop overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.schemas import INITIAL_REFERRALS
from cohortlens.streaming.sources import parquet_stream
from cohortlens.streaming.updates import SNAPSHOT_EVERY, read_current, write_batch

TIES, YEARS, WINDOWS = "ties", "years", "windows"
_KEYS = {TIES: ["doctor", "specialist"], YEARS: ["doctor", "Year"], WINDOWS: ["doctor", "Year"]}
_MERGED = {TIES: {"first_year": F.min},
           YEARS: {"shared_patients": F.sum, "stated": F.sum},
           # The newest update of a window is the one with the most rows behind it.
           WINDOWS: {"window": F.max}}


def _facts(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        TIES: rows.groupBy("doctor", "specialist").agg(F.min("Year").alias("first_year")),
        YEARS: rows.groupBy("doctor", "Year").agg(
            F.coalesce(F.sum("num_ref"), F.lit(0.0)).alias("shared_patients"),
            F.count("num_ref").alias("stated"))}


def _windows(facts: dict[str, DataFrame]) -> DataFrame:
    """Every (doctor, Year) with the totals of its window."""
    new = facts[TIES].groupBy("doctor", F.col("first_year").alias("Year")) \
        .agg(F.count(F.lit(1)).alias("new_specialists"))
    so_far = Window.partitionBy("doctor").orderBy("Year")
    return facts[YEARS].join(new, ["doctor", "Year"], "left").select(
        "doctor", "Year", F.sum(F.coalesce("new_specialists", F.lit(0))).over(so_far).alias("specialists"),
        F.coalesce("new_specialists", F.lit(0)).alias("new_specialists"),
        F.when(F.sum("stated").over(so_far) > 0, F.sum("shared_patients").over(so_far))
        .alias("shared_patients"))


def merge_rows(rows: DataFrame, batch_id: int, out_path: str,
               snapshot_every: int | None = SNAPSHOT_EVERY) -> None:
    """Take one batch of initial referral rows into the stored windows."""
    spark = rows.sparkSession
    rows = rows.select("doctor", "specialist", "Year", "num_ref").persist()
    for name, facts in _facts(rows).items():
        write_batch(facts, batch_id, f"{out_path}/{name}", _KEYS[name], _MERGED[name], snapshot_every)
    touched = rows.select("doctor").distinct()
    known = {name: read_current(spark, f"{out_path}/{name}", _KEYS[name], _MERGED[name], upto=batch_id,
                                within=touched) for name in (TIES, YEARS)}
    totals = ["specialists", "new_specialists", "shared_patients"]
    windows = _windows(known).select("doctor", "Year", F.struct(
        F.lit(batch_id).alias("batch"), *totals).alias("window"))
    write_batch(windows, batch_id, f"{out_path}/{WINDOWS}", _KEYS[WINDOWS], _MERGED[WINDOWS],
                snapshot_every)
    rows.unpersist()


def read_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The current window of every (doctor, Year)."""
    return read_current(spark, f"{out_path}/{WINDOWS}", _KEYS[WINDOWS], _MERGED[WINDOWS]).select(
        "doctor", "Year", "window.specialists", "window.new_specialists", "window.shared_patients")


def run_referral_windows(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         snapshot_every: int | None = SNAPSHOT_EVERY):
    """Stream initial referral files into the windows below ``out_path``."""
    rows = parquet_stream(spark, source, INITIAL_REFERRALS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, batch_id, out_path, snapshot_every)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# The windows once every row has arrived.
REFERRAL_WINDOWS_SQL = """
WITH t AS (SELECT doctor, specialist, MIN("Year") AS first FROM initial_referrals GROUP BY ALL),
y AS (SELECT DISTINCT doctor, "Year" FROM initial_referrals)
SELECT doctor, "Year",
       (SELECT COUNT(*) FROM t WHERE t.doctor = y.doctor AND first <= y."Year") AS specialists,
       (SELECT COUNT(*) FROM t WHERE t.doctor = y.doctor AND first = y."Year") AS new_specialists,
       (SELECT SUM(num_ref) FROM initial_referrals i
        WHERE i.doctor = y.doctor AND i."Year" <= y."Year") AS shared_patients
FROM y
"""
