"""Keeping provider profile tables current as initial referral rows arrive.

A profile holds the values of the provider's row with the smallest ``row_id``.
Merging is a minimum by ``row_id``, so it is idempotent and order-free: merging a
batch twice or out of order gives the same table.

Each micro-batch writes the first rows of its own providers only. Now and then a
snapshot takes in all of them (``cohortlens.streaming.updates``), so a batch costs as
much as its own rows, and reading costs one table and the batches since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.referrals import doctor_profiles, specialist_profiles
from cohortlens.sources.schemas import INITIAL_REFERRALS
from cohortlens.streaming.sources import parquet_stream
from cohortlens.streaming.updates import SNAPSHOT_EVERY, read_current, write_batch

ORDER = "first_row_id"
# The order column comes first in a stored profile, so the smallest profile is the first row's.
FIRST = {"profile": F.min}


def profile_candidates(rows: DataFrame, role: str) -> DataFrame:
    """First-row profiles within ``rows`` with their ``first_row_id``."""
    if role == "doctor":
        return doctor_profiles(rows, order_as=ORDER)
    if role == "specialist":
        return specialist_profiles(rows, order_as=ORDER)
    raise ValueError(f"unknown role {role!r}")


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Per npi, the profile with the smallest ``first_row_id`` written so far."""
    return read_current(spark, table_path, ["npi"], FIRST).select("npi", "profile.*")


def merge_batch(spark: SparkSession, rows: DataFrame, batch_id: int, table_path: str,
                role: str, snapshot_every: int | None = SNAPSHOT_EVERY) -> None:
    """Merge one batch of initial referral rows into the stored profile table."""
    found = profile_candidates(rows, role)
    values = [c for c in found.columns if c not in ("npi", ORDER)]
    write_batch(found.select("npi", F.struct(ORDER, *values).alias("profile")), batch_id,
                table_path, ["npi"], FIRST, snapshot_every)


def run_profile_upsert(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       role: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Stream initial referral files into the profile table of ``role``."""
    rows = parquet_stream(spark, source, INITIAL_REFERRALS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, table_path, role)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# DuckDB statements of the profile tables once every batch has been merged: the
# first-row profiles over all rows, with the row_id they come from.
DOCTOR_PROFILES_UPSERT_SQL = """
SELECT doctor AS npi, row_id AS first_row_id, doc_hrr AS hrr, doc_sex AS sex, doc_race AS race,
       doc_birth AS birth, doc_grad_year AS grad_year, doc_spec AS spec,
       total_pcp_patients AS total_patients, "Year", num_ref, spec_qual AS qual
FROM initial_referrals
QUALIFY row_number() OVER (PARTITION BY doctor ORDER BY row_id) = 1
"""

SPECIALIST_PROFILES_UPSERT_SQL = """
SELECT specialist AS npi, row_id AS first_row_id, spec_hrr AS hrr, spec_qual AS qual,
       spec_sex AS sex, spec_race AS race, spec_birth AS birth, spec_grad_year AS grad_year,
       spec_spec AS spec, total_spec_patients AS total_patients, "Year"
FROM initial_referrals
QUALIFY row_number() OVER (PARTITION BY specialist ORDER BY row_id) = 1
"""
