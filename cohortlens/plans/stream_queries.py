"""Streaming jobs run to completion over the input table files present now.

Each call streams ``<data_dir>/<table>.parquet`` with an available-now trigger into
a fresh folder below ``spark.checkpoint.dir`` and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import scratch_path
from cohortlens.sources.tables import table_path
from cohortlens.streaming import (evaluation_stream, profile_upsert, referral_streams,
                                  referral_windows)


def same_region_referrals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "same_region_referrals_stream")
    query = referral_streams.run_same_region_stream(
        spark, table_path(data_dir, "full_referrals"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/table")


def out_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "out_degree_stream")
    query = referral_streams.run_out_degree_stream(
        spark, table_path(data_dir, "full_referrals"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return referral_streams.read_out_degree(spark, f"{work}/table")


def evaluation_cells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "evaluation_cells_stream")
    query = evaluation_stream.run_tally_stream(
        spark, table_path(data_dir, "race_predictions"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return evaluation_stream.read_cells(spark, f"{work}/table")


def _upsert(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    work = scratch_path(spark, f"{role}_profiles_upsert")
    query = profile_upsert.run_profile_upsert(
        spark, table_path(data_dir, "initial_referrals"), f"{work}/table",
        f"{work}/checkpoint", role)
    query.awaitTermination()
    return profile_upsert.read_profiles(spark, f"{work}/table")


def doctor_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upsert(spark, data_dir, "doctor")


def specialist_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upsert(spark, data_dir, "specialist")


def referral_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moving doctor's referrals, cumulated up to each year."""
    work = scratch_path(spark, "referral_windows_stream")
    query = referral_windows.run_referral_windows(
        spark, table_path(data_dir, "initial_referrals"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return referral_windows.read_windows(spark, f"{work}/table")
