"""Ingestion jobs over a folder of input tables, writing below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import scratch_path
from cohortlens.sources import ingest
from cohortlens.sources.tables import table_path


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ingest_full_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_full_referrals(spark, _raw(spark, data_dir, "full_referrals"),
                                        scratch_path(spark, "ingest")).clean


def ingest_initial_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_initial_referrals(spark, _raw(spark, data_dir, "initial_referrals"),
                                           scratch_path(spark, "ingest")).clean


def ingest_logit_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_logit_choices(spark, _raw(spark, data_dir, "logit_choices"),
                                       scratch_path(spark, "ingest")).clean


def ingest_race_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_race_predictions(spark, _raw(spark, data_dir, "race_predictions"),
                                          scratch_path(spark, "ingest")).clean


def ingest_referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_referral_pairs(spark, _raw(spark, data_dir, "referral_pairs"),
                                        scratch_path(spark, "ingest")).clean


def ingest_hrr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_hrr_areas(spark, _raw(spark, data_dir, "hrr_areas"),
                                   scratch_path(spark, "ingest")).clean


def ingest_estimation_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_estimation_quads(spark, _raw(spark, data_dir, "estimation_quads"),
                                          scratch_path(spark, "ingest")).clean
