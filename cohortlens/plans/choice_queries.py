"""Referral choice-data jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import choices
from cohortlens.session import scratch_path
from cohortlens.sources.sinks import write_table
from cohortlens.sources.tables import read_table


def _choices(spark, data_dir):
    return read_table(spark, data_dir, "logit_choices")


def choice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_features(_choices(spark, data_dir))


def choice_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every choice set; write them partitioned by ``valid`` so that the
    ``valid=false`` folder is the quarantine of failing sets."""
    check = choices.choice_set_check(_choices(spark, data_dir))
    path = write_table(check, f"{scratch_path(spark, 'choice_set_check')}/choice_sets",
                       partition_by=["valid"])
    # The stated schema keeps the types of partition values and reads an empty table too.
    return spark.read.schema(check.schema).parquet(path).select(*check.columns)


def choice_share_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_share_by_sex(_choices(spark, data_dir))


def choice_share_by_race_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of candidates chosen when their race matches the doctor's, or not."""
    return choices.choice_share_by_race_match(
        _choices(spark, data_dir), read_table(spark, data_dir, "initial_referrals"))


def _fitted(rows: DataFrame, features) -> DataFrame:
    """The fit, and on each of its rows how many choice sets it had to leave out and why."""
    fit = choices.conditional_logit(choices.logit_design(rows, features),
                                    choices.with_unknowns(features))
    return fit.crossJoin(F.broadcast(choices.choice_set_use(rows)))


def choice_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional logit of specialist choice on the prepared choice features."""
    return _fitted(_choices(spark, data_dir), choices.LOGIT_FEATURES)


def choice_logit_same_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choice logit with a same-race term, race joined from the initial referrals."""
    rows = choices.with_race_match(_choices(spark, data_dir),
                                   read_table(spark, data_dir, "initial_referrals"))
    return _fitted(rows, choices.RACE_LOGIT_FEATURES)
