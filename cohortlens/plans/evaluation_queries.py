"""Classifier-evaluation jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import evaluation as ev
from cohortlens.operators import votes
from cohortlens.sources.tables import read_table


def _predictions(spark, data_dir):
    return read_table(spark, data_dir, "race_predictions")


def _method_eval(spark, data_dir) -> ev.Evaluation:
    return ev.evaluate_methods(_predictions(spark, data_dir))


def _methods(spark):
    return ev.method_table(spark)


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.clean_predictions(_predictions(spark, data_dir))


def label_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _method_eval(spark, data_dir).levels


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _method_eval(spark, data_dir).problems


def evaluate_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _method_eval(spark, data_dir).cells


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix_wide(_method_eval(spark, data_dir).cells,
                                    ["Name and Facial", "Name based"])


def method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy(_method_eval(spark, data_dir).cells)


def method_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.agreement(_method_eval(spark, data_dir).cells).select("method", "kappa")


def no_information_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.agreement(_method_eval(spark, data_dir).cells).select("method", "nir")


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_interval(_method_eval(spark, data_dir).cells)


def accuracy_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_p_value(_method_eval(spark, data_dir).cells)


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.mcnemar_test(_method_eval(spark, data_dir).cells)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_metrics(_method_eval(spark, data_dir).cells)


def subset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.subset_counts(read_table(spark, data_dir, "race_roster"),
                            _predictions(spark, data_dir))


def method_accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.method_accuracy_table(_method_eval(spark, data_dir).cells,
                                    subset_counts(spark, data_dir), _methods(spark))


def method_accuracy_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.method_accuracy_table(_method_eval(spark, data_dir).cells, None, _methods(spark),
                                    scored_count=True)


def ppv_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = ev.class_metrics(_method_eval(spark, data_dir).cells)
    return ev.ppv_by_method(metrics, _methods(spark))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by_model(_predictions(spark, data_dir))


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate_by_model(_predictions(spark, data_dir)).cells


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.method_agreement(_predictions(spark, data_dir))


def classifier_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison table alone, without writing the report tables."""
    return ev.classifier_comparison(_method_eval(spark, data_dir), _methods(spark))



def vote_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each method's error rates, estimated from the methods' votes alone."""
    return votes.vote_reliability(_predictions(spark, data_dir))


def method_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in accuracy between the methods, with 95% intervals."""
    return votes.method_difference_interval(_predictions(spark, data_dir))
