"""Edge cases of missing values, types and label sets, on rows made up for the test."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.functions.columns import code_text, mean_present, share_where
from cohortlens.operators import cohorts, referrals
from cohortlens.operators import evaluation as ev
from cohortlens.sources.schemas import HRR_AREAS, INITIAL_REFERRALS, RACE_PREDICTIONS


def test_vote_cleaning(spark):
    df = spark.createDataFrame([("None",), ("none",), ("White",), (None,)], "common_pred string")
    got = [r[0] for r in df.select(ev.clean_vote(F.col("common_pred"))).collect()]
    assert got == ["other", "none", "white", None]


def test_model_subsets(spark):
    rows = [(1, "white", 5, "white", "white", "white", "white", "white"),
            (2, "white", None, "black", "white", "white", "white", "white"),
            (3, "black", 1, "black", "black", "black", "black", "black")]
    df = spark.createDataFrame(rows, RACE_PREDICTIONS)
    counts = dict(tuple(r) for r in ev.subset_counts(df.limit(0).select("npi"), df).collect())
    assert counts == {"roster": 0, "combined": 3, "name and facial": 1, "name only": 0}


def test_degree_counts_null_specialist_once(spark):
    rows = [(i, 1, s, 2015) + (None,) * 18 for i, s in [(1, 10), (2, 10), (3, None)]]
    df = spark.createDataFrame(rows, INITIAL_REFERRALS)
    assert referrals.out_degree(df).collect()[0].deg == 2


def test_shares_and_means_skip_missing(spark):
    df = spark.createDataFrame([("M", 1.0), ("F", float("nan")), (None, None)],
                               "sex string, x double")
    r = df.agg(share_where(F.col("sex") == "M").alias("s"), mean_present("x").alias("m")) \
        .collect()[0]
    assert (r.s, r.m) == (0.5, 1.0)


def test_infinite_mean(spark):
    df = spark.createDataFrame([(1, "doctor", 1.0), (1, "doctor", float("inf"))],
                               "include int, role string, total_patients double")
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("Year", "int"), ("birth", "int"), ("grad_year", "int"), ("qual", "double"),
        ("sex", "string"), ("race", "string"), ("deg", "long"), ("npi", "long")]})
    plain = cohorts.cohort_summary(df).collect()[0]
    kept = cohorts.cohort_summary(df, keep_infinite=True).collect()[0]
    assert plain.total_patients is None and math.isinf(kept.total_patients)


def test_codes_as_text(spark):
    df = spark.createDataFrame([(8.0,), (8.5,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(code_text("x")).collect()] == ["8", "8.5", None, "NaN"]


def test_unpredicted_class_and_unknown_label(spark):
    tallies = spark.createDataFrame(
        [("m", "a", "a", 3), ("m", "a", "b", 2), ("m", "a", "c", 1), ("m", "b", "b", 4),
         ("u", "a", "a", 1), ("u", "z", "a", 1), ("u", "a", "b", 1)],
        "method string, prediction string, truth string, n long")
    groups = spark.createDataFrame([("m",), ("u",), ("e",)], "method string")
    result = ev.evaluate(tallies, groups, ["method"])
    problems = sorted(tuple(r) for r in result.problems.collect())
    assert problems == [("e", None, "too few labels", 0), ("u", "z", "unknown label", 1)]
    cells = {(r.prediction, r.truth): r.n for r in result.cells.collect()}
    assert {k for k in cells if k[0] == "c"} == {("c", "a"), ("c", "b"), ("c", "c")}
    assert all(cells[("c", t)] == 0 for t in "abc")
    ppv = {r.label: r.ppv for r in ev.class_metrics(result.cells).collect()}
    assert ppv["c"] is None


def test_absent_cohort_gives_null_column(spark):
    df = spark.createDataFrame([(1, "doctor", 1)], "include int, role string, npi long")
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("Year", "int"), ("birth", "int"), ("grad_year", "int"), ("qual", "double"),
        ("sex", "string"), ("race", "string"), ("deg", "long"), ("total_patients", "double")]})
    table = cohorts.balance_table(cohorts.cohort_summary(df))
    rows = table.collect()
    assert len(rows) == 11
    assert all(r.not_included_specialists is None for r in rows)
    assert rows[-1].included_pcps == 1.0


def test_mainland_regions(spark):
    df = spark.createDataFrame([(1, "AK- X", "AK"), (2, "HI- X", "HI"), (3, "GA- X", "GA"),
                                (4, None, "GA")], HRR_AREAS)
    assert [r.hrrnum for r in referrals.mainland_regions(df).collect()] == [3]


def test_method_with_nothing_scored_gives_nulls(spark):
    # Two truth labels, but every prediction is missing: valid, yet n is 0.
    tallies = spark.createDataFrame([("m", None, "a", 3), ("m", None, "b", 2)],
                                    "method string, prediction string, truth string, n long")
    groups = spark.createDataFrame([("m",)], "method string")
    result = ev.evaluate(tallies, groups, ["method"])
    assert result.problems.count() == 0
    comparison = ev.classifier_comparison(
        result, spark.createDataFrame([("m", 1)], "method string, ordinal int")).collect()[0]
    assert comparison.n == 0
    assert all(comparison[c] is None for c in ("accuracy", "accuracy_lower", "accuracy_upper",
                                               "kappa", "nir", "accuracy_p_value",
                                               "mcnemar_p_value"))
