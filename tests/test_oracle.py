"""Each query with a SQL statement of its result is compared with DuckDB over the
same Parquet tables, at sf0.01 and on the small table copy with nulls and repeats."""

from __future__ import annotations

import pytest

from cohortlens.operators import (choices, evaluation, quads,
                                  referrals)
from cohortlens.plans import (evaluation_queries, jobs,
                              referral_queries)
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drawn_quads_match_duckdb(spark, data_root, folder):
    found = referral_queries.build_estimation_quads(spark, f"{data_root}/{folder}")
    assert found.select("quad_id").distinct().count() == found.count()
    _, expected = duckdb_rows(f"{data_root}/{folder}", quads.DRAWN_QUADS_SQL)
    assert_same_rows(spark_rows(found.drop("quad_id")), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_connected_sets_match_a_search_from_each_provider(spark, data_root, folder):
    _, links = duckdb_rows(f"{data_root}/{folder}", referrals.SAME_REGION_REFERRALS_SQL)
    neighbours = {}
    for doctor, specialist, *_ in links:
        neighbours.setdefault(("doctor", doctor), set()).add(("specialist", specialist))
        neighbours.setdefault(("specialist", specialist), set()).add(("doctor", doctor))
    expected, seen = [], set()
    for start in neighbours:
        if start in seen:
            continue
        reached, waiting = {start}, [start]
        while waiting:
            new = neighbours[waiting.pop()] - reached
            reached |= new
            waiting += new
        seen |= reached
        doctors = [npi for role, npi in reached if role == "doctor"]
        expected += [(*provider, min(doctors), len(doctors), len(reached) - len(doctors))
                     for provider in reached]
    found = referral_queries.connected_referral_sets(spark, f"{data_root}/{folder}")
    assert_same_rows(spark_rows(found), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mcnemar_statistic_matches_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = evaluation_queries.mcnemar_test(spark, data_dir).select("method", "statistic", "df")
    _, expected = duckdb_rows(data_dir, evaluation.MCNEMAR_STATISTIC_SQL)
    assert_same_rows(spark_rows(df), expected)


def test_balance_by_year_equals_balance_of_each_year(spark, data_root):
    from pyspark.sql import functions as F
    from cohortlens.operators import cohorts as c
    data_dir = f"{data_root}/sf0.01"
    by_year = referral_queries.balance_table_by_year(spark, data_dir)
    providers = referral_queries.provider_inclusion(spark, data_dir)
    for year in [r.Year for r in by_year.select("Year").distinct().limit(3).collect()]:
        one = c.balance_table(c.cohort_summary(providers.where(F.col("Year") == year)))
        got = spark_rows(by_year.where(F.col("Year") == year).drop("Year"))
        assert_same_rows(got, spark_rows(one), ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy_p_value_matches_term_sum(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = evaluation_queries.accuracy_p_value(spark, data_dir)
    _, expected = duckdb_rows(data_dir, evaluation.ACCURACY_P_VALUE_SQL)
    got = {r.method: r.p_value for r in df.collect()}
    assert set(got) == {m for m, _ in expected}
    for method, p in expected:
        assert got[method] == pytest.approx(p, rel=1e-8, abs=1e-300), method


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mcnemar_p_value_matches_series(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.method: r for r in evaluation_queries.mcnemar_test(spark, data_dir).collect()}
    _, expected = duckdb_rows(data_dir, evaluation.MCNEMAR_TEST_EVEN_DF_SQL)
    assert set(got) == {row[0] for row in expected}
    checked = 0
    for method, statistic, df, p in expected:
        if df % 2 == 0 and statistic is not None:
            assert got[method].p_value == pytest.approx(p, rel=1e-8, abs=1e-300), method
            checked += 1
    assert checked > 0


def _binomial_tail(n: int, p: float, ks: range) -> float:
    """Sum of binomial probabilities over ks, term by term in log space."""
    import math
    lg = math.lgamma
    return sum(math.exp(lg(n + 1) - lg(k + 1) - lg(n - k + 1) + k * math.log(p)
                        + (n - k) * math.log1p(-p)) for k in ks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy_interval_bounds_have_tail_2_5_percent(spark, data_root, folder):
    # Clopper-Pearson: at the lower bound P(X >= x) = 0.025, at the upper P(X <= x) = 0.025.
    data_dir = f"{data_root}/{folder}"
    got = {r.method: r for r in evaluation_queries.accuracy_interval(spark, data_dir).collect()}
    _, counts = duckdb_rows(data_dir, evaluation.METHOD_ACCURACY_SQL)
    assert set(got) == {row[0] for row in counts}
    for method, n, x, _ in counts:
        lower, upper = got[method].lower, got[method].upper
        assert 0.0 <= lower <= x / n <= upper <= 1.0
        if x > 0:
            assert _binomial_tail(n, lower, range(x, n + 1)) == pytest.approx(0.025, rel=1e-6)
        if x < n:
            assert _binomial_tail(n, upper, range(0, x + 1)) == pytest.approx(0.025, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classifier_comparison_matches_each_statistic(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {r.method: r for r in jobs.classifier_comparison(spark, data_dir).collect()}

    def by_method(sql):
        return {row[0]: row[1:] for row in duckdb_rows(data_dir, sql)[1]}

    accuracy = by_method(evaluation.METHOD_ACCURACY_SQL)
    kappa = by_method(evaluation.METHOD_KAPPA_SQL)
    nir = by_method(evaluation.NO_INFORMATION_RATE_SQL)
    p_value = by_method(evaluation.ACCURACY_P_VALUE_SQL)
    mcnemar = by_method(evaluation.MCNEMAR_TEST_EVEN_DF_SQL)
    assert set(rows) == set(accuracy)
    order = ["Name and Facial", "Facial", "Name based", "Name Prism", "WRU", "Max"]
    for method, r in rows.items():
        assert r.ordinal == order.index(method) + 1
        n, _, acc = accuracy[method]
        assert (r.n, r.accuracy) == (n, pytest.approx(acc, rel=1e-12))
        assert r.kappa == pytest.approx(kappa[method][0], rel=1e-9)
        assert r.nir == pytest.approx(nir[method][0], rel=1e-12)
        assert r.accuracy_p_value == pytest.approx(p_value[method][0], rel=1e-8, abs=1e-300)
        statistic, df, p = mcnemar[method]
        if statistic is None:
            assert r.mcnemar_p_value is None
        elif df % 2 == 0:
            assert r.mcnemar_p_value == pytest.approx(p, rel=1e-8)
