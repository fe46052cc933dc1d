"""A 3-label confusion matrix worked by hand, plus two unscored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.operators import evaluation as ev

# Made-up counts for the test: prediction -> truth -> count
COUNTS = {"asian": {"asian": 5, "black": 1, "white": 2},
          "black": {"asian": 0, "black": 6, "white": 1},
          "white": {"asian": 3, "black": 2, "white": 10}}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(p, t) for p, by in COUNTS.items() for t, n in by.items() for _ in range(n)]
    rows += [(None, "white"), ("asian", None)]
    df = spark.createDataFrame(rows, "prediction string, truth string")
    tallies = df.groupBy("prediction", "truth").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("method", F.lit("m"))
    groups = spark.createDataFrame([("m",)], "method string")
    return ev.evaluate(tallies, groups, ["method"])


def test_cells_cover_the_grid(scored):
    cells = {(r.prediction, r.truth): r.n for r in scored.cells.collect()}
    assert len(cells) == 9 and sum(cells.values()) == 30
    assert cells[("black", "asian")] == 0


def test_overall_statistics(scored):
    a = scored.cells.transform(ev.agreement).collect()[0]
    assert a.n == 30 and a.correct == 21
    assert a.accuracy == pytest.approx(0.7)
    assert a.kappa == pytest.approx(0.532872, abs=1e-6)
    assert a.nir == pytest.approx(0.433333, abs=1e-6)
    ci = ev.accuracy_interval(scored.cells).collect()[0]
    assert (ci.lower, ci.upper) == pytest.approx((0.506041, 0.852655), abs=1e-6)
    p = ev.accuracy_p_value(scored.cells).collect()[0]
    assert p.p_value == pytest.approx(0.002888, abs=1e-6)
    m = ev.mcnemar_test(scored.cells).collect()[0]
    assert (m.statistic, m.df) == (pytest.approx(1.533333, abs=1e-6), 3)
    assert m.p_value == pytest.approx(0.674599, abs=1e-6)


def test_class_metrics(scored):
    got = {r.label: r for r in ev.class_metrics(scored.cells).collect()}
    expected = {"asian": (0.625, 0.863636, 0.625, 0.863636, 0.625),
                "black": (0.666667, 0.952381, 0.857143, 0.869565, 0.75),
                "white": (0.769231, 0.705882, 0.666667, 0.8, 0.714286)}
    for label, values in expected.items():
        r = got[label]
        assert (r.sensitivity, r.specificity, r.ppv, r.npv, r.f1) == \
            pytest.approx(values, abs=1e-6)


def test_distribution_helpers_match_known_values():
    assert dist.clopper_pearson(21, 30) == pytest.approx((0.506041, 0.852655), abs=1e-6)
    assert dist.binomial_upper_tail(21, 30, 13 / 30) == pytest.approx(0.002888, abs=1e-6)
    assert dist.chi2_upper_tail(1.533333, 3) == pytest.approx(0.674599, abs=1e-6)
    assert dist.clopper_pearson(0, 10)[0] == 0.0 and dist.clopper_pearson(10, 10)[1] == 1.0
    # Chi-squared with 2 degrees of freedom has the closed form exp(-x / 2).
    assert dist.chi2_upper_tail(3.0, 2) == pytest.approx(0.22313016, rel=1e-7)
    # Binomial tail against a direct sum.
    from math import comb
    direct = sum(comb(20, k) * 0.3 ** k * 0.7 ** (20 - k) for k in range(9, 21))
    assert dist.binomial_upper_tail(9, 20, 0.3) == pytest.approx(direct, rel=1e-9)


def test_distribution_helpers_handle_large_counts():
    # Ten million scored rows: the exact bounds approach the normal approximation.
    import math
    n, x = 10_000_000, 9_000_000
    lower, upper = dist.clopper_pearson(x, n)
    half = 1.959964 * math.sqrt(0.9 * 0.1 / n)
    assert lower == pytest.approx(0.9 - half, abs=1e-6)
    assert upper == pytest.approx(0.9 + half, abs=1e-6)
    sd = math.sqrt(n * 0.8999 * 0.1001)
    z = (x - 0.5 - n * 0.8999) / sd
    assert dist.binomial_upper_tail(x, n, 0.8999) == \
        pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), abs=1e-3)
