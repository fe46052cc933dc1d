"""Model fits and approximate counts against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import choices, quads, referrals
from cohortlens.sources.tables import read_table


def newton_conditional_logit(sets, k):
    """Plain numpy conditional logit on a list of (X, chosen index) choice sets."""
    beta = np.zeros(k)
    for _ in range(100):
        grad, info = np.zeros(k), np.zeros((k, k))
        for x, c in sets:
            w = np.exp(x @ beta)
            p = w / w.sum()
            mean = p @ x
            grad += x[c] - mean
            info += (x * p[:, None]).T @ x - np.outer(mean, mean)
        step = np.linalg.pinv(info) @ grad
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_conditional_logit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    true_beta = np.array([0.8, -0.5])
    rows, sets = [], []
    for doctor in range(300):
        x = rng.normal(size=(6, 2))
        p = np.exp(x @ true_beta)
        chosen = rng.choice(6, p=p / p.sum())
        sets.append((x, chosen))
        for j in range(6):
            rows.append((doctor, 2015, j, 1.0 if j == chosen else 0.0,
                         float(x[j, 0]), float(x[j, 1])))
    design = spark.createDataFrame(rows, "doctor long, Year int, specialist long, y double, "
                                         "a double, b double")
    fit = {r.term: r for r in choices.conditional_logit(design, ["a", "b"]).collect()}
    expected = newton_conditional_logit(sets, 2)
    assert [fit["a"].estimate, fit["b"].estimate] == pytest.approx(expected, abs=1e-6)
    assert fit["a"].choice_sets == 300
    # What all candidates of a set share changes nothing, however large it is.
    far = design.withColumn("a", F.col("a") + F.col("doctor") % 3 * 4096.0)
    moved = {r.term: r for r in choices.conditional_logit(far, ["a", "b"]).collect()}
    assert [moved["a"].estimate, moved["b"].estimate] == pytest.approx(expected, abs=1e-6)
    assert moved["a"].log_likelihood == pytest.approx(fit["a"].log_likelihood)


def test_choice_logit_uses_sets_with_missing_values(spark):
    """Planted coefficients come back with gaps, repeated rows and far-off choice sets."""
    from cohortlens.sources.schemas import LOGIT_CHOICES
    rng = np.random.default_rng(11)
    rows, shifted = [], []
    for doctor in range(3000):
        miles, quality = rng.normal(size=5), rng.normal(size=5)
        weight = np.exp(-0.8 * miles + 0.5 * quality)
        chosen = rng.choice(5, p=weight / weight.sum())
        for j in range(5):
            known = rng.random() > 0.05
            row = [doctor, j, 2015, int(j == chosen), "M", None, 2000,
                   float(quality[j]) if known else None, 9.0, float(miles[j])]
            rows += [tuple(row)] * (2 if j == 3 else 1)
            row[9] += 4000.0 * (doctor % 3)
            shifted.append(tuple(row))
    fits = []
    for data in (rows, shifted):
        design = choices.logit_design(spark.createDataFrame(data, LOGIT_CHOICES))
        fits.append({r.term: r for r in choices.conditional_logit(design).collect()})
    for fit in fits:
        assert fit["distance_miles"].choice_sets == 3000 and fit["distance_miles"].converged
        assert fit["distance_miles"].estimate == pytest.approx(-0.8, abs=0.08)
        assert fit["spec_qual"].estimate == pytest.approx(0.5, abs=0.08)
    assert fits[0]["spec_qual"].estimate == pytest.approx(fits[1]["spec_qual"].estimate, rel=1e-6)


def test_quad_logit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    z = rng.normal(size=(400, 2)) + np.array([0.3, -0.2])
    design = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(z)],
                                   "quad_id long, z_a double, z_b double")
    fit = {r.term: r.estimate for r in quads.quad_logit(design, ["a", "b"]).collect()}
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (1 - p))
        beta += step
    assert [fit["a"], fit["b"]] == pytest.approx(beta, abs=1e-6)


def test_quad_design_drops_crossed_links(spark, data_root):
    initial = read_table(spark, f"{data_root}/sf0.01", "initial_referrals")
    q = read_table(spark, f"{data_root}/sf0.01", "estimation_quads")
    design = quads.quad_design(q, initial)
    assert design.count() > 0
    assert design.select("quad_id").distinct().count() == design.count()


def _initial_row(spark_row_id, doctor, specialist, doc_race, spec_race):
    # Made-up referral row; only the ids, the order and the two races matter here.
    return (spark_row_id, doctor, specialist, 2015, 1, 2, 2, 2, 11.0, 100.0, 200.0, 0.5,
            "M", doc_race, 1970, 2000, 8.0, "F", spec_race, 1965, 1995, "cardio")


def test_race_match_uses_first_rows_and_marks_unknowns(spark):
    from cohortlens.sources.schemas import INITIAL_REFERRALS, LOGIT_CHOICES
    initial = spark.createDataFrame([
        _initial_row(2, 1, 10, "black", "white"),
        _initial_row(1, 1, 11, "white", "white"),   # doctor 1's first row says white
        _initial_row(3, 2, 12, None, "asian"),      # doctor 2's race is unknown
        _initial_row(4, 3, 12, "asian", None),      # a later row of 12 with no race
    ], INITIAL_REFERRALS)
    rows = [(d, s, 2016, c, "M", "F", 2000, 0.5, 100.0, 5.0)
            for d, s, c in [(1, 10, 1), (1, 11, 0), (1, 12, 0), (1, 99, 0),
                            (2, 12, 1), (2, 10, 0)]]
    out = choices.with_race_match(spark.createDataFrame(rows, LOGIT_CHOICES), initial)
    got = {(r.doctor, r.specialist): (r.same_race, r.spec_race_unknown) for r in out.collect()}
    assert got == {
        (1, 10): (1.0, 0.0), (1, 11): (1.0, 0.0), (1, 12): (0.0, 0.0),
        (1, 99): (0.0, 1.0),                     # a candidate never seen as specialist
        (2, 12): (0.0, 0.0), (2, 10): (0.0, 0.0),
    }
    assert out.count() == len(rows)


def test_same_race_logit_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    features = list(choices.RACE_LOGIT_FEATURES)
    rows = choices.with_race_match(read_table(spark, data_dir, "logit_choices"),
                                   read_table(spark, data_dir, "initial_referrals"))
    design = choices.logit_design(rows, features)
    features = choices.with_unknowns(features)
    fit = {r.term: r for r in choices.conditional_logit(design, features).collect()}
    by_set = {}
    for r in design.collect():
        by_set.setdefault((r.doctor, r.Year), []).append(r)
    sets = []
    for members in by_set.values():
        x = np.array([[float(m[f]) for f in features] for m in members])
        sets.append((x, next(i for i, m in enumerate(members) if m.y == 1.0)))
    expected = newton_conditional_logit(sets, len(features))
    # No candidate with a certain gap was ever chosen here, so its marker runs off.
    finite = [i for i, e in enumerate(expected) if abs(e) < 10]
    assert len(finite) >= len(features) - 2
    assert [fit[features[i]].estimate for i in finite] == pytest.approx(
        [expected[i] for i in finite], rel=1e-5, abs=1e-6)
    assert fit[features[0]].choice_sets == len(sets)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quad_design_and_fit_match_duckdb_and_numpy(spark, data_root, folder):
    from tests.helpers import assert_same_rows, duckdb_rows
    data_dir = f"{data_root}/{folder}"
    design = quads.quad_design(read_table(spark, data_dir, "estimation_quads"),
                               read_table(spark, data_dir, "initial_referrals"))
    names, expected = duckdb_rows(data_dir, quads.QUAD_DESIGN_SQL)
    assert design.columns == names
    assert_same_rows([tuple(r) for r in design.collect()], expected)
    # The fit on that design against a plain numpy Newton solve.
    z = np.array([row[1:] for row in expected], dtype=float)
    beta = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.pinv((z * (p * (1 - p))[:, None]).T @ z) @ (z.T @ (1 - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    terms = quads.QUAD_TERMS
    fit = {r.term: r for r in quads.quad_logit(design).collect()}
    assert [fit[f].estimate for f in terms] == pytest.approx(beta, rel=1e-5, abs=1e-7)
    assert fit[terms[0]].quads == len(expected) and fit[terms[0]].converged


def plain_year_fit(z):
    """Newton steps on single quads."""
    beta = np.zeros(2)
    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ beta))
        info = (z * (p * (1 - p))[:, None]).T @ z
        beta = beta + np.linalg.solve(info, z.T @ (1 - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_quad_fit_by_year(spark, data_root):
    from tests.helpers import duckdb_rows
    data_dir = f"{data_root}/sf0.1"
    fits = quads.quad_logit_by_year(read_table(spark, data_dir, "estimation_quads"),
                                    read_table(spark, data_dir, "initial_referrals")).collect()
    _, expected = duckdb_rows(data_dir, quads.QUAD_MATCHES_SQL)
    assert sum(r.quads for r in fits) == len(expected)
    for r in fits:
        own = [e for e in expected if e[0] == r.Year]
        assert r.quads == len(own)
        assert [r.invalid, r.no_profile, r.crossed, r.used] == \
            [sum(e[1] == use for e in own) for use in quads.QUAD_USES]
        if r.same_race is not None:
            z = np.array([e[2:] for e in own if e[1] == "used"], dtype=float)
            beta, se = plain_year_fit(z)
            assert [r.same_race, r.same_sex] == pytest.approx(beta, rel=1e-6, abs=1e-9)
            assert [r.same_race_se, r.same_sex_se] == pytest.approx(se, rel=1e-6)
    assert any(r.same_race is not None for r in fits)


def test_fit_needs_a_unique_finite_maximum():
    some = [(1, 0, 5), (-1, 0, 2), (0, 1, 3), (0, -1, 4)]
    assert quads.fit_match_cells(some)[0] == pytest.approx(np.log(5 / 2))
    assert quads.fit_match_cells(some[:3]) is None              # same_sex runs off
    assert quads.fit_match_cells([(1, 1, 5), (-1, -1, 2)]) is None  # only the sum is known
    assert quads.fit_match_cells([(0, 0, 9)]) is None and quads.fit_match_cells([]) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logit_design_and_fit_match_duckdb_and_numpy(spark, data_root, folder):
    from tests.helpers import assert_same_rows, duckdb_rows
    data_dir = f"{data_root}/{folder}"
    design = choices.logit_design(read_table(spark, data_dir, "logit_choices"))
    names, expected = duckdb_rows(data_dir, choices.LOGIT_DESIGN_SQL)
    assert design.columns == names
    assert_same_rows([tuple(r) for r in design.collect()], expected)
    # The fit on that design against a plain numpy Newton solve, set by set.
    by_set = {}
    for row in expected:
        by_set.setdefault((row[0], row[1]), []).append(row)
    sets = []
    for members in by_set.values():
        x = np.array([m[4:] for m in members], dtype=float)
        sets.append((x, next(i for i, m in enumerate(members) if m[3] == 1.0)))
    features = choices.with_unknowns(choices.LOGIT_FEATURES)
    beta = newton_conditional_logit(sets, len(features))
    fit = {r.term: r for r in choices.conditional_logit(design).collect()}
    assert [fit[f].estimate for f in features] == pytest.approx(beta, rel=1e-5, abs=1e-7)
    assert fit[features[0]].choice_sets == len(sets) and fit[features[0]].converged


def test_choice_share_by_race_match(spark):
    from cohortlens.sources.schemas import INITIAL_REFERRALS, LOGIT_CHOICES
    initial = spark.createDataFrame([
        _initial_row(2, 1, 10, "black", "white"),
        _initial_row(1, 1, 11, "white", "white"),
        _initial_row(3, 2, 12, None, "asian"),
        _initial_row(4, 3, 12, "asian", None),
    ], INITIAL_REFERRALS)
    rows = [(d, s, 2016, c, "M", "F", 2000, 0.5, 100.0, 5.0)
            for d, s, c in [(1, 10, 1), (1, 11, 0), (1, 12, 0), (1, 99, 0),
                            (2, 12, 1), (2, 10, 0)]]
    out = choices.choice_share_by_race_match(spark.createDataFrame(rows, LOGIT_CHOICES), initial)
    got = {r.race_match: (r.rows, r.chosen, r.share) for r in out.collect()}
    # Doctor 2's race is unknown and candidate 99 has no referral rows at all.
    assert got == {"same": (2, 1, 0.5), "different": (1, 0, 0.0), "unknown": (3, 1, 1 / 3)}


def test_links_are_not_broadcast_to_the_quads(spark, data_root, capsys):
    """The lookup of crossed referrals takes all links, however small their columns look."""
    path = f"{data_root}/odd"
    quads.quad_matches(read_table(spark, path, "estimation_quads"),
                       read_table(spark, path, "initial_referrals")).explain()
    quads.draw_quads(read_table(spark, path, "initial_referrals")).explain()
    lookups = [line for line in capsys.readouterr().out.splitlines()
               if "Join" in line and "doc" in line and "Year" in line]
    assert len(lookups) == 4 and all("SortMergeJoin" in line for line in lookups)
