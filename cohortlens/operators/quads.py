"""Two-way fixed-effects logit of referral formation on estimation quads.

Model: doctor i refers to specialist j when x_ij'b + a_i + g_j + e_ij > 0 with
logistic e. In a quad (d1, s1, d2, s2) where d1 referred to s1 and d2 to s2 but
neither referred across (d1 to s2, d2 to s1), the doctor effects a_i and specialist
effects g_j cancel from the probability of this configuration against the crossed
one, leaving Lambda(z'b) with z = x_11 + x_22 - x_12 - x_21 (the quad-differencing
idea of Jochmans 2018, "Semiparametric analysis of network formation", Journal of
Business and Economic Statistics 36). Quads whose crossed pairs also referred carry
no information and are left out.

Pair covariates come from first-row provider profiles: same sex, same race, and
the absolute birth-year and graduation-year gaps in decades. Crossed referrals are
looked up in the initial referrals of the quad's year.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.frames import numbered_within
from cohortlens.operators.referrals import doctor_profiles, specialist_profiles
from cohortlens.session import checkpointed

PAIR_FEATURES = ("same_sex", "same_race", "birth_gap", "grad_gap")
# An unknown match counts as none and an unknown gap as 0, which is marked.
QUAD_TERMS = (*PAIR_FEATURES, "birth_unknown", "grad_unknown")
QUAD_USES = ("invalid", "no_profile", "crossed", "used")


def draw_quads(initial: DataFrame) -> DataFrame:
    """Match the referrals of each year and specialist region into quads for the logit.

    The distinct links of a region are put in order of doctor and specialist, and the
    first half is matched with the second, so that each link is used at most once. A match
    is kept if both doctors and both specialists differ and neither doctor referred to the
    other one's specialist that year.
    """
    region = ["Year", "spec_hrr"]
    links = initial.where("spec_hrr IS NOT NULL").select(*region, "doctor", "specialist").distinct()
    placed = numbered_within(links, region, ["doctor", "specialist"]) \
        .withColumn("half", F.floor(F.col("group_size") / 2)).where("place < 2 * half")
    ahead = F.col("place") < F.col("half")
    quads = placed.groupBy(*region, (F.col("place") % F.col("half")).alias("match")).agg(
        F.min(F.when(ahead, F.col("doctor"))).alias("doc1"),
        F.min(F.when(ahead, F.col("specialist"))).alias("spec1"),
        F.min(F.when(~ahead, F.col("doctor"))).alias("doc2"),
        F.min(F.when(~ahead, F.col("specialist"))).alias("spec2"),
        F.min("row").alias("quad_id")).where("doc1 != doc2 AND spec1 != spec2")
    for d, s in (("doc1", "spec2"), ("doc2", "spec1")):
        crossed = initial.select("Year", F.col("doctor").alias(d), F.col("specialist").alias(s))
        quads = quads.join(crossed.hint("merge"), ["Year", d, s], "left_anti")
    return quads.select("Year", F.col("spec_hrr").alias("region"), "doc1", "spec1", "doc2", "spec2",
                        "quad_id")


# The drawn quads without their ids, which are arbitrary.
DRAWN_QUADS_SQL = """
WITH l AS (SELECT DISTINCT "Year", spec_hrr, doctor, specialist FROM initial_referrals
           WHERE spec_hrr IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY "Year", spec_hrr ORDER BY doctor, specialist) AS i,
             COUNT(*) OVER (PARTITION BY "Year", spec_hrr) // 2 AS h FROM l)
SELECT a."Year", a.spec_hrr AS region, a.doctor AS doc1, a.specialist AS spec1, b.doctor AS doc2,
       b.specialist AS spec2
FROM n a JOIN n b ON a."Year" = b."Year" AND a.spec_hrr = b.spec_hrr AND a.i <= a.h AND b.i = a.i + a.h
WHERE a.doctor <> b.doctor AND a.specialist <> b.specialist
  AND NOT EXISTS (SELECT 1 FROM initial_referrals x WHERE x."Year" = a."Year"
                  AND (x.doctor = a.doctor AND x.specialist = b.specialist
                       OR x.doctor = b.doctor AND x.specialist = a.specialist))
"""


def _pair_features(d: str, s: str) -> dict[str, Column]:
    def c(prefix, name):
        return F.col(f"{prefix}_{name}")

    def gap(name):
        return F.abs(c(d, name) - c(s, name)).cast("double") / 10.0

    return {
        "same_sex": F.coalesce((c(d, "sex") == c(s, "sex")).cast("double"), F.lit(0.0)),
        "same_race": F.coalesce((c(d, "race") == c(s, "race")).cast("double"), F.lit(0.0)),
        "birth_gap": F.coalesce(gap("birth"), F.lit(0.0)),
        "grad_gap": F.coalesce(gap("grad_year"), F.lit(0.0)),
        "birth_unknown": gap("birth").isNull().cast("double"),
        "grad_unknown": gap("grad_year").isNull().cast("double"),
    }


def quad_matches(quads: DataFrame, initial: DataFrame,
                 features: Sequence[str] = QUAD_TERMS) -> DataFrame:
    """Every quad with its ``use`` and the differenced covariates ``z_<feature>``.

    ``use`` is the first that applies: ``invalid`` (a null id, or a repeated doctor or
    specialist), ``no_profile`` (a provider never seen in its role), ``crossed`` (a
    crossed referral in the quad's year) or ``used``. Profiles and links are joined by
    key. Three short columns of a packed file look small enough to broadcast when they are
    not, so a sorted join is asked for where links are looked up.
    """
    attrs = ["sex", "race", "birth", "grad_year"]
    docs = doctor_profiles(initial, with_num_ref=False).select("npi", *attrs)
    specs = specialist_profiles(initial).select("npi", *attrs)
    slots = {"doc1": docs, "doc2": docs, "spec1": specs, "spec2": specs}
    q, known = quads, F.lit(True)
    for slot, table in slots.items():
        q = q.join(table.select(F.col("npi").alias(slot), F.lit(True).alias(f"{slot}_known"),
                                *[F.col(a).alias(f"{slot}_{a}") for a in attrs]), slot, "left")
        known = known & F.col(f"{slot}_known").isNotNull()
    links = initial.select("doctor", "specialist", "Year").distinct()
    for name, d, s in (("y12", "doc1", "spec2"), ("y21", "doc2", "spec1")):
        hit = links.select(F.col("doctor").alias(d), F.col("specialist").alias(s), "Year",
                           F.lit(1).alias(name))
        q = q.join(hit.hint("merge"), [d, s, "Year"], "left")
    valid = F.coalesce((F.col("doc1") != F.col("doc2")) & (F.col("spec1") != F.col("spec2")),
                       F.lit(False))
    use = (F.when(~valid, "invalid").when(~known, "no_profile")
           .when(F.col("y12").isNotNull() | F.col("y21").isNotNull(), "crossed").otherwise("used"))
    t = {pair: _pair_features(*pair) for pair in
         [("doc1", "spec1"), ("doc2", "spec2"), ("doc1", "spec2"), ("doc2", "spec1")]}
    z = [(t["doc1", "spec1"][f] + t["doc2", "spec2"][f] - t["doc1", "spec2"][f]
          - t["doc2", "spec1"][f]).alias(f"z_{f}") for f in features]
    return q.select(*quads.columns, use.alias("use"), *z)


def quad_design(quads: DataFrame, initial: DataFrame,
                features: Sequence[str] = QUAD_TERMS) -> DataFrame:
    """One row per informative quad; a quad repeated under another id counts once."""
    once = quads.groupBy("doc1", "spec1", "doc2", "spec2", "Year") \
        .agg(F.min("quad_id").alias("quad_id"))
    return quad_matches(once, initial, features).where(F.col("use") == "used") \
        .select("quad_id", *[f"z_{f}" for f in features])


def fit_match_cells(cells: Sequence[tuple[int, int, int]]) -> tuple[float, ...] | None:
    """Fit two coefficients to (first difference, second difference, quads) cells.

    Returns both estimates and their standard errors, or None without a unique finite
    maximum. There is one exactly when the differences surround the origin: no gap
    between their directions reaches half a turn.
    """
    z = np.array([c[:2] for c in cells if c[0] or c[1]], dtype=float).reshape(-1, 2)
    n = np.array([c[2] for c in cells if c[0] or c[1]], dtype=float)
    turns = np.sort(np.unique(np.arctan2(z[:, 1], z[:, 0])))
    if not len(turns) or np.diff(turns, append=turns[0] + 2 * np.pi).max() >= np.pi - 1e-9:
        return None

    def loss(at):
        return np.sum(n * np.logaddexp(0, -z @ at))

    beta = np.zeros(2)
    while True:
        p = 1 / (1 + np.exp(-z @ beta))
        info = (z * (n * p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(info, z.T @ (n * (1 - p)))
        while loss(beta + step) > loss(beta) + 1e-12 * n.sum():
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-10:
            return (*beta.tolist(), *np.sqrt(np.diag(np.linalg.inv(info))).tolist())


def quad_logit_by_year(quads: DataFrame, initial: DataFrame) -> DataFrame:
    """The fit on same race and same sex for each year, and what became of its quads.

    Both differences are whole numbers from -2 to 2, so one pass tallies the quads of all
    years in at most 25 cells a year, and each year is fitted from its cells.
    """
    names = ("same_race", "same_sex")
    cells = quad_matches(quads, initial, names).groupBy("Year", "use", *[
        F.when(F.col("use") == "used", F.col(f"z_{n}")).otherwise(0).cast("int").alias(n)
        for n in names]).agg(F.count(F.lit(1)).alias("n"))
    used = F.when(F.col("use") == "used", F.struct(*names, "n"))
    per_year = cells.groupBy("Year").agg(
        F.sum("n").alias("quads"),
        *[F.coalesce(F.sum(F.when(F.col("use") == u, F.col("n"))), F.lit(0)).alias(u)
          for u in QUAD_USES], F.collect_list(used).alias("cells"))

    @F.udf("struct<same_race:double,same_sex:double,same_race_se:double,same_sex_se:double>")
    def fitted(rows):
        return fit_match_cells([tuple(r) for r in rows])

    return per_year.withColumn("fit", fitted("cells")).select(
        "Year", "quads", *QUAD_USES, "fit.same_race", "fit.same_race_se", "fit.same_sex",
        "fit.same_sex_se")


def quad_logit(design: DataFrame, features: Sequence[str] = QUAD_TERMS,
               max_iter: int = 50, tol: float = 1e-9) -> DataFrame:
    """Maximise sum log Lambda(z'b) by Newton-Raphson.

    Each iteration is one aggregate over the informative quads (score and
    information as k + k(k+1)/2 sums); the k-by-k solve runs on the driver. The
    design is checkpointed once so the iterations only rescan it.
    """
    spark = design.sparkSession
    k = len(features)
    cols = [f"z_{f}" for f in features]
    design = checkpointed(design.select(*cols))
    beta = np.zeros(k)
    loglik, n, cov, converged = float("nan"), 0, np.full((k, k), np.nan), False
    for _ in range(max_iter):
        eta = sum(F.lit(float(beta[j])) * F.col(c) for j, c in enumerate(cols))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        rows = design.select(*cols, eta.alias("eta"), p.alias("p"))
        aggs = [F.count(F.lit(1)).alias("n"),
                F.sum(-F.log1p(F.exp(-F.col("eta")))).alias("ll")]
        aggs += [F.sum((F.lit(1.0) - F.col("p")) * F.col(c)).alias(f"g_{i}")
                 for i, c in enumerate(cols)]
        aggs += [F.sum(F.col("p") * (F.lit(1.0) - F.col("p")) * F.col(a) * F.col(b))
                 .alias(f"h_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols)
                 if j >= i]
        row = rows.agg(*aggs).collect()[0]
        n = int(row["n"])
        if n == 0:
            break
        loglik = float(row["ll"])
        grad = np.array([row[f"g_{i}"] for i in range(k)], dtype=float)
        info = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = row[f"h_{i}_{j}"]
        cov = np.linalg.pinv(info)
        step = cov @ grad
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            converged = True
            break
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    out = [(f, float(beta[i]), float(se[i]), float(beta[i] / se[i]) if se[i] > 0 else None,
            loglik, n, converged) for i, f in enumerate(features)]
    return spark.createDataFrame(out, "term string, estimate double, std_error double, "
                                      "z double, log_likelihood double, quads long, "
                                      "converged boolean")


_QUAD_PROFILES_SQL = """
docs AS (
  SELECT doctor AS npi, arg_min_null(doc_sex, row_id) AS sex, arg_min_null(doc_race, row_id) AS race,
         arg_min_null(doc_birth, row_id) AS birth, arg_min_null(doc_grad_year, row_id) AS grad
  FROM initial_referrals GROUP BY doctor),
specs AS (
  SELECT specialist AS npi, arg_min_null(spec_sex, row_id) AS sex,
         arg_min_null(spec_race, row_id) AS race, arg_min_null(spec_birth, row_id) AS birth,
         arg_min_null(spec_grad_year, row_id) AS grad
  FROM initial_referrals GROUP BY specialist),
j AS (
  SELECT q."Year", q.quad_id, d1, d2, s1, s2, CASE
    WHEN NOT COALESCE(q.doc1 <> q.doc2 AND q.spec1 <> q.spec2, FALSE) THEN 'invalid'
    WHEN d1.npi IS NULL OR d2.npi IS NULL OR s1.npi IS NULL OR s2.npi IS NULL THEN 'no_profile'
    WHEN EXISTS (SELECT 1 FROM initial_referrals l WHERE l."Year" = q."Year"
                 AND l.doctor = q.doc1 AND l.specialist = q.spec2)
      OR EXISTS (SELECT 1 FROM initial_referrals l WHERE l."Year" = q."Year"
                 AND l.doctor = q.doc2 AND l.specialist = q.spec1) THEN 'crossed'
    ELSE 'used' END AS "use"
  FROM q LEFT JOIN docs d1 ON d1.npi = q.doc1 LEFT JOIN docs d2 ON d2.npi = q.doc2
         LEFT JOIN specs s1 ON s1.npi = q.spec1 LEFT JOIN specs s2 ON s2.npi = q.spec2)
"""


def _difference_sql(pair: str) -> str:
    """SQL for a pair's covariate, differenced over the quad; {d} and {s} name the pair."""
    own = [f"({pair.format(d=d, s=s)})" for d, s in
           (("d1", "s1"), ("d2", "s2"), ("d1", "s2"), ("d2", "s1"))]
    return f"{own[0]} + {own[1]} - {own[2]} - {own[3]}"


_SAME_SQL = "COALESCE(CAST({{d}}.{0} = {{s}}.{0} AS DOUBLE), 0)"
_GAP_SQL = "COALESCE(abs({{d}}.{0} - {{s}}.{0}) / 10.0, 0)"
_UNKNOWN_SQL = "CAST({{d}}.{0} IS NULL OR {{s}}.{0} IS NULL AS DOUBLE)"

# DuckDB statement of ``quad_design`` with the default features.
QUAD_DESIGN_SQL = f"""
WITH q AS (
  SELECT doc1, spec1, doc2, spec2, "Year", MIN(quad_id) AS quad_id FROM estimation_quads
  GROUP BY ALL), {_QUAD_PROFILES_SQL}
SELECT quad_id, {_difference_sql(_SAME_SQL.format("sex"))} AS z_same_sex,
       {_difference_sql(_SAME_SQL.format("race"))} AS z_same_race,
       {_difference_sql(_GAP_SQL.format("birth"))} AS z_birth_gap,
       {_difference_sql(_GAP_SQL.format("grad"))} AS z_grad_gap,
       {_difference_sql(_UNKNOWN_SQL.format("birth"))} AS z_birth_unknown,
       {_difference_sql(_UNKNOWN_SQL.format("grad"))} AS z_grad_unknown
FROM j WHERE "use" = 'used'
"""

# Each quad's year, use and differences in same race and same sex.
QUAD_MATCHES_SQL = f"""
WITH q AS (SELECT * FROM estimation_quads), {_QUAD_PROFILES_SQL}
SELECT "Year", "use", {_difference_sql(_SAME_SQL.format("race"))},
       {_difference_sql(_SAME_SQL.format("sex"))} FROM j
"""
