"""Referral choice data: features, choice-set checks and the conditional logit.

A choice set is one (doctor, Year): the candidate specialists a moving doctor
could have referred to, with ``chosen`` = 1 for the one actually chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import safe_ratio
from cohortlens.operators.frames import first_row_by
from cohortlens.session import checkpointed


def choice_feature_columns() -> dict[str, object]:
    """Sex indicators (null when sex is null) and specialist experience in decades."""
    return {
        "doc_male": F.col("doc_sex") == "M",
        "spec_male": F.col("spec_sex") == "M",
        "exp_spec": (F.col("Year") - F.col("spec_grad_year")).cast("double") / 10.0,
    }


def with_choice_features(choices: DataFrame) -> DataFrame:
    """All columns of the choice data plus ``doc_male``, ``spec_male``, ``exp_spec``."""
    return choices.withColumns(choice_feature_columns())


def choice_features(choices: DataFrame) -> DataFrame:
    """The ids, the label and the three features, one row per input row."""
    return with_choice_features(choices).select(
        "doctor", "specialist", "Year", "chosen", "doc_male", "spec_male", "exp_spec")


CHOICE_FEATURES_SQL = """
SELECT doctor, specialist, "Year", chosen, doc_sex = 'M' AS doc_male, spec_sex = 'M' AS spec_male,
       CAST("Year" - spec_grad_year AS DOUBLE) / 10 AS exp_spec
FROM logit_choices
"""


def choice_set_check(choices: DataFrame) -> DataFrame:
    """Per (doctor, Year): rows, distinct candidates, chosen rows and validity.

    Valid means exactly one chosen row, no repeated candidate, and every label 0 or 1.
    """
    agg = choices.groupBy("doctor", "Year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("specialist").alias("candidates"),
        F.count_if(F.col("chosen") == 1).alias("chosen"),
        F.bool_and(F.coalesce(F.col("chosen").isin(0, 1), F.lit(False))).alias("labels_ok"))
    valid = (F.col("chosen") == 1) & (F.col("rows") == F.col("candidates")) & F.col("labels_ok")
    return agg.select("doctor", "Year", "rows", "candidates", "chosen", valid.alias("valid"))


CHOICE_SET_CHECK_SQL = """
SELECT doctor, "Year", COUNT(*) AS rows, COUNT(DISTINCT specialist) AS candidates,
       COUNT(*) FILTER (WHERE chosen = 1) AS chosen,
       (COUNT(*) FILTER (WHERE chosen = 1) = 1 AND COUNT(*) = COUNT(DISTINCT specialist)
        AND bool_and(coalesce(chosen IN (0, 1), false))) AS valid
FROM logit_choices GROUP BY doctor, "Year"
"""


def choice_share_by_sex(choices: DataFrame) -> DataFrame:
    """Per (doc_male, spec_male): rows, chosen, share chosen, mean exp_spec of chosen."""
    feats = with_choice_features(choices)
    return feats.groupBy("doc_male", "spec_male").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("chosen"), F.lit(0)).cast("long").alias("chosen"),
        F.avg(F.when(F.col("chosen") == 1, F.col("exp_spec"))).alias("mean_exp_spec"),
    ).withColumn("share", safe_ratio(F.col("chosen"), F.col("rows"))) \
        .select("doc_male", "spec_male", "rows", "chosen", "share", "mean_exp_spec")


CHOICE_SHARE_BY_SEX_SQL = """
SELECT doc_sex = 'M' AS doc_male, spec_sex = 'M' AS spec_male, COUNT(*) AS rows,
       CAST(COALESCE(SUM(chosen), 0) AS BIGINT) AS chosen,
       CAST(COALESCE(SUM(chosen), 0) AS DOUBLE) / COUNT(*) AS share,
       AVG(CASE WHEN chosen = 1 THEN CAST("Year" - spec_grad_year AS DOUBLE) / 10 END) AS mean_exp_spec
FROM logit_choices GROUP BY doc_sex = 'M', spec_sex = 'M'
"""

# Regressors of the conditional logit of specialist choice.
LOGIT_FEATURES = ("spec_male", "exp_spec", "spec_qual", "log_spec_patients", "distance_miles",
                  "same_sex")


# The same regressors plus race concordance joined from the providers' first rows.
NEVER_MISSING = ("same_race", "spec_race_unknown")
RACE_LOGIT_FEATURES = LOGIT_FEATURES + NEVER_MISSING


def with_race_match(choices: DataFrame, initial: DataFrame, order: str = "row_id") -> DataFrame:
    """Add ``doc_race``, ``spec_race``, ``same_race`` and ``spec_race_unknown``.

    The choice data carries no race, so it comes from the initial referrals: the
    doctor's ``doc_race`` and the candidate's ``spec_race`` on that provider's first
    row. ``same_race`` is 1.0 when both are known and equal, else 0.0;
    ``spec_race_unknown`` is 1.0 for a candidate without a known race. Marking the
    unknowns instead of dropping them keeps every choice set whole (a set with one
    unknown candidate would otherwise be lost from the fit). Both lookups have one
    row per provider and grow with the data, so they are joined by key; adaptive
    skew handling splits a busy candidate's rows.
    """
    doctors = first_row_by(initial, ["doctor"], order, ["doc_race"])
    specialists = first_row_by(initial, ["specialist"], order, ["spec_race"])
    out = choices.join(doctors, "doctor", "left").join(specialists, "specialist", "left")
    doc, spec = F.col("doc_race"), F.col("spec_race")
    return out.withColumns({
        "same_race": F.when(doc.isNotNull() & spec.isNotNull() & (doc == spec), F.lit(1.0))
                      .otherwise(F.lit(0.0)),
        "spec_race_unknown": F.when(spec.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)),
    })


def choice_share_by_race_match(choices: DataFrame, initial: DataFrame,
                               order: str = "row_id") -> DataFrame:
    """Share of candidates chosen, by whether the candidate's race matches the doctor's.

    Races come from the providers' first initial referral rows (``with_race_match``).
    ``race_match`` is ``same`` or ``different`` when both races are known, else
    ``unknown``. All choice rows count, repeats included: ``rows``, ``chosen`` (the
    sum of the label) and ``share`` = chosen / rows.
    """
    rows = with_race_match(choices, initial, order)
    doc, spec = F.col("doc_race"), F.col("spec_race")
    match = F.when(doc.isNull() | spec.isNull(), F.lit("unknown")) \
        .when(doc == spec, F.lit("same")).otherwise(F.lit("different"))
    out = rows.groupBy(match.alias("race_match")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("chosen"), F.lit(0)).cast("long").alias("chosen"))
    return out.withColumn("share", safe_ratio(F.col("chosen"), F.col("rows")))


def _logit_rows(choices: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per candidate of each choice set, with numeric regressors.

    A missing regressor counts as 0 and sets its ``<name>_unknown`` to 1, so that no
    candidate is lost. Repeated rows of a candidate are merged by the largest values.
    """
    feats = with_choice_features(choices).withColumns({
        "spec_male": (F.col("spec_sex") == "M").cast("double"),
        "log_spec_patients": F.log1p(F.col("total_spec_patients")),
        "same_sex": (F.col("doc_sex") == F.col("spec_sex")).cast("double"),
    })
    merged = feats.groupBy("doctor", "Year", "specialist").agg(
        F.max(F.col("chosen").cast("double")).alias("y"),
        *[F.max(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))).alias(f)
          for f in features])
    return merged.select("doctor", "Year", "specialist", "y",
                         *[F.coalesce(f, F.lit(0.0)).alias(f) for f in features],
                         *[F.col(f).isNull().cast("double").alias(f"{f}_unknown")
                           for f in features if f not in NEVER_MISSING])


def with_unknowns(features: Sequence[str]) -> list[str]:
    """The regressors and their markers of missing values."""
    return [*features, *[f"{f}_unknown" for f in features if f not in NEVER_MISSING]]


def _choice_sets(rows: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per choice set: candidates, chosen ones and the chosen one's regressors."""
    return rows.groupBy("doctor", "Year").agg(
        F.sum("y").alias("n_chosen"), F.count(F.lit(1)).alias("size"),
        *[F.max(F.when(F.col("y") == 1, F.col(t))).alias(f"chosen_{t}") for t in terms])


def logit_design(choices: DataFrame, features: Sequence[str] = LOGIT_FEATURES) -> DataFrame:
    """Candidates of every choice set with one chosen specialist and an alternative.

    Regressors are differences from the chosen candidate. A shift common to a choice set
    leaves the likelihood unchanged, and with the chosen candidate at 0 the sum of the
    weights is never below 1.
    """
    terms = with_unknowns(features)
    rows = _logit_rows(choices, features)
    sets = _choice_sets(rows, terms).where((F.col("n_chosen") == 1) & (F.col("size") > 1))
    return rows.join(sets, ["doctor", "Year"]).select(
        "doctor", "Year", "specialist", "y",
        *[(F.col(t) - F.col(f"chosen_{t}")).alias(t) for t in terms])


def choice_set_use(choices: DataFrame) -> DataFrame:
    """One row: choice sets read, and those left out of the fit by reason."""
    sets = _choice_sets(_logit_rows(choices, ()), ())
    chosen = F.coalesce("n_chosen", F.lit(0))
    return sets.agg(F.count(F.lit(1)).alias("sets_read"),
                    F.count_if(chosen == 0).alias("sets_without_choice"),
                    F.count_if(chosen > 1).alias("sets_with_several_choices"),
                    F.count_if((chosen == 1) & (F.col("size") == 1))
                    .alias("sets_without_alternative"))


def conditional_logit(design: DataFrame, features: Sequence[str] | None = None,
                      max_iter: int = 50, tol: float = 1e-9) -> DataFrame:
    """McFadden's conditional logit by Newton-Raphson.

    Each iteration is one distributed pass: per choice set, Spark sums the weights
    w = exp(x'b), taken relative to the set's largest, w x and w x x' (a fixed number of
    columns), forms the set's score and information, and a global sum reduces them to one
    row. Only the k-by-k Newton step is solved on the driver. Returns one row per coefficient with its
    standard error and z statistic, the log-likelihood, the number of choice sets and
    whether the steps ``converged`` within ``max_iter``.
    """
    features = with_unknowns(LOGIT_FEATURES) if features is None else features
    k = len(features)
    key = ["doctor", "Year"]
    # Checkpointing the design computes its joins once and keeps each pass a plain scan.
    design = checkpointed(design.select(*key, "y", *features))
    beta = np.zeros(k)
    spark = design.sparkSession
    loglik = float("nan")
    n_sets, converged = 0, False
    cov = np.full((k, k), np.nan)
    for _ in range(max_iter):
        eta = sum(F.lit(float(beta[j])) * F.col(f) for j, f in enumerate(features))
        # Weights relative to the set's best candidate never overflow.
        rows = design.select(*key, "y", *features, eta.alias("eta")) \
            .withColumn("top", F.max("eta").over(Window.partitionBy(*key))) \
            .withColumn("w", F.exp(F.col("eta") - F.col("top")))
        sums = [F.sum("w").alias("s0"),
                (F.sum(F.col("y") * F.col("eta")) - F.max("top")).alias("y_eta")]
        sums += [F.sum(F.col("w") * F.col(f)).alias(f"s1_{i}") for i, f in enumerate(features)]
        sums += [F.sum(F.col("y") * F.col(f)).alias(f"y_{i}") for i, f in enumerate(features)]
        sums += [F.sum(F.col("w") * F.col(a) * F.col(b)).alias(f"s2_{i}_{j}")
                 for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
        per_set = rows.groupBy(*key).agg(*sums)
        s0 = F.col("s0")
        totals = [F.sum(F.col("y_eta") - F.log(s0)).alias("ll"), F.count(F.lit(1)).alias("sets")]
        totals += [F.sum(F.col(f"y_{i}") - F.col(f"s1_{i}") / s0).alias(f"g_{i}")
                   for i in range(k)]
        totals += [F.sum(F.col(f"s2_{i}_{j}") / s0 - F.col(f"s1_{i}") * F.col(f"s1_{j}")
                         / (s0 * s0)).alias(f"h_{i}_{j}")
                   for i in range(k) for j in range(k) if j >= i]
        row = per_set.agg(*totals).collect()[0]
        n_sets = int(row["sets"])
        if n_sets == 0:
            break
        loglik = float(row["ll"])
        grad = np.array([row[f"g_{i}"] for i in range(k)], dtype=float)
        info = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = row[f"h_{i}_{j}"]
        cov = np.linalg.pinv(info, hermitian=True)
        cov[np.diag(info) == 0] = 0.0  # a regressor that never varies has no estimate
        step = cov @ grad
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            converged = True
            break
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    out = [(f, float(beta[i]), float(se[i]),
            float(beta[i] / se[i]) if se[i] > 0 else None, loglik, n_sets,
            converged) for i, f in enumerate(features)]
    return spark.createDataFrame(
        out, "term string, estimate double, std_error double, z double, "
             "log_likelihood double, choice_sets long, converged boolean")


# DuckDB statement of ``logit_design`` with the default features.
LOGIT_DESIGN_SQL = """
WITH r AS (
  SELECT doctor, "Year", specialist, MAX(CAST(chosen AS DOUBLE)) AS y,
         MAX(CAST(spec_sex = 'M' AS DOUBLE)) AS spec_male,
         MAX(CAST("Year" - spec_grad_year AS DOUBLE) / 10) AS exp_spec,
         MAX(spec_qual) FILTER (NOT isnan(spec_qual)) AS spec_qual,
         MAX(CASE WHEN total_spec_patients > -1 AND NOT isnan(total_spec_patients)
                  THEN ln(1 + total_spec_patients) END) AS log_spec_patients,
         MAX(distance_miles) FILTER (NOT isnan(distance_miles)) AS distance_miles,
         MAX(CAST(doc_sex = spec_sex AS DOUBLE)) AS same_sex
  FROM logit_choices GROUP BY doctor, "Year", specialist),
f AS (
  SELECT doctor, "Year", specialist, y,
         COALESCE(spec_male, 0) AS spec_male,
         COALESCE(exp_spec, 0) AS exp_spec,
         COALESCE(spec_qual, 0) AS spec_qual,
         COALESCE(log_spec_patients, 0) AS log_spec_patients,
         COALESCE(distance_miles, 0) AS distance_miles,
         COALESCE(same_sex, 0) AS same_sex,
         CAST(spec_male IS NULL AS DOUBLE) AS spec_male_unknown,
         CAST(exp_spec IS NULL AS DOUBLE) AS exp_spec_unknown,
         CAST(spec_qual IS NULL AS DOUBLE) AS spec_qual_unknown,
         CAST(log_spec_patients IS NULL AS DOUBLE) AS log_spec_patients_unknown,
         CAST(distance_miles IS NULL AS DOUBLE) AS distance_miles_unknown,
         CAST(same_sex IS NULL AS DOUBLE) AS same_sex_unknown
  FROM r),
s AS (
  SELECT doctor, "Year" FROM f GROUP BY doctor, "Year" HAVING SUM(y) = 1 AND COUNT(*) > 1)
SELECT f.doctor, f."Year", f.specialist, f.y,
       f.spec_male - c.spec_male AS spec_male,
       f.exp_spec - c.exp_spec AS exp_spec,
       f.spec_qual - c.spec_qual AS spec_qual,
       f.log_spec_patients - c.log_spec_patients AS log_spec_patients,
       f.distance_miles - c.distance_miles AS distance_miles,
       f.same_sex - c.same_sex AS same_sex,
       f.spec_male_unknown - c.spec_male_unknown AS spec_male_unknown,
       f.exp_spec_unknown - c.exp_spec_unknown AS exp_spec_unknown,
       f.spec_qual_unknown - c.spec_qual_unknown AS spec_qual_unknown,
       f.log_spec_patients_unknown - c.log_spec_patients_unknown AS log_spec_patients_unknown,
       f.distance_miles_unknown - c.distance_miles_unknown AS distance_miles_unknown,
       f.same_sex_unknown - c.same_sex_unknown AS same_sex_unknown
FROM f JOIN s ON s.doctor = f.doctor AND s."Year" = f."Year"
JOIN f c ON c.doctor = f.doctor AND c."Year" = f."Year" AND c.y = 1
"""


CHOICE_SHARE_BY_RACE_MATCH_SQL = """
WITH d AS (SELECT doctor, arg_min_null(doc_race, row_id) AS doc_race
           FROM initial_referrals GROUP BY doctor),
s AS (SELECT specialist, arg_min_null(spec_race, row_id) AS spec_race
      FROM initial_referrals GROUP BY specialist),
c AS (SELECT CASE WHEN d.doc_race IS NULL OR s.spec_race IS NULL THEN 'unknown'
                  WHEN d.doc_race = s.spec_race THEN 'same' ELSE 'different' END AS race_match,
             l.chosen
      FROM logit_choices l LEFT JOIN d ON d.doctor = l.doctor
      LEFT JOIN s ON s.specialist = l.specialist)
SELECT race_match, COUNT(*) AS rows, CAST(COALESCE(SUM(chosen), 0) AS BIGINT) AS chosen,
       CAST(COALESCE(SUM(chosen), 0) AS DOUBLE) / COUNT(*) AS share
FROM c GROUP BY race_match
"""
