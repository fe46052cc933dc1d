"""Cohort summaries and balance tables.

A balance table compares four cohorts - doctors and specialists, each inside or
outside the estimation sample - on eleven statistics, one row per statistic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (count_distinct_with_null, nan_to_null,
                                          nonfinite_to_null, share_where)
from cohortlens.operators import referrals

# The eleven statistics in report order: (label, summary column).
STATISTICS = [
    ("Mean Age", "mean_age"),
    ("Mean Years of Experience", "mean_experience"),
    ("Mean Specialist Quality", "mean_quality"),
    ("Percent Male", "share_male"),
    ("Percent White", "share_white"),
    ("Percent Black", "share_black"),
    ("Percent Hispanic", "share_hispanic"),
    ("Percent Asian", "share_asian"),
    ("Total Patients", "total_patients"),
    ("Unique Referrals Made", "unique_referrals"),
    ("Observations", "observations"),
]


@dataclass(frozen=True)
class CohortHeaders:
    """Output column names and written headers of the four cohort columns."""
    columns: tuple[str, str, str, str]
    headers: tuple[str, str, str, str]


PLURAL = CohortHeaders(
    ("included_pcps", "not_included_pcps", "included_specialists", "not_included_specialists"),
    ("Included PCPs", "Not Included PCPs", "Included Specialists", "Not Included Specialists"))
SINGULAR = CohortHeaders(
    ("included_pcp", "not_included_pcp", "included_specialist", "not_included_specialist"),
    ("Included PCP", "Not Included PCP", "Included Specialist", "Not Included Specialist"))

# (include, role) of each cohort column, in column order.
COHORTS = [(1, "doctor"), (0, "doctor"), (1, "specialist"), (0, "specialist")]


def cohort_summary(providers: DataFrame, referrals_col: str = "deg",
                   keep_infinite: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The eleven statistics per (include, role), one row per pair present.

    Means and shares skip nulls and NaN; a mean of nothing is null, and so is an
    infinite mean unless ``keep_infinite``. Rows repeated by the membership join
    count in means and shares but once in ``observations``. Four groups only, so
    the partial aggregate leaves at most four rows per partition for the shuffle.
    """
    def mean(c):
        return F.avg(nan_to_null(c))

    race = F.col("race")
    agg = providers.groupBy(*by, "include", "role").agg(
        mean(F.col("Year") - F.col("birth")).alias("mean_age"),
        mean(F.col("Year") - F.col("grad_year")).alias("mean_experience"),
        mean(F.col("qual")).alias("mean_quality"),
        share_where(F.col("sex") == "M").alias("share_male"),
        share_where(race == "white").alias("share_white"),
        share_where(race == "black").alias("share_black"),
        share_where(race == "hispanic").alias("share_hispanic"),
        share_where(race == "asian").alias("share_asian"),
        mean(F.col("total_patients")).alias("total_patients"),
        mean(F.col(referrals_col).cast("double")).alias("unique_referrals"),
        count_distinct_with_null("npi").alias("observations"),
    )
    clean = nan_to_null if keep_infinite else nonfinite_to_null
    stats = [c for _, c in STATISTICS if c != "observations"]
    return agg.select(*by, F.col("include").cast("int").alias("include"), "role",
                      *[clean(F.col(c)).alias(c) for c in stats], "observations")


def balance_table(summary: DataFrame, headers: CohortHeaders = PLURAL,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Transpose a cohort summary into one row per statistic, cohorts as columns.

    An absent cohort gives an all-null column. Rows come sorted in report order
    (within each value of the ``by`` columns, when the summary has them).
    """
    cohort = F.when(F.lit(False), F.lit(None))
    for (include, role), name in zip(COHORTS, headers.columns):
        cohort = cohort.when((F.col("include") == include) & (F.col("role") == role), name)
    stacked = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(label).alias("variable"),
                 F.col(c).cast("double").alias("value"))
        for i, (label, c) in enumerate(STATISTICS, start=1)])
    # The summary has one row per cohort (and ``by`` value): in one partition the
    # transpose and the final sort need no shuffle.
    long = summary.coalesce(1).select(*by, cohort.alias("cohort"), F.inline(stacked))
    wide = long.groupBy(*by, "ordinal", "variable").pivot("cohort", list(headers.columns)) \
        .agg(F.first("value"))
    return wide.orderBy(*by, "ordinal").select(
        *by, "variable", *[F.col(c).cast("double").alias(c) for c in headers.columns])


def with_headers(table: DataFrame, headers: CohortHeaders = PLURAL,
                 digits: int | None = None) -> DataFrame:
    """Cohort columns under their written headers, optionally rounded half-to-even
    to ``digits`` places for a printed report."""
    out = table
    if digits is not None:
        out = out.withColumns({c: F.bround(F.col(c), digits) for c in headers.columns})
    return out.withColumnsRenamed(dict(zip(headers.columns, headers.headers)))


def _summary_sql(providers: str, referrals_col: str, keep_infinite: bool,
                 by: tuple[str, ...] = ()) -> str:
    """DuckDB statement of ``cohort_summary`` over a providers relation."""
    def clean(expr):
        if keep_infinite:
            return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"
        return f"CASE WHEN isfinite({expr}) THEN {expr} END"

    def mean(x):
        return clean(f"AVG(CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END)")

    def share(cond):
        return clean(f"AVG(CAST({cond} AS DOUBLE))")

    stats = [
        (mean('"Year" - birth'), "mean_age"),
        (mean('"Year" - grad_year'), "mean_experience"),
        (mean("qual"), "mean_quality"),
        (share("sex = 'M'"), "share_male"),
        (share("race = 'white'"), "share_white"),
        (share("race = 'black'"), "share_black"),
        (share("race = 'hispanic'"), "share_hispanic"),
        (share("race = 'asian'"), "share_asian"),
        (mean("total_patients"), "total_patients"),
        (mean(referrals_col), "unique_referrals"),
        ("COUNT(DISTINCT npi) + MAX(CASE WHEN npi IS NULL THEN 1 ELSE 0 END)", "observations"),
    ]
    cols = ",\n       ".join(f"{e} AS {n}" for e, n in stats)
    keys = "".join(f'"{b}", ' for b in by)
    return f"SELECT {keys}CAST(include AS INTEGER) AS include, role,\n       {cols}\n" \
           f"FROM ({providers}) GROUP BY {keys}include, role"


def _balance_sql(summary: str, headers: CohortHeaders, by: tuple[str, ...] = ()) -> str:
    """DuckDB statement of ``balance_table`` over a cohort summary relation."""
    keys = "".join(f'"{b}", ' for b in by)
    rows = " UNION ALL ".join(
        f"SELECT {keys}{i} AS ordinal, '{label}' AS variable, include, role, "
        f"CAST({col} AS DOUBLE) AS value FROM s"
        for i, (label, col) in enumerate(STATISTICS, start=1))
    cols = ", ".join(
        f"MAX(CASE WHEN include = {inc} AND role = '{role}' THEN value END) AS {name}"
        for (inc, role), name in zip(COHORTS, headers.columns))
    return f"WITH s AS ({summary}), l AS ({rows})\n" \
           f"SELECT {keys}variable, {cols} FROM l GROUP BY {keys}ordinal, variable " \
           f"ORDER BY {keys}ordinal"


def _inclusion_sql(degree: str | None, match_role: bool = False,
                   keep_num_ref: bool = False) -> str:
    """DuckDB statement of ``provider_inclusion`` with the given degree statement."""
    member_on = "r.npi IS NOT DISTINCT FROM m.npi" + (" AND r.role = m.role" if match_role else "")
    sql = (f"WITH roster AS ({referrals.roster_sql(keep_num_ref)}), "
           f"members AS ({referrals.ESTIMATION_MEMBERS_SQL})"
           + (f", deg AS ({degree})" if degree else "")
           + "\nSELECT r.*, COALESCE(m.include, 0) AS include"
           + (", d.deg" if degree else "")
           + f"\nFROM roster r LEFT JOIN members m ON {member_on}")
    if degree:
        deg_on = "r.npi IS NOT DISTINCT FROM d.npi" + (" AND r.role = 'doctor'" if match_role else "")
        sql += f"\nLEFT JOIN deg d ON {deg_on}"
    return sql


_OUT_DEGREE, _OUT_DEGREE_SAME_REGION = referrals.OUT_DEGREE_SQL, referrals.OUT_DEGREE_SAME_REGION_SQL

COHORT_SUMMARY_SQL = _summary_sql(_inclusion_sql(_OUT_DEGREE), "deg", False)
BALANCE_TABLE_SQL = _balance_sql(COHORT_SUMMARY_SQL, PLURAL)
BALANCE_TABLE_MATCHED_ROLES_SQL = _balance_sql(
    _summary_sql(_inclusion_sql(_OUT_DEGREE, match_role=True), "deg", False), PLURAL)
BALANCE_TABLE_SAME_REGION_DEGREE_SQL = _balance_sql(
    _summary_sql(_inclusion_sql(_OUT_DEGREE_SAME_REGION), "deg", False), PLURAL)
BALANCE_TABLE_NUM_REF_SQL = _balance_sql(
    _summary_sql(_inclusion_sql(None, keep_num_ref=True), "num_ref", True), SINGULAR)
BALANCE_TABLE_BY_YEAR_SQL = _balance_sql(
    _summary_sql(_inclusion_sql(_OUT_DEGREE), "deg", False, by=("Year",)), PLURAL, by=("Year",))
