"""Referral preparation and provider profiles.

Input tables (see ``cohortlens.sources.schemas``): ``full_referrals`` (all yearly
doctor-to-specialist edges), ``initial_referrals`` (edges of doctors who moved, with
both providers' attributes and a unique file-order ``row_id``), ``estimation_quads``
(two doctors and two specialists per row) and ``hrr_areas`` (referral regions).

"First row" always means the row with the smallest ``row_id``; it is chosen with an
aggregate (``first_row_by``), never with ``dropDuplicates``, whose survivor is arbitrary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import code_text, count_distinct_with_null, value_text
from cohortlens.operators.frames import (first_row_by, first_row_with_order, left_join_null_safe,
                                         prefixed_columns, strip_prefix_names)

ROLE_DOCTOR = "doctor"
ROLE_SPECIALIST = "specialist"


def same_region_referrals(full: DataFrame) -> DataFrame:
    """Edges whose doctor and specialist share a referral region.

    Deliberately not null-safe: a missing region on either side drops the edge.
    Map-only, so no key skew can slow it down; the not-null tests reach the scan.
    """
    return full.where(F.col("doc_hrr") == F.col("spec_hrr"))


SAME_REGION_REFERRALS_SQL = """
SELECT doctor, specialist, "Year", doc_hrr, spec_hrr, num_ref
FROM full_referrals WHERE doc_hrr = spec_hrr
"""


def movers(initial: DataFrame, order: str = "row_id") -> DataFrame:
    """Each doctor's origin and destination region from the doctor's first row."""
    return first_row_by(initial, ["doctor"], order, ["origin", "destination"])


MOVERS_SQL = """
SELECT doctor, arg_min_null(origin, row_id) AS origin, arg_min_null(destination, row_id) AS destination
FROM initial_referrals GROUP BY doctor
"""


def out_degree(initial: DataFrame) -> DataFrame:
    """Distinct specialists per doctor over all years; a null specialist counts as one."""
    return initial.groupBy(F.col("doctor").alias("npi")) \
        .agg(count_distinct_with_null("specialist").alias("deg"))


OUT_DEGREE_SQL = """
SELECT doctor AS npi, CAST(COUNT(DISTINCT specialist) + MAX(CASE WHEN specialist IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS deg
FROM initial_referrals GROUP BY doctor
"""


def out_degree_same_region(full: DataFrame) -> DataFrame:
    """Distinct same-region specialists per doctor in the full referral data.

    Spark plans the distinct count in two steps: rows are first reduced to distinct
    (doctor, specialist) pairs hashed on both columns, then counted per doctor from
    partial counts, so one very active doctor does not land in a single task.
    """
    return same_region_referrals(full).groupBy(F.col("doctor").alias("npi")) \
        .agg(F.count_distinct("specialist").alias("deg"))


OUT_DEGREE_SAME_REGION_SQL = """
SELECT doctor AS npi, CAST(COUNT(DISTINCT specialist) AS BIGINT) AS deg
FROM full_referrals WHERE doc_hrr = spec_hrr GROUP BY doctor
"""


def estimation_members(quads: DataFrame, doctor_cols=("doc1", "doc2"),
                       specialist_cols=("spec1", "spec2")) -> DataFrame:
    """Distinct (role, npi) over the quads' id columns; include is always 1.

    A null id is kept as a value. An id used in both roles gives two rows.
    """
    slots = [F.struct(F.lit(ROLE_DOCTOR).alias("role"), F.col(c).alias("npi"))
             for c in doctor_cols]
    slots += [F.struct(F.lit(ROLE_SPECIALIST).alias("role"), F.col(c).alias("npi"))
              for c in specialist_cols]
    return quads.select(F.inline(F.array(*slots))).distinct() \
        .withColumn("include", F.lit(1))


ESTIMATION_MEMBERS_SQL = """
SELECT DISTINCT role, npi, 1 AS include FROM (
  SELECT 'doctor' AS role, doc1 AS npi FROM estimation_quads
  UNION ALL SELECT 'doctor', doc2 FROM estimation_quads
  UNION ALL SELECT 'specialist', spec1 FROM estimation_quads
  UNION ALL SELECT 'specialist', spec2 FROM estimation_quads)
"""


def _profiles(initial: DataFrame, id_col: str, prefix: str, extra: dict[str, str],
              order: str, order_as: str | None = None) -> DataFrame:
    """First-row attributes of one role: prefixed columns stripped, ``extra`` renamed.

    ``order_as`` also returns the chosen row's ordering value under that name.
    """
    attrs = [c for c in prefixed_columns(initial, prefix) if c != id_col]
    names = strip_prefix_names(attrs, prefix)
    renamed = {**names, **extra}
    chosen = list(dict.fromkeys([*attrs, *extra]))
    if order_as:
        firsts = first_row_with_order(initial, [id_col], order, order_as, chosen)
        lead = [F.col(order_as)]
    else:
        firsts = first_row_by(initial, [id_col], order, chosen)
        lead = []
    return firsts.select(F.col(id_col).alias("npi"), *lead,
                         *[F.col(f"`{c}`").alias(renamed[c]) for c in chosen])


def doctor_profiles(initial: DataFrame, order: str = "row_id",
                    with_num_ref: bool = True, order_as: str | None = None) -> DataFrame:
    """One row per doctor: the ``doc_`` columns without the prefix, plus
    ``total_patients``, ``Year``, ``num_ref`` and ``qual`` (the row's ``spec_qual``)
    from the doctor's first row. ``spec`` stays the numeric specialty code."""
    extra = {"total_pcp_patients": "total_patients", "Year": "Year"}
    if with_num_ref:
        extra["num_ref"] = "num_ref"
    extra["spec_qual"] = "qual"
    return _profiles(initial, "doctor", "doc_", extra, order, order_as)


DOCTOR_PROFILES_SQL = """
SELECT doctor AS npi, doc_hrr AS hrr, doc_sex AS sex, doc_race AS race, doc_birth AS birth,
       doc_grad_year AS grad_year, doc_spec AS spec, total_pcp_patients AS total_patients,
       "Year", num_ref, spec_qual AS qual
FROM initial_referrals
QUALIFY row_number() OVER (PARTITION BY doctor ORDER BY row_id) = 1
"""


def specialist_profiles(initial: DataFrame, order: str = "row_id",
                        order_as: str | None = None) -> DataFrame:
    """One row per specialist: the ``spec_`` columns without the prefix (``spec_qual``
    becomes ``qual``, ``spec_spec`` becomes ``spec``), ``total_patients`` and ``Year``
    from the specialist's first row."""
    extra = {"total_spec_patients": "total_patients", "Year": "Year"}
    return _profiles(initial, "specialist", "spec_", extra, order, order_as)


SPECIALIST_PROFILES_SQL = """
SELECT specialist AS npi, spec_hrr AS hrr, spec_qual AS qual, spec_sex AS sex,
       spec_race AS race, spec_birth AS birth, spec_grad_year AS grad_year, spec_spec AS spec,
       total_spec_patients AS total_patients, "Year"
FROM initial_referrals
QUALIFY row_number() OVER (PARTITION BY specialist ORDER BY row_id) = 1
"""


ROSTER_COLUMNS = ["npi", "role", "hrr", "sex", "race", "birth", "grad_year", "spec", "qual",
                  "total_patients", "Year"]


def provider_roster(doctors: DataFrame, specialists: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Doctor rows (role 'doctor', quality null, code as text) followed by specialist
    rows. ``keep`` names extra doctor columns to carry, null for specialists."""
    doc = doctors.withColumns({
        "role": F.lit(ROLE_DOCTOR),
        "qual": F.lit(None).cast("double"),
        "spec": code_text("spec"),
    })
    spe = specialists.withColumns({"role": F.lit(ROLE_SPECIALIST),
                                   "spec": F.col("spec").cast("string")})
    cols = ROSTER_COLUMNS + list(keep)
    return doc.select(*cols).unionByName(spe.select(*[c for c in cols if c in spe.columns]),
                                         allowMissingColumns=True).select(*cols)


# The provider roster: doctor rows (code as text, quality null) and specialist rows.
def roster_sql(keep_num_ref: bool = False) -> str:
    """DuckDB statement of ``provider_roster`` (optionally with the doctors' num_ref)."""
    doc_extra = ', num_ref' if keep_num_ref else ''
    spec_extra = ', CAST(NULL AS DOUBLE) AS num_ref' if keep_num_ref else ''
    return f"""
SELECT npi, 'doctor' AS role, hrr, sex, race, birth, grad_year,
       CASE WHEN spec = floor(spec) THEN CAST(CAST(spec AS BIGINT) AS VARCHAR)
            ELSE CAST(spec AS VARCHAR) END AS spec,
       CAST(NULL AS DOUBLE) AS qual, total_patients, "Year"{doc_extra}
FROM ({DOCTOR_PROFILES_SQL})
UNION ALL
SELECT npi, 'specialist', hrr, sex, race, birth, grad_year, spec, qual, total_patients,
       "Year"{spec_extra}
FROM ({SPECIALIST_PROFILES_SQL})
"""


PROVIDER_ROSTER_SQL = roster_sql()


def provider_inclusion(roster: DataFrame, members: DataFrame, degree: DataFrame | None,
                       match_role: bool = False) -> DataFrame:
    """Attach the sample flag and the referral degree to every roster row.

    By default both attach by id alone: a roster row repeats once per member row with
    its id whatever the member's role, and a specialist who also refers gets a degree.
    ``match_role=True`` joins members on (npi, role) and gives degrees to doctors only.
    Joins are null-safe; neither side is forced to broadcast, since both grow with
    the data.
    """
    keys = ["npi", "role"] if match_role else ["npi"]
    flags = members.select(*keys, F.col("include").cast("int").alias("include"))
    out = left_join_null_safe(roster, flags, keys) \
        .withColumn("include", F.coalesce(F.col("include"), F.lit(0)))
    if degree is not None:
        deg = degree.select("npi", "deg")
        if match_role:
            deg = deg.withColumn("role", F.lit(ROLE_DOCTOR))
            out = left_join_null_safe(out, deg, ["npi", "role"])
        else:
            out = left_join_null_safe(out, deg, ["npi"])
    return out


PROVIDER_INCLUSION_SQL = f"""
WITH roster AS ({PROVIDER_ROSTER_SQL}),
members AS ({ESTIMATION_MEMBERS_SQL}),
deg AS ({OUT_DEGREE_SQL})
SELECT r.*, COALESCE(m.include, 0) AS include, d.deg
FROM roster r
LEFT JOIN members m ON r.npi IS NOT DISTINCT FROM m.npi
LEFT JOIN deg d ON r.npi IS NOT DISTINCT FROM d.npi
"""


def specialist_quality(pairs: DataFrame) -> DataFrame:
    """Quality and patient total per specialist from its first row in file order.

    File order is (file path, row position) from the scan's ``_metadata`` columns, so
    ``pairs`` must be a direct file read.
    """
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    firsts = first_row_by(pairs.select("*", order.alias("__file_order")), ["Specialist_ID"],
                          "__file_order", ["spec_qual", "total_spec_patients"])
    return firsts.withColumnRenamed("Specialist_ID", "specialist")


SPECIALIST_QUALITY_SQL = """
SELECT Specialist_ID AS specialist, spec_qual, total_spec_patients
FROM read_parquet(getvariable('referral_pairs_path'), file_row_number = true)
QUALIFY row_number() OVER (PARTITION BY Specialist_ID ORDER BY file_row_number) = 1
"""


def mainland_regions(hrr: DataFrame) -> DataFrame:
    """Regions whose raw city name starts with neither 'AK' nor 'HI'; null drops."""
    city = F.col("hrrcity")
    return hrr.where(~city.startswith("AK") & ~city.startswith("HI"))


MAINLAND_REGIONS_SQL = """
SELECT hrrnum, hrrcity, hrrstate FROM hrr_areas
WHERE NOT starts_with(hrrcity, 'AK') AND NOT starts_with(hrrcity, 'HI')
"""


def mainland_same_region_referrals(full: DataFrame, hrr: DataFrame) -> DataFrame:
    """Same-region edges in mainland regions.

    A semi join against the region list, which is a fixed set of a few hundred
    regions; the planner broadcasts it when its measured size is under the threshold.
    """
    regions = mainland_regions(hrr).select(F.col("hrrnum"))
    edges = same_region_referrals(full)
    return edges.join(regions, edges["doc_hrr"] == regions["hrrnum"], "left_semi")


MAINLAND_SAME_REGION_REFERRALS_SQL = """
SELECT doctor, specialist, "Year", doc_hrr, spec_hrr, num_ref FROM full_referrals
WHERE doc_hrr = spec_hrr AND doc_hrr IN (
  SELECT hrrnum FROM hrr_areas
  WHERE NOT starts_with(hrrcity, 'AK') AND NOT starts_with(hrrcity, 'HI'))
"""


def mover_destination_share(initial: DataFrame, order: str = "row_id") -> DataFrame:
    """Per doctor: rows, rows whose specialist region is the doctor's destination, share.

    Rows are first counted per (doctor, spec_hrr), which is at most one row per region
    for even the busiest doctor, and only those counts are joined to the movers.
    """
    moved = movers(initial, order).select("doctor", "destination")
    by_region = initial.groupBy("doctor", "spec_hrr").agg(F.count(F.lit(1)).alias("n"))
    joined = by_region.join(moved, "doctor")
    return joined.groupBy("doctor").agg(
        F.first("destination").alias("destination"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("spec_hrr") == F.col("destination"), F.col("n"))),
                   F.lit(0)).alias("to_destination"),
    ).withColumn("share", F.try_divide(F.col("to_destination").cast("double"),
                                       F.col("rows").cast("double")))


MOVER_DESTINATION_SHARE_SQL = """
WITH m AS (SELECT doctor, arg_min_null(destination, row_id) AS destination
           FROM initial_referrals GROUP BY doctor)
SELECT i.doctor, m.destination, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN i.spec_hrr = m.destination THEN 1 ELSE 0 END) AS BIGINT) AS to_destination,
       CAST(SUM(CASE WHEN i.spec_hrr = m.destination THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS share
FROM initial_referrals i JOIN m ON i.doctor = m.doctor
GROUP BY i.doctor, m.destination
"""


def mover_flows(initial: DataFrame, hrr: DataFrame, order: str = "row_id") -> DataFrame:
    """Movers per (origin, destination), with both regions' city names."""
    flows = movers(initial, order).groupBy("origin", "destination") \
        .agg(F.count(F.lit(1)).alias("movers"))
    cities = hrr.select("hrrnum", "hrrcity")
    o = cities.select(F.col("hrrnum").alias("__o"), F.col("hrrcity").alias("origin_city"))
    d = cities.select(F.col("hrrnum").alias("__d"), F.col("hrrcity").alias("destination_city"))
    out = flows.join(o, flows["origin"] == o["__o"], "left") \
        .join(d, flows["destination"] == d["__d"], "left")
    return out.select("origin", "destination", "origin_city", "destination_city", "movers")


MOVER_FLOWS_SQL = """
WITH m AS (SELECT doctor, arg_min_null(origin, row_id) AS origin, arg_min_null(destination, row_id) AS destination
           FROM initial_referrals GROUP BY doctor),
f AS (SELECT origin, destination, COUNT(*) AS movers FROM m GROUP BY origin, destination)
SELECT f.origin, f.destination, o.hrrcity AS origin_city, d.hrrcity AS destination_city, f.movers
FROM f LEFT JOIN hrr_areas o ON f.origin = o.hrrnum LEFT JOIN hrr_areas d ON f.destination = d.hrrnum
"""

DOCTOR_ATTRIBUTES = ("doc_sex", "doc_race", "doc_birth", "doc_grad_year", "doc_spec", "origin",
                     "destination")
SPECIALIST_ATTRIBUTES = ("spec_sex", "spec_race", "spec_birth", "spec_grad_year", "spec_spec",
                         "spec_qual")


def profile_conflicts(initial: DataFrame, order: str = "row_id") -> DataFrame:
    """(role, npi, attribute) whose values differ between a provider's rows.

    Attributes are unpivoted to text (whole numbers without a fraction), then one
    aggregate per (role, npi, attribute) counts distinct values, null counting as
    one, and keeps the value of the first row.
    """
    schema = {f.name: f.dataType for f in initial.schema.fields}

    def long(role: str, id_col: str, attrs) -> DataFrame:
        slots = [F.struct(F.lit(a).alias("attribute"),
                          value_text(F.col(a), schema[a]).alias("value")) for a in attrs]
        return initial.select(F.lit(role).alias("role"), F.col(id_col).alias("npi"),
                              F.col(order).alias("__order"), F.inline(F.array(*slots)))

    rows = long(ROLE_DOCTOR, "doctor", DOCTOR_ATTRIBUTES).unionByName(
        long(ROLE_SPECIALIST, "specialist", SPECIALIST_ATTRIBUTES))
    agg = rows.groupBy("role", "npi", "attribute").agg(
        count_distinct_with_null("value").alias("n_values"),
        F.min(F.struct("__order", "value")).alias("__first"))
    return agg.where(F.col("n_values") > 1).select(
        "role", "npi", "attribute", "n_values", F.col("__first.value").alias("first_value"))


PROFILE_CONFLICTS_SQL = """
WITH long AS (
  SELECT 'doctor' AS role, doctor AS npi, row_id, attribute, value FROM (
    SELECT doctor, row_id,
      doc_sex, doc_race, CAST(doc_birth AS VARCHAR) AS doc_birth,
      CAST(doc_grad_year AS VARCHAR) AS doc_grad_year,
      CASE WHEN doc_spec = floor(doc_spec) THEN CAST(CAST(doc_spec AS BIGINT) AS VARCHAR)
           ELSE CAST(doc_spec AS VARCHAR) END AS doc_spec,
      CAST(origin AS VARCHAR) AS origin, CAST(destination AS VARCHAR) AS destination
    FROM initial_referrals)
  UNPIVOT INCLUDE NULLS (value FOR attribute IN
    (doc_sex, doc_race, doc_birth, doc_grad_year, doc_spec, origin, destination))
  UNION ALL
  SELECT 'specialist', specialist, row_id, attribute, value FROM (
    SELECT specialist, row_id, spec_sex, spec_race, CAST(spec_birth AS VARCHAR) AS spec_birth,
      CAST(spec_grad_year AS VARCHAR) AS spec_grad_year, spec_spec,
      CASE WHEN spec_qual = floor(spec_qual) THEN CAST(CAST(spec_qual AS BIGINT) AS VARCHAR)
           ELSE CAST(spec_qual AS VARCHAR) END AS spec_qual
    FROM initial_referrals)
  UNPIVOT INCLUDE NULLS (value FOR attribute IN
    (spec_sex, spec_race, spec_birth, spec_grad_year, spec_spec, spec_qual)))
SELECT role, npi, attribute,
       COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_min_null(value, row_id) AS first_value
FROM long GROUP BY role, npi, attribute
HAVING COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""


def quad_providers_missing(quads: DataFrame, initial: DataFrame) -> DataFrame:
    """Sample members with no profile in the same role, with the quads naming them.

    A null id never matches a profile, so it is always reported.
    """
    slots = [F.struct(F.lit(ROLE_DOCTOR).alias("role"), F.col(c).alias("npi"))
             for c in ("doc1", "doc2")]
    slots += [F.struct(F.lit(ROLE_SPECIALIST).alias("role"), F.col(c).alias("npi"))
              for c in ("spec1", "spec2")]
    named = quads.select("quad_id", F.inline(F.array(*slots)))
    counts = named.groupBy("role", "npi").agg(F.count_distinct("quad_id").alias("quads"))
    roster_keys = initial.select(F.lit(ROLE_DOCTOR).alias("r_role"), F.col("doctor").alias("r_npi")) \
        .unionByName(initial.select(F.lit(ROLE_SPECIALIST).alias("r_role"),
                                    F.col("specialist").alias("r_npi"))).distinct()
    cond = (counts["role"] == roster_keys["r_role"]) & (counts["npi"] == roster_keys["r_npi"])
    return counts.join(roster_keys, cond, "left_anti")


QUAD_PROVIDERS_MISSING_SQL = """
WITH named AS (
  SELECT quad_id, 'doctor' AS role, doc1 AS npi FROM estimation_quads
  UNION ALL SELECT quad_id, 'doctor', doc2 FROM estimation_quads
  UNION ALL SELECT quad_id, 'specialist', spec1 FROM estimation_quads
  UNION ALL SELECT quad_id, 'specialist', spec2 FROM estimation_quads),
counts AS (SELECT role, npi, COUNT(DISTINCT quad_id) AS quads FROM named GROUP BY role, npi),
roster AS (SELECT DISTINCT 'doctor' AS role, doctor AS npi FROM initial_referrals
           UNION SELECT DISTINCT 'specialist', specialist FROM initial_referrals)
SELECT c.role, c.npi, c.quads FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.role = c.role AND r.npi = c.npi)
"""


def estimation_sample_by_year(quads: DataFrame) -> DataFrame:
    """Per year: quads, distinct quads, distinct doctors and distinct specialists."""
    per_quad = quads.groupBy("Year").agg(
        F.count(F.lit(1)).alias("quads"),
        F.count_distinct(F.struct("doc1", "spec1", "doc2", "spec2")).alias("distinct_quads"))
    slots = [F.struct(F.lit("d").alias("kind"), F.col(c).alias("id")) for c in ("doc1", "doc2")]
    slots += [F.struct(F.lit("s").alias("kind"), F.col(c).alias("id")) for c in ("spec1", "spec2")]
    ids = quads.select("Year", F.inline(F.array(*slots))).distinct()
    per_id = ids.groupBy("Year").agg(
        F.count(F.when(F.col("kind") == "d", F.lit(1))).alias("doctors"),
        F.count(F.when((F.col("kind") == "s") & F.col("id").isNotNull(), F.lit(1)))
        .alias("specialists"))
    return per_quad.join(per_id, "Year", "left") \
        .select("Year", "quads", "distinct_quads", "doctors", "specialists")


ESTIMATION_SAMPLE_BY_YEAR_SQL = """
WITH q AS (SELECT "Year", COUNT(*) AS quads,
                  COUNT(DISTINCT (doc1, spec1, doc2, spec2)) AS distinct_quads
           FROM estimation_quads GROUP BY "Year"),
ids AS (SELECT DISTINCT "Year", kind, id FROM (
   SELECT "Year", 'd' AS kind, doc1 AS id FROM estimation_quads
   UNION ALL SELECT "Year", 'd', doc2 FROM estimation_quads
   UNION ALL SELECT "Year", 's', spec1 FROM estimation_quads
   UNION ALL SELECT "Year", 's', spec2 FROM estimation_quads)),
p AS (SELECT "Year", COUNT(*) FILTER (WHERE kind = 'd') AS doctors,
             COUNT(*) FILTER (WHERE kind = 's' AND id IS NOT NULL) AS specialists
      FROM ids GROUP BY "Year")
SELECT q."Year", q.quads, q.distinct_quads, p.doctors, p.specialists FROM q LEFT JOIN p ON q."Year" = p."Year"
"""


def referral_homophily(initial: DataFrame, attributes: tuple[str, ...] = ("race", "sex"),
                       by: tuple[str, ...] = ()) -> DataFrame:
    """How often doctors refer to specialists who share an attribute, against chance.

    For each attribute, group of ``by`` and doctor value: ``edges`` with both values
    present, ``same`` of them where the specialist's value is equal, ``share`` =
    same / edges, ``expected_share`` = the share of all such edges of the group (any
    doctor) whose specialist has that value, and ``excess`` = share - expected_share.
    Edges are counted as they occur, repeats included; rows with a null ``by`` value
    are left out. Two small aggregates joined on the group and value; the
    specialist-value totals are a window over that aggregate, keyed by the group.
    """
    keys = [F.col(c) for c in by]
    parts = []
    for a in attributes:
        d, s = F.col(f"doc_{a}"), F.col(f"spec_{a}")
        present = d.isNotNull() & s.isNotNull()
        for c in keys:
            present = present & c.isNotNull()
        rows = initial.where(present)
        observed = rows.groupBy(*keys, d.alias("doctor_value")).agg(
            F.count(F.lit(1)).alias("edges"), F.count_if(d == s).alias("same"))
        # A few rows per group (one per specialist value): the window gives their totals.
        marginal = rows.groupBy(*keys, s.alias("doctor_value")) \
            .agg(F.count(F.lit(1)).alias("__spec")) \
            .withColumn("__total", F.sum("__spec").over(Window.partitionBy(*keys)))
        part = observed.join(marginal, [*by, "doctor_value"], "left")
        share = F.try_divide(F.col("same").cast("double"), F.col("edges").cast("double"))
        expected = F.coalesce(F.try_divide(F.col("__spec").cast("double"),
                                           F.col("__total").cast("double")), F.lit(0.0))
        parts.append(part.select(F.lit(a).alias("attribute"), *by, "doctor_value", "edges",
                                 "same", share.alias("share"),
                                 expected.alias("expected_share"),
                                 (share - expected).alias("excess")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referral_homophily_by_region(initial: DataFrame,
                                 attributes: tuple[str, ...] = ("race", "sex")) -> DataFrame:
    """Homophily within each referral region: edges grouped by the doctor's region
    that year (``hrr``), with the expected share taken from the specialists referred
    to in that region. Edges without a doctor region are left out."""
    regional = initial.withColumnRenamed("doc_hrr", "hrr")
    return referral_homophily(regional, attributes, by=("hrr",))


REFERRAL_HOMOPHILY_SQL = """
WITH r AS (SELECT doc_race AS d, spec_race AS s, 'race' AS attribute FROM initial_referrals
           WHERE doc_race IS NOT NULL AND spec_race IS NOT NULL
           UNION ALL
           SELECT doc_sex, spec_sex, 'sex' FROM initial_referrals
           WHERE doc_sex IS NOT NULL AND spec_sex IS NOT NULL),
o AS (SELECT attribute, d, COUNT(*) AS edges, COUNT(*) FILTER (WHERE d = s) AS same
      FROM r GROUP BY attribute, d),
m AS (SELECT attribute, s, COUNT(*) AS n FROM r GROUP BY attribute, s),
t AS (SELECT attribute, COUNT(*) AS total FROM r GROUP BY attribute)
SELECT o.attribute, o.d AS doctor_value, o.edges, o.same,
       CAST(o.same AS DOUBLE) / CAST(o.edges AS DOUBLE) AS share,
       CAST(COALESCE(m.n, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS expected_share,
       CAST(o.same AS DOUBLE) / CAST(o.edges AS DOUBLE)
         - CAST(COALESCE(m.n, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS excess
FROM o JOIN t ON o.attribute = t.attribute
LEFT JOIN m ON m.attribute = o.attribute AND m.s = o.d
"""


REFERRAL_HOMOPHILY_BY_REGION_SQL = """
WITH r AS (SELECT doc_hrr AS hrr, doc_race AS d, spec_race AS s, 'race' AS attribute
           FROM initial_referrals
           WHERE doc_hrr IS NOT NULL AND doc_race IS NOT NULL AND spec_race IS NOT NULL
           UNION ALL
           SELECT doc_hrr, doc_sex, spec_sex, 'sex' FROM initial_referrals
           WHERE doc_hrr IS NOT NULL AND doc_sex IS NOT NULL AND spec_sex IS NOT NULL),
o AS (SELECT attribute, hrr, d, COUNT(*) AS edges, COUNT(*) FILTER (WHERE d = s) AS same
      FROM r GROUP BY attribute, hrr, d),
m AS (SELECT attribute, hrr, s, COUNT(*) AS n FROM r GROUP BY attribute, hrr, s),
t AS (SELECT attribute, hrr, COUNT(*) AS total FROM r GROUP BY attribute, hrr)
SELECT o.attribute, o.hrr, o.d AS doctor_value, o.edges, o.same,
       CAST(o.same AS DOUBLE) / CAST(o.edges AS DOUBLE) AS share,
       CAST(COALESCE(m.n, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS expected_share,
       CAST(o.same AS DOUBLE) / CAST(o.edges AS DOUBLE)
         - CAST(COALESCE(m.n, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS excess
FROM o JOIN t ON o.attribute = t.attribute AND o.hrr = t.hrr
LEFT JOIN m ON m.attribute = o.attribute AND m.hrr = o.hrr AND m.s = o.d
"""


def mover_homophily_shift(initial: DataFrame, attributes: tuple[str, ...] = ("race", "sex"),
                          order: str = "row_id") -> DataFrame:
    """How each moving doctor's same-attribute referral share changes with the move.

    Origin and destination come from the doctor's first row (``movers``). A referral
    row counts at the origin when its ``doc_hrr`` equals the origin and at the
    destination when it equals the destination; a null ``doc_hrr`` counts nowhere.
    Per doctor and attribute: ``*_edges`` are rows with both values present,
    ``*_same`` those with equal values, ``*_share`` = same / edges (null without
    edges) and ``change`` = destination_share - origin_share. Every mover gets one
    row per attribute. Rows are first reduced per (doctor, region, attribute), so
    only those counts meet the one-row-per-doctor origin table in the join.
    """
    firsts = movers(initial, order)
    slots = [F.struct(F.lit(a).alias("attribute"), F.col(f"doc_{a}").alias("d"),
                      F.col(f"spec_{a}").alias("s")) for a in attributes]
    per_region = initial.select("doctor", "doc_hrr", F.inline(F.array(*slots))) \
        .groupBy("doctor", "doc_hrr", "attribute").agg(
            F.count_if(F.col("d").isNotNull() & F.col("s").isNotNull()).alias("edges"),
            F.count_if(F.col("d") == F.col("s")).alias("same"))
    # Every mover has referral rows (movers come from them), so an inner join keeps
    # one group per (doctor, attribute).
    joined = firsts.join(per_region, "doctor")
    sums = []
    for side in ("origin", "destination"):
        here = F.coalesce(F.col("doc_hrr") == F.col(side), F.lit(False))
        sums += [F.sum(F.when(here, F.col("edges")).otherwise(0)).alias(f"{side}_edges"),
                 F.sum(F.when(here, F.col("same")).otherwise(0)).alias(f"{side}_same")]
    counts = joined.groupBy("doctor", "attribute", "origin", "destination").agg(*sums)
    shares = {side: F.try_divide(F.col(f"{side}_same").cast("double"),
                                 F.col(f"{side}_edges").cast("double"))
              for side in ("origin", "destination")}
    return counts.select(
        "doctor", "attribute", "origin", "destination",
        "origin_edges", "origin_same", shares["origin"].alias("origin_share"),
        "destination_edges", "destination_same", shares["destination"].alias("destination_share"),
        (shares["destination"] - shares["origin"]).alias("change"))


MOVER_HOMOPHILY_SHIFT_SQL = """
WITH f AS (SELECT doctor, arg_min_null(origin, row_id) AS origin,
                  arg_min_null(destination, row_id) AS destination
           FROM initial_referrals GROUP BY doctor),
r AS (SELECT doctor, doc_hrr, 'race' AS attribute, doc_race AS d, spec_race AS s
      FROM initial_referrals
      UNION ALL SELECT doctor, doc_hrr, 'sex', doc_sex, spec_sex FROM initial_referrals),
c AS (SELECT f.doctor, r.attribute, f.origin, f.destination,
        COUNT(*) FILTER (WHERE r.doc_hrr = f.origin AND r.d IS NOT NULL AND r.s IS NOT NULL)
          AS origin_edges,
        COUNT(*) FILTER (WHERE r.doc_hrr = f.origin AND r.d = r.s) AS origin_same,
        COUNT(*) FILTER (WHERE r.doc_hrr = f.destination AND r.d IS NOT NULL AND r.s IS NOT NULL)
          AS destination_edges,
        COUNT(*) FILTER (WHERE r.doc_hrr = f.destination AND r.d = r.s) AS destination_same
      FROM f JOIN r ON r.doctor = f.doctor
      GROUP BY f.doctor, r.attribute, f.origin, f.destination)
SELECT doctor, attribute, origin, destination,
       origin_edges, origin_same,
       CAST(origin_same AS DOUBLE) / NULLIF(CAST(origin_edges AS DOUBLE), 0) AS origin_share,
       destination_edges, destination_same,
       CAST(destination_same AS DOUBLE) / NULLIF(CAST(destination_edges AS DOUBLE), 0)
         AS destination_share,
       CAST(destination_same AS DOUBLE) / NULLIF(CAST(destination_edges AS DOUBLE), 0)
         - CAST(origin_same AS DOUBLE) / NULLIF(CAST(origin_edges AS DOUBLE), 0) AS change
FROM c
"""
