"""What the referral data say about providers over time: attributes as known in a year,
doctors who moved, and the choices they had.

Every join and first-row choice is keyed by provider and year, so that a provider with many
referrals is no more than some rows of each year in these tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.frames import first_row_by, numbered_within

DOCTOR_FACTS = ("doc_sex", "doc_race", "total_pcp_patients")
SPECIALIST_FACTS = ("spec_sex", "spec_race", "spec_qual", "total_spec_patients")
CANDIDATE_FACTS = ("spec_sex", "spec_grad_year", "spec_qual", "total_spec_patients")
CANDIDATES = 10


def _known_from(initial: DataFrame, role: str, as_of: str, facts: Sequence[str]) -> DataFrame:
    """A provider's attributes from each year with a row until the next such year."""
    yearly = first_row_by(initial, [role, "Year"], "row_id", facts)
    following = F.lead("Year").over(Window.partitionBy(role).orderBy("Year"))
    return yearly.select(F.col(role).alias("__id"), F.col("Year").alias(as_of),
                         following.alias("__until"), *facts)


def referrals_as_of(full: DataFrame, initial: DataFrame) -> DataFrame:
    """Every referral with both providers' attributes as they were known in its year.

    They come from the provider's latest row in that role up to the referral's year, the
    first in order within a year; nulls in it stay. Referrals without one keep nulls.
    The attributes are looked up in hash tables, so the referrals of a very busy provider
    pass through a task one by one instead of being sorted in its memory.
    """
    found = full.select("doctor", "specialist", "Year", "doc_hrr", "spec_hrr", "num_ref")
    for role, as_of, facts in (("doctor", "doc_as_of", DOCTOR_FACTS),
                               ("specialist", "spec_as_of", SPECIALIST_FACTS)):
        known = _known_from(initial, role, as_of, facts)
        current = (F.col(role) == F.col("__id")) & (F.col("Year") >= F.col(as_of)) \
            & (F.col("__until").isNull() | (F.col("Year") < F.col("__until")))
        found = found.join(known.hint("shuffle_hash"), current, "left").drop("__id", "__until")
    return found


REFERRALS_AS_OF_SQL = """
WITH d AS (SELECT * FROM initial_referrals
           QUALIFY row_number() OVER (PARTITION BY doctor, "Year" ORDER BY row_id) = 1),
s AS (SELECT * FROM initial_referrals
      QUALIFY row_number() OVER (PARTITION BY specialist, "Year" ORDER BY row_id) = 1)
SELECT f.doctor, f.specialist, f."Year", f.doc_hrr, f.spec_hrr, f.num_ref,
       d."Year" AS doc_as_of, d.doc_sex, d.doc_race, d.total_pcp_patients,
       s."Year" AS spec_as_of, s.spec_sex, s.spec_race, s.spec_qual, s.total_spec_patients
FROM full_referrals f
ASOF LEFT JOIN d ON f.doctor = d.doctor AND f."Year" >= d."Year"
ASOF LEFT JOIN s ON f.specialist = s.specialist AND f."Year" >= s."Year"
"""


def yearly_regions(full: DataFrame, role: str, region: str) -> DataFrame:
    """The region in which a provider has most rows each year; the smallest of equal ones."""
    counts = full.where(F.col(region).isNotNull()).groupBy(role, "Year", region).count()
    return counts.groupBy(role, "Year").agg(
        F.min(F.struct(-F.col("count"), region)).getField(region).alias(region))


def _moves(regions: DataFrame) -> DataFrame:
    """Doctors seen in one region first and then, from ``moved`` on, in one other only."""
    stay = F.struct("first", "last", "doc_hrr")
    before, after = F.col("before"), F.col("after")
    return (regions.groupBy("doctor", "doc_hrr")
            .agg(F.min("Year").alias("first"), F.max("Year").alias("last"))
            .groupBy("doctor").agg(F.count(F.lit(1)).alias("regions"), F.min(stay).alias("before"),
                                   F.max(stay).alias("after"))
            .where((F.col("regions") == 2) & (before["last"] < after["first"]))
            .select("doctor", before["doc_hrr"].alias("origin"),
                    after["doc_hrr"].alias("destination"), after["first"].alias("moved")))


def moved_referrals(full: DataFrame, roster: DataFrame, quality: DataFrame) -> DataFrame:
    """The yearly referrals of doctors who moved, since the move, with what is known of both.

    ``quality`` has one row for each specialist. ``row_id`` is unique, but differs between
    runs; the result should be written before it is used.
    """
    doctor_regions = yearly_regions(full, "doctor", "doc_hrr")
    race = lambda role, name: roster.select(F.col("npi").alias(role), F.col("true_race").alias(name))
    return (full.join(_moves(doctor_regions), "doctor").where("Year >= moved")
            .groupBy("doctor", "specialist", "Year", "origin", "destination")
            .agg(F.max("num_ref").alias("num_ref"))
            .join(doctor_regions, ["doctor", "Year"], "left")
            .join(yearly_regions(full, "specialist", "spec_hrr"), ["specialist", "Year"], "left")
            .join(race("doctor", "doc_race"), "doctor", "left")
            .join(race("specialist", "spec_race"), "specialist", "left")
            .join(quality, "specialist", "left")
            .select(F.monotonically_increasing_id().alias("row_id"), "doctor", "specialist", "Year",
                    "origin", "destination", "doc_hrr", "spec_hrr", "num_ref", "doc_race",
                    "spec_race", "spec_qual", "total_spec_patients"))


# The rows without their ids, which are arbitrary.
MOVED_REFERRALS_SQL = """
WITH dr AS (SELECT doctor, "Year", doc_hrr FROM full_referrals WHERE doc_hrr IS NOT NULL GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY doctor, "Year" ORDER BY COUNT(*) DESC, doc_hrr) = 1),
sr AS (SELECT specialist, "Year", spec_hrr FROM full_referrals WHERE spec_hrr IS NOT NULL GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY specialist, "Year" ORDER BY COUNT(*) DESC, spec_hrr) = 1),
path AS (SELECT doctor, list(doc_hrr ORDER BY "Year") AS r, list("Year" ORDER BY "Year") AS y
         FROM dr GROUP BY doctor),
m AS (SELECT doctor, r[1] AS origin, r[-1] AS destination, y[list_position(r, r[-1])] AS moved
      FROM path WHERE len(list_distinct(r)) = 2
        AND len(list_filter(r, lambda x, i: i > 1 AND x <> r[i - 1])) = 1),
q AS (SELECT Specialist_ID, spec_qual, total_spec_patients
      FROM read_parquet(getvariable('referral_pairs_path'), file_row_number = true)
      QUALIFY row_number() OVER (PARTITION BY Specialist_ID ORDER BY file_row_number) = 1),
e AS (SELECT f.doctor, f.specialist, f."Year", m.origin, m.destination, MAX(f.num_ref) AS num_ref
      FROM full_referrals f JOIN m ON f.doctor = m.doctor AND f."Year" >= m.moved GROUP BY ALL)
SELECT e.doctor, e.specialist, e."Year", e.origin, e.destination, dr.doc_hrr, sr.spec_hrr, e.num_ref,
       a.true_race AS doc_race, b.true_race AS spec_race, q.spec_qual, q.total_spec_patients
FROM e LEFT JOIN dr ON e.doctor = dr.doctor AND e."Year" = dr."Year"
LEFT JOIN sr ON e.specialist = sr.specialist AND e."Year" = sr."Year"
LEFT JOIN race_roster a ON e.doctor = a.npi LEFT JOIN race_roster b ON e.specialist = b.npi
LEFT JOIN q ON e.specialist = q.Specialist_ID
"""


def choice_sets(initial: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """Each referral of a moving doctor beside other specialists of its region and year.

    The specialists of a region and year are dealt into groups of at most ``candidates``,
    and a referral's candidates are the whole group of its specialist. Dealing, instead of
    drawing for each referral, keeps the sets equal between runs.
    """
    place = ["Year", "spec_hrr"]
    links = (initial.where("spec_hrr IS NOT NULL").groupBy("doctor", "specialist", *place)
             .agg(F.min("row_id").alias("set_id")))
    groups = F.ceil(F.col("group_size") / candidates)
    dealt = numbered_within(links.select(*place, "specialist").distinct(), place, ["specialist"]) \
        .select(*place, "specialist", ((F.col("place") + 1) % groups).alias("group"))
    others = dealt.withColumnRenamed("specialist", "candidate")
    return (links.join(dealt, [*place, "specialist"]).join(others, [*place, "group"])
            .join(first_row_by(initial, ["doctor"], "row_id", ["doc_sex"]), "doctor")
            .withColumn("chosen", (F.col("candidate") == F.col("specialist")).cast("int"))
            .drop("specialist").withColumnRenamed("candidate", "specialist")
            .join(first_row_by(initial, ["specialist"], "row_id", CANDIDATE_FACTS), "specialist")
            .select("set_id", "doctor", "Year", "specialist", "chosen", "doc_sex", *CANDIDATE_FACTS))


CHOICE_SETS_SQL = """
WITH l AS (SELECT doctor, specialist, "Year", spec_hrr, MIN(row_id) AS set_id FROM initial_referrals
           WHERE spec_hrr IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT "Year", spec_hrr, specialist FROM l),
n AS (SELECT *, row_number() OVER (PARTITION BY "Year", spec_hrr ORDER BY specialist)
             % CAST(CEIL(COUNT(*) OVER (PARTITION BY "Year", spec_hrr) / 10.0) AS BIGINT) AS g FROM s),
d AS (SELECT doctor, doc_sex FROM initial_referrals
      QUALIFY row_number() OVER (PARTITION BY doctor ORDER BY row_id) = 1),
c AS (SELECT specialist, spec_sex, spec_grad_year, spec_qual, total_spec_patients
      FROM initial_referrals QUALIFY row_number() OVER (PARTITION BY specialist ORDER BY row_id) = 1)
SELECT l.set_id, l.doctor, l."Year", o.specialist, CAST(o.specialist = l.specialist AS INT) AS chosen,
       d.doc_sex, c.spec_sex, c.spec_grad_year, c.spec_qual, c.total_spec_patients
FROM l JOIN n ON l."Year" = n."Year" AND l.spec_hrr = n.spec_hrr AND l.specialist = n.specialist
JOIN n o ON o."Year" = n."Year" AND o.spec_hrr = n.spec_hrr AND o.g = n.g
JOIN d ON l.doctor = d.doctor JOIN c ON o.specialist = c.specialist
"""
