"""Ingestion jobs: read an input under its declared schema, check rows, and write a
clean table and a quarantine table.

Every job scans its input once. Each row gets a ``status``: ``clean`` or the
reason it was rejected. The rows are written in one pass to a table partitioned
by ``status``; the folder ``status=clean`` is the clean table and the other
partitions form the quarantine, whose reason is the partition value. Jobs are
map-only unless a check needs a grouping, so a very busy key cannot hold them up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from cohortlens.functions.columns import trim_to_null
from cohortlens.operators.choices import choice_feature_columns, choice_set_check
from cohortlens.operators.evaluation import clean_vote
from cohortlens.sources import schemas
from cohortlens.sources.sinks import write_table
from cohortlens.sources.tables import (bind_schema, has_quoted_line_breaks, read_csv_declared,
                                       with_file_row)

CLEAN = "clean"


@dataclass
class IngestResult:
    clean: DataFrame
    clean_path: str
    table_path: str
    side_tables: dict[str, str]

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected rows with their reason in ``status``."""
        return spark.read.parquet(self.table_path).where(F.col("status") != CLEAN)


def first_missing(columns: list[str]) -> Column:
    """'missing <col>' for the first null column in order, else 'clean'."""
    status = F.when(F.lit(False), F.lit(None))
    for c in columns:
        status = status.when(F.col(c).isNull(), F.lit(f"missing {c}"))
    return status.otherwise(F.lit(CLEAN))


def _write_split(spark: SparkSession, tagged: DataFrame, out_dir: str, name: str,
                 columns: list[str]) -> IngestResult:
    path = write_table(tagged, f"{out_dir}/{name}", partition_by=["status"])
    clean_path = f"{path}/status={CLEAN}"
    # An all-rejected input leaves no clean folder; an empty frame keeps the schema.
    # Only a missing folder is handled here; any other read error propagates.
    try:
        clean = spark.read.parquet(clean_path).select(*columns)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        clean = tagged.where(F.lit(False)).select(*columns)
    return IngestResult(clean, clean_path, path, {})


def _trimmed_strings(df: DataFrame, keep_raw: Column) -> list[Column]:
    """Trim every string column (empty becomes null) except on rows where ``keep_raw``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(keep_raw, c).otherwise(trim_to_null(c))
        cols.append(c.alias(field.name))
    return cols


def ingest_full_referrals(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Clean edges have doctor, specialist and Year; all other rows are kept as read."""
    df = bind_schema(raw, schemas.FULL_REFERRALS)
    tagged = df.withColumn("status", first_missing(["doctor", "specialist", "Year"]))
    return _write_split(spark, tagged, out_dir, "full_referrals", df.columns)


def ingest_initial_referrals(spark: SparkSession, raw: DataFrame,
                             out_dir: str) -> IngestResult:
    """Clean rows have row_id, doctor, specialist and Year, with trimmed text."""
    df = bind_schema(raw, schemas.INITIAL_REFERRALS)
    status = first_missing(["row_id", "doctor", "specialist", "Year"])
    tagged = df.withColumn("status", status)
    tagged = tagged.select(*_trimmed_strings(df, F.col("status") != CLEAN), "status")
    return _write_split(spark, tagged, out_dir, "initial_referrals", df.columns)


def ingest_race_predictions(spark: SparkSession, raw: DataFrame,
                            out_dir: str) -> IngestResult:
    """Clean rows have an npi; text trimmed, then the vote column cleaned."""
    df = bind_schema(raw, schemas.RACE_PREDICTIONS)
    tagged = df.withColumn("status", first_missing(["npi"]))
    keep_raw = F.col("status") != CLEAN
    tagged = tagged.select(*_trimmed_strings(df, keep_raw), "status")
    tagged = tagged.withColumn("common_pred", F.when(keep_raw, F.col("common_pred"))
                               .otherwise(clean_vote(F.col("common_pred"))))
    return _write_split(spark, tagged, out_dir, "race_predictions", df.columns)


def ingest_referral_pairs(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Rows numbered in file order (``file_row``); clean rows have both ids.

    ``raw`` must be a direct file read, since positions come from the scan.
    """
    numbered = with_file_row(raw)
    declared = StructType([StructField("file_row", LongType()), *schemas.REFERRAL_PAIRS.fields])
    df = bind_schema(numbered, declared)
    tagged = df.withColumn("status", first_missing(["Specialist_ID", "PCP_ID"]))
    return _write_split(spark, tagged, out_dir, "referral_pairs", df.columns)


def ingest_hrr_areas(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Trimmed city names, a mainland flag from the raw name; repeated ids rejected.

    The region list is a few hundred rows, so the per-id count is a window.
    """
    df = bind_schema(raw, schemas.HRR_AREAS)
    city = F.col("hrrcity")
    mainland = ~city.startswith("AK") & ~city.startswith("HI")
    repeats = F.count(F.lit(1)).over(Window.partitionBy("hrrnum"))
    tagged = df.select(
        "hrrnum", trim_to_null(city).alias("hrrcity"), "hrrstate", mainland.alias("mainland"),
        F.when(repeats > 1, F.lit("repeated hrrnum")).otherwise(F.lit(CLEAN)).alias("status"))
    return _write_split(spark, tagged, out_dir, "hrr_areas",
                        ["hrrnum", "hrrcity", "hrrstate", "mainland"])


def ingest_estimation_quads(spark: SparkSession, raw: DataFrame,
                            out_dir: str) -> IngestResult:
    """Every quad with ``valid``, ``reason`` and ``duplicate_of``; invalid ones quarantined.

    A repeated quad (same four ids and Year under a larger quad_id) stays valid and
    points at the smallest quad_id sharing its values. That smallest id comes from
    an aggregate (partial before the shuffle) joined back null-safely on the five
    values, so even a quad repeated across a large share of the file is split by
    adaptive execution's skew handling rather than sorted in one task.
    """
    df = bind_schema(raw, schemas.ESTIMATION_QUADS)
    ids = ["doc1", "spec1", "doc2", "spec2"]
    keys = [*ids, "Year"]
    missing = F.lit(False)
    for c in ids:
        missing = missing | F.col(c).isNull()
    reason = F.when(missing, F.lit("missing id")) \
        .when(F.col("doc1") == F.col("doc2"), F.lit("same doctor")) \
        .when(F.col("spec1") == F.col("spec2"), F.lit("same specialist"))
    firsts = df.groupBy(*keys).agg(F.min("quad_id").alias("__first"))
    firsts = firsts.select(*[F.col(k).alias(f"__{k}") for k in keys], "__first")
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(firsts[f"__{k}"])
        cond = term if cond is None else cond & term
    joined = df.join(firsts, cond, "left")
    out = joined.select(*df.columns, reason.isNull().alias("valid"), reason.alias("reason"),
                        F.when(F.col("__first") < F.col("quad_id"), F.col("__first"))
                        .alias("duplicate_of"))
    tagged = out.withColumn("status", F.coalesce(F.col("reason"), F.lit(CLEAN)))
    res = _write_split(spark, tagged, out_dir, "estimation_quads", out.columns)
    # The stated schema also reads a table without any row.
    table = spark.read.schema(tagged.schema).parquet(res.table_path).select(*out.columns)
    return IngestResult(table, res.clean_path, res.table_path, res.side_tables)


def ingest_logit_choices(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Clean rows have ids, a Year and a 0/1 label, plus the choice features.

    Failing choice sets go to a side table; their passing rows stay clean.
    """
    df = bind_schema(raw, schemas.LOGIT_CHOICES)
    status = first_missing(["doctor", "specialist", "Year", "chosen"])
    status = F.when((status == CLEAN) & ~F.col("chosen").isin(0, 1), F.lit("bad chosen")) \
        .otherwise(status)
    feats = choice_feature_columns()
    clean_only = {k: F.when(F.col("status") == CLEAN, v) for k, v in feats.items()}
    tagged = df.withColumn("status", status).withColumns(clean_only)
    res = _write_split(spark, tagged, out_dir, "logit_choices", [*df.columns, *feats])
    sets = write_table(choice_set_check(df).where(~F.col("valid")),
                       f"{out_dir}/invalid_choice_sets")
    res.side_tables["invalid_choice_sets"] = sets
    return res


def import_csv(spark: SparkSession, path: str, name: str, out_dir: str) -> IngestResult:
    """Import headed CSV files as the typed table ``name``, every value kept.

    Clean rows have values that all fit their types. The others are quarantined, with the
    values that don't fit written out in ``problems``. A declared ``row_id`` missing from
    the files is the row's place in file order, quarantined rows counted. Many tasks share
    a large file, unless fields hold line breaks: then each file is read in one task.
    """
    schema = schemas.SCHEMAS[name]
    rows = read_csv_declared(spark, path, schema, bad_values="report",
                             multi_line=has_quoted_line_breaks(spark, path))
    status = F.when(F.col("problems").isNull(), CLEAN).otherwise("bad values")
    return _write_split(spark, rows.withColumn("status", status), out_dir, name, schema.names)


# DuckDB statements of each ingestion's clean (or, for quads, full) table.

INGEST_FULL_REFERRALS_SQL = """
SELECT doctor, specialist, "Year", doc_hrr, spec_hrr, num_ref FROM full_referrals
WHERE doctor IS NOT NULL AND specialist IS NOT NULL AND "Year" IS NOT NULL
"""

INGEST_INITIAL_REFERRALS_SQL = r"""
SELECT row_id, doctor, specialist, "Year", origin, destination, doc_hrr, spec_hrr, num_ref,
       total_pcp_patients, total_spec_patients, spec_qual,
       NULLIF(regexp_replace(doc_sex, '^\s+|\s+$', '', 'g'), '') AS doc_sex,
       NULLIF(regexp_replace(doc_race, '^\s+|\s+$', '', 'g'), '') AS doc_race,
       doc_birth, doc_grad_year, doc_spec,
       NULLIF(regexp_replace(spec_sex, '^\s+|\s+$', '', 'g'), '') AS spec_sex,
       NULLIF(regexp_replace(spec_race, '^\s+|\s+$', '', 'g'), '') AS spec_race,
       spec_birth, spec_grad_year,
       NULLIF(regexp_replace(spec_spec, '^\s+|\s+$', '', 'g'), '') AS spec_spec
FROM initial_referrals
WHERE row_id IS NOT NULL AND doctor IS NOT NULL AND specialist IS NOT NULL AND "Year" IS NOT NULL
"""

INGEST_RACE_PREDICTIONS_SQL = r"""
WITH t AS (
  SELECT npi, rf_pred_model,
         NULLIF(regexp_replace(true_race, '^\s+|\s+$', '', 'g'), '') AS true_race,
         NULLIF(regexp_replace(rf_pred_race, '^\s+|\s+$', '', 'g'), '') AS rf_pred_race,
         NULLIF(regexp_replace(common_pred, '^\s+|\s+$', '', 'g'), '') AS common_pred,
         NULLIF(regexp_replace(np_mdppas, '^\s+|\s+$', '', 'g'), '') AS np_mdppas,
         NULLIF(regexp_replace(wru_mdppas, '^\s+|\s+$', '', 'g'), '') AS wru_mdppas,
         NULLIF(regexp_replace(zocdoc, '^\s+|\s+$', '', 'g'), '') AS zocdoc
  FROM race_predictions WHERE npi IS NOT NULL)
SELECT npi, true_race, rf_pred_model, rf_pred_race,
       lower(CASE WHEN common_pred = 'None' THEN 'other' ELSE common_pred END) AS common_pred,
       np_mdppas, wru_mdppas, zocdoc
FROM t
"""

# Needs the DuckDB variable referral_pairs_path: file positions come from the scan.
INGEST_REFERRAL_PAIRS_SQL = """
SELECT file_row, Specialist_ID, PCP_ID, shared_patients, spec_qual, total_spec_patients
FROM (SELECT *, row_number() OVER (ORDER BY filename, file_row_number) AS file_row
      FROM read_parquet(getvariable('referral_pairs_path'), file_row_number = true,
                        filename = true))
WHERE Specialist_ID IS NOT NULL AND PCP_ID IS NOT NULL
"""

INGEST_HRR_AREAS_SQL = r"""
SELECT hrrnum, NULLIF(regexp_replace(hrrcity, '^\s+|\s+$', '', 'g'), '') AS hrrcity, hrrstate,
       NOT (starts_with(hrrcity, 'AK') OR starts_with(hrrcity, 'HI')) AS mainland
FROM hrr_areas
WHERE hrrnum IN (SELECT hrrnum FROM hrr_areas GROUP BY hrrnum HAVING COUNT(*) = 1)
"""

INGEST_ESTIMATION_QUADS_SQL = """
SELECT quad_id, doc1, spec1, doc2, spec2, "Year", reason IS NULL AS valid, reason,
       CASE WHEN first_id < quad_id THEN first_id END AS duplicate_of
FROM (SELECT *,
             CASE WHEN doc1 IS NULL OR spec1 IS NULL OR doc2 IS NULL OR spec2 IS NULL
                    THEN 'missing id'
                  WHEN doc1 = doc2 THEN 'same doctor'
                  WHEN spec1 = spec2 THEN 'same specialist' END AS reason,
             MIN(quad_id) OVER (PARTITION BY doc1, spec1, doc2, spec2, "Year") AS first_id
      FROM estimation_quads)
"""

INGEST_LOGIT_CHOICES_SQL = """
SELECT doctor, specialist, "Year", chosen, doc_sex, spec_sex, spec_grad_year, spec_qual,
       total_spec_patients, distance_miles, doc_sex = 'M' AS doc_male, spec_sex = 'M' AS spec_male,
       CAST("Year" - spec_grad_year AS DOUBLE) / 10 AS exp_spec
FROM logit_choices
WHERE doctor IS NOT NULL AND specialist IS NOT NULL AND "Year" IS NOT NULL AND chosen IN (0, 1)
"""
