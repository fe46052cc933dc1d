"""Declared schemas of the input tables.

Columns are bound by name, never by position: readers select each declared column
by name and cast it, so extra or reordered columns in a file cannot shift values.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S = LongType(), IntegerType(), DoubleType(), StringType()

HRR_AREAS = _schema(("hrrnum", I), ("hrrcity", S), ("hrrstate", S))

FULL_REFERRALS = _schema(("doctor", L), ("specialist", L), ("Year", I), ("doc_hrr", I),
                         ("spec_hrr", I), ("num_ref", D))

INITIAL_REFERRALS = _schema(
    ("row_id", L), ("doctor", L), ("specialist", L), ("Year", I), ("origin", I),
    ("destination", I), ("doc_hrr", I), ("spec_hrr", I), ("num_ref", D),
    ("total_pcp_patients", D), ("total_spec_patients", D), ("spec_qual", D),
    ("doc_sex", S), ("doc_race", S), ("doc_birth", I), ("doc_grad_year", I), ("doc_spec", D),
    ("spec_sex", S), ("spec_race", S), ("spec_birth", I), ("spec_grad_year", I),
    ("spec_spec", S))

LOGIT_CHOICES = _schema(("doctor", L), ("specialist", L), ("Year", I), ("chosen", I),
                        ("doc_sex", S), ("spec_sex", S), ("spec_grad_year", I),
                        ("spec_qual", D), ("total_spec_patients", D), ("distance_miles", D))

ESTIMATION_QUADS = _schema(("quad_id", L), ("doc1", L), ("spec1", L), ("doc2", L),
                           ("spec2", L), ("Year", I))

RACE_ROSTER = _schema(("npi", L), ("true_race", S), ("race_source", S), ("survey_year", I),
                      ("note", S))

RACE_PREDICTIONS = _schema(("npi", L), ("true_race", S), ("rf_pred_model", I),
                           ("rf_pred_race", S), ("common_pred", S), ("np_mdppas", S),
                           ("wru_mdppas", S), ("zocdoc", S))

REFERRAL_PAIRS = _schema(("Specialist_ID", L), ("PCP_ID", L), ("shared_patients", D),
                         ("spec_qual", D), ("total_spec_patients", D))

SCHEMAS: dict[str, StructType] = {
    "hrr_areas": HRR_AREAS,
    "full_referrals": FULL_REFERRALS,
    "initial_referrals": INITIAL_REFERRALS,
    "logit_choices": LOGIT_CHOICES,
    "estimation_quads": ESTIMATION_QUADS,
    "race_roster": RACE_ROSTER,
    "race_predictions": RACE_PREDICTIONS,
    "referral_pairs": REFERRAL_PAIRS,
}
