"""A five-row referral table worked by hand: profiles, degrees, movers and the
balance tables. Provider 2 is both a doctor and a specialist, and doctor 1's first
row is not its earliest year."""

from __future__ import annotations

import pytest

from cohortlens.operators import cohorts, referrals
from cohortlens.sources.schemas import ESTIMATION_QUADS, INITIAL_REFERRALS
from tests.helpers import assert_same_rows

# Made-up providers for the test, worked through by hand. Columns in table order: row_id, doctor, specialist, Year, origin, destination,
# doc_hrr, spec_hrr, num_ref, total_pcp_patients, total_spec_patients, spec_qual, then
# the doctor's and the specialist's attributes.
ROWS = [
    (1, 1, 10, 2015, 7, 5, 5, 5, 4.0, 100.0, 300.0, 0.75, "M", "white", 1970, 2000, 8.0,
     "M", "asian", 1960, 1990, "ortho"),
    (2, 1, 2, 2014, 9, 5, 5, 5, 6.0, 110.0, 200.0, 0.5, "M", "white", 1970, 2000, 8.0,
     "F", "black", 1980, 2008, "ortho"),
    (3, 2, 10, 2016, 3, 5, 5, 5, 2.0, 50.0, 320.0, 0.25, "F", "black", 1980, 2008, 11.0,
     "M", "asian", 1960, 1990, "ortho"),
    (4, 3, 11, 2015, 5, 6, 6, 5, 3.0, 80.0, 150.0, None, None, "hispanic", None, 2005, 8.0,
     "F", "white", 1975, 2003, "ortho"),
    (5, 3, 10, 2016, 5, 6, None, 5, 1.0, 85.0, 320.0, 0.25, None, "hispanic", None, 2005, 8.0,
     "M", "asian", 1960, 1990, "ortho"),
]

N = None
BALANCE = [
    ("Mean Age", 39.00, N, 41.00, 40.00),
    ("Mean Years of Experience", 10.33, 10.00, 12.33, 12.00),
    ("Mean Specialist Quality", N, N, 0.58, N),
    ("Percent Male", 0.33, N, 0.33, 0.00),
    ("Percent White", 0.33, 0.00, 0.00, 1.00),
    ("Percent Black", 0.67, 0.00, 0.67, 0.00),
    ("Percent Hispanic", 0.00, 1.00, 0.00, 0.00),
    ("Percent Asian", 0.00, 0.00, 0.33, 0.00),
    ("Total Patients", 66.67, 80.00, 233.33, 150.00),
    ("Unique Referrals Made", 1.33, 2.00, 1.00, N),
    ("Observations", 2.00, 1.00, 2.00, 1.00),
]


@pytest.fixture(scope="module")
def initial(spark):
    return spark.createDataFrame(ROWS, INITIAL_REFERRALS)


@pytest.fixture(scope="module")
def quads(spark):
    return spark.createDataFrame([(1, 1, 10, 2, 2, 2015)], ESTIMATION_QUADS)


def rounded(rows):
    return [tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in rows]


def build_balance(initial, quads, **kw):
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    included = referrals.provider_inclusion(roster, referrals.estimation_members(quads),
                                            referrals.out_degree(initial), **kw)
    return cohorts.balance_table(cohorts.cohort_summary(included))


def test_balance_table(initial, quads):
    table = build_balance(initial, quads)
    assert table.columns == ["variable", "included_pcps", "not_included_pcps",
                             "included_specialists", "not_included_specialists"]
    assert rounded([tuple(r) for r in table.collect()]) == BALANCE


def test_balance_table_num_ref(initial, quads):
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial), keep=("num_ref",))
    included = referrals.provider_inclusion(roster, referrals.estimation_members(quads), None)
    table = cohorts.balance_table(
        cohorts.cohort_summary(included, referrals_col="num_ref", keep_infinite=True),
        cohorts.SINGULAR)
    rows = rounded([tuple(r) for r in table.collect()])
    assert table.columns[1:] == list(cohorts.SINGULAR.columns)
    assert rows[9] == ("Unique Referrals Made", 2.67, 3.00, None, None)
    assert rows[:9] == BALANCE[:9]


def test_matched_roles_attach_by_role(initial, quads):
    rows = {r[0]: r[1:] for r in build_balance(initial, quads, match_role=True).collect()}
    # Provider 2 now counts once per role, and specialists get no degree.
    assert rows["Observations"] == (2.0, 1.0, 2.0, 1.0)
    assert rows["Unique Referrals Made"][2:] == (None, None)


def test_same_region_and_degrees(initial):
    kept = sorted(r.doctor * 100 + r.specialist
                  for r in referrals.same_region_referrals(initial).collect())
    assert kept == [102, 110, 210]
    same = {r.npi: r.deg for r in referrals.out_degree_same_region(initial).collect()}
    assert same == {1: 2, 2: 1}
    deg = {r.npi: r.deg for r in referrals.out_degree(initial).collect()}
    assert deg == {1: 2, 2: 1, 3: 2}


def test_movers_use_first_row(initial):
    got = sorted(tuple(r) for r in referrals.movers(initial).collect())
    assert got == [(1, 7, 5), (2, 3, 5), (3, 5, 6)]


def test_roster_writes_codes_as_text(initial):
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    assert roster.count() == 6
    docs = {r.npi: r.spec for r in roster.where("role = 'doctor'").collect()}
    assert docs == {1: "8", 2: "11", 3: "8"}
    assert roster.where("role = 'doctor' AND qual IS NOT NULL").count() == 0


def test_first_row_survives_repartitioning(initial):
    shuffled = initial.repartition(5, "Year").sortWithinPartitions("Year")
    got = sorted(tuple(r) for r in referrals.movers(shuffled).collect())
    assert got == [(1, 7, 5), (2, 3, 5), (3, 5, 6)]


def test_homophily_by_region(initial):
    # Row 5 has no doctor region and row 4 no doctor sex, so both drop where they lack a value.
    got = referrals.referral_homophily_by_region(initial).collect()
    expected = [
        ("race", 5, "white", 2, 0, 0.0, 0.0, 0.0),
        ("race", 5, "black", 1, 0, 0.0, 1 / 3, -1 / 3),
        ("race", 6, "hispanic", 1, 0, 0.0, 0.0, 0.0),
        ("sex", 5, "M", 2, 1, 0.5, 2 / 3, 0.5 - 2 / 3),
        ("sex", 5, "F", 1, 0, 0.0, 1 / 3, -1 / 3),
    ]
    assert referrals.referral_homophily_by_region(initial).columns == [
        "attribute", "hrr", "doctor_value", "edges", "same", "share", "expected_share", "excess"]
    assert_same_rows([tuple(r) for r in got], expected)


def test_mover_homophily_shift(spark, initial):
    # A made-up earlier row of doctor 3 in its origin region 5, same race and sex.
    extra = spark.createDataFrame(
        [(6, 3, 11, 2013, 5, 6, 5, 6, 1.0, 85.0, 150.0, 0.5, "F", "hispanic", 1975, 2005, 8.0,
          "F", "hispanic", 1975, 2003, "ortho")], INITIAL_REFERRALS)
    got = referrals.mover_homophily_shift(initial.unionByName(extra))
    assert got.columns == ["doctor", "attribute", "origin", "destination", "origin_edges",
                           "origin_same", "origin_share", "destination_edges",
                           "destination_same", "destination_share", "change"]
    N = None
    expected = [
        # Doctor 1's first row names origin 7, where it has no rows.
        (1, "race", 7, 5, 0, 0, N, 2, 0, 0.0, N),
        (1, "sex", 7, 5, 0, 0, N, 2, 1, 0.5, N),
        (2, "race", 3, 5, 0, 0, N, 1, 0, 0.0, N),
        (2, "sex", 3, 5, 0, 0, N, 1, 0, 0.0, N),
        # Doctor 3: row 5 has no region and counts nowhere; row 4 lacks the doctor's sex.
        (3, "race", 5, 6, 1, 1, 1.0, 1, 0, 0.0, -1.0),
        (3, "sex", 5, 6, 1, 1, 1.0, 0, 0, N, N),
    ]
    assert_same_rows([tuple(r) for r in got.collect()], expected)
