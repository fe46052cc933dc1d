"""Generated referral tables: Spark results equal plain-Python computations and do
not depend on how the rows are partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.operators import referrals
from cohortlens.sources.schemas import INITIAL_REFERRALS

row = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(10, 14)),
                st.integers(2009, 2012), st.one_of(st.none(), st.integers(1, 3)),
                st.one_of(st.none(), st.integers(1, 3)))


def as_table(spark, rows):
    records = []
    for i, (doctor, specialist, year, origin, dest) in enumerate(rows):
        rec = [None] * len(INITIAL_REFERRALS.fields)
        rec[:6] = [1000 - i * 7, doctor, specialist, year, origin, dest]
        records.append(tuple(rec))
    return spark.createDataFrame(records, INITIAL_REFERRALS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=25), parts=st.integers(1, 4))
def test_movers_and_degrees_match_python(spark, rows, parts):
    df = as_table(spark, rows).repartition(parts)
    first: dict[int, tuple] = {}
    specs: dict[int, set] = {}
    for i, (doctor, specialist, _, origin, dest) in enumerate(rows):
        row_id = 1000 - i * 7
        if doctor not in first or row_id < first[doctor][0]:
            first[doctor] = (row_id, origin, dest)
        specs.setdefault(doctor, set()).add(specialist)
    got = {r.doctor: (r.origin, r.destination) for r in referrals.movers(df).collect()}
    assert got == {d: v[1:] for d, v in first.items()}
    deg = {r.npi: r.deg for r in referrals.out_degree(df).collect()}
    assert deg == {d: len(s) for d, s in specs.items()}


# Made-up edges: (doctor, doc_hrr, doc_race, spec_race, origin, destination).
edge = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3)),
                 st.one_of(st.none(), st.sampled_from(["white", "black"])),
                 st.one_of(st.none(), st.sampled_from(["white", "black"])),
                 st.integers(1, 3), st.integers(1, 3))


def homophily_table(spark, rows):
    names = INITIAL_REFERRALS.fieldNames()
    records = []
    for i, (doctor, hrr, d, s, origin, dest) in enumerate(rows):
        rec = dict.fromkeys(names)
        rec.update(row_id=500 - i * 3, doctor=doctor, specialist=10 + i % 3, Year=2015,
                   origin=origin, destination=dest, doc_hrr=hrr, doc_race=d, spec_race=s)
        records.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(records, INITIAL_REFERRALS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(edge, min_size=1, max_size=25), parts=st.integers(1, 4))
def test_mover_homophily_shift_matches_python(spark, rows, parts):
    df = homophily_table(spark, rows).repartition(parts)
    first = {}
    for i, (doctor, _, _, _, origin, dest) in enumerate(rows):
        row_id = 500 - i * 3
        if doctor not in first or row_id < first[doctor][0]:
            first[doctor] = (row_id, origin, dest)
    expected = {}
    for doctor, (_, origin, dest) in first.items():
        counts = {}
        for side, region in (("origin", origin), ("destination", dest)):
            here = [(d, s) for doc, hrr, d, s, _, _ in rows if doc == doctor and hrr == region]
            both = [(d, s) for d, s in here if d is not None and s is not None]
            counts[side] = (len(both), sum(d == s for d, s in both))
        expected[doctor] = (origin, dest, *counts["origin"], *counts["destination"])
    out = referrals.mover_homophily_shift(df, attributes=("race",)).collect()
    got = {r.doctor: (r.origin, r.destination, r.origin_edges, r.origin_same,
                      r.destination_edges, r.destination_same) for r in out}
    assert got == expected
    for r in out:
        if r.origin_edges:
            assert r.origin_share == r.origin_same / r.origin_edges
        else:
            assert r.origin_share is None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(edge, min_size=1, max_size=25), parts=st.integers(1, 4))
def test_homophily_by_region_matches_python(spark, rows, parts):
    df = homophily_table(spark, rows).repartition(parts)
    usable = [(hrr, d, s) for _, hrr, d, s, _, _ in rows
              if hrr is not None and d is not None and s is not None]
    expected = {}
    for hrr, d, _ in usable:
        in_region = [(dd, ss) for h, dd, ss in usable if h == hrr]
        mine = [(dd, ss) for dd, ss in in_region if dd == d]
        same = sum(dd == ss for dd, ss in mine)
        share_spec = sum(ss == d for _, ss in in_region) / len(in_region)
        expected[(hrr, d)] = (len(mine), same, same / len(mine), share_spec)
    out = referrals.referral_homophily_by_region(df, attributes=("race",)).collect()
    got = {(r.hrr, r.doctor_value): (r.edges, r.same, r.share, r.expected_share) for r in out}
    assert got == expected
    assert all(r.excess == r.share - r.expected_share for r in out)
