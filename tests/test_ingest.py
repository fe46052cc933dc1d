"""Ingestion: every row lands in exactly one of the clean table and the quarantine,
text normalisation, file-order numbering and the CSV reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cohortlens.operators import referrals
from cohortlens.sources import ingest
from cohortlens.sources.schemas import ESTIMATION_QUADS, FULL_REFERRALS, HRR_AREAS, SCHEMAS
from cohortlens.sources.tables import read_csv_declared, table_path, with_file_row
from tests.helpers import assert_same_rows, spark_rows


def raw(spark, data_root, name):
    return spark.read.parquet(table_path(f"{data_root}/odd", name))


@pytest.mark.parametrize("name,job", [
    ("full_referrals", ingest.ingest_full_referrals),
    ("initial_referrals", ingest.ingest_initial_referrals),
    ("race_predictions", ingest.ingest_race_predictions),
    ("referral_pairs", ingest.ingest_referral_pairs),
    ("logit_choices", ingest.ingest_logit_choices),
    ("hrr_areas", ingest.ingest_hrr_areas),
])
def test_rows_are_split_not_lost(spark, data_root, workdir, name, job):
    source = raw(spark, data_root, name)
    result = job(spark, source, workdir)
    assert result.clean.count() + result.quarantine(spark).count() == source.count()


def test_full_referrals_quarantine_reason(spark, workdir):
    rows = [(1, 2, 2015, 1, 1, 3.0), (None, 2, 2015, 1, 1, 3.0), (1, None, None, 1, 1, 3.0),
            (1, 2, 2015, None, 1, None)]
    result = ingest.ingest_full_referrals(spark, spark.createDataFrame(rows, FULL_REFERRALS),
                                          workdir)
    assert result.clean.count() == 2
    reasons = sorted(r.status for r in result.quarantine(spark).collect())
    assert reasons == ["missing doctor", "missing specialist"]


def test_all_rows_rejected_gives_empty_clean_table(spark, workdir):
    rows = [(None, 2, 2015, 1, 1, 3.0), (None, None, 2016, 1, 2, 5.0)]
    result = ingest.ingest_full_referrals(spark, spark.createDataFrame(rows, FULL_REFERRALS),
                                          workdir)
    assert result.clean.columns == FULL_REFERRALS.fieldNames()
    assert result.clean.count() == 0
    assert result.quarantine(spark).count() == 2


def test_text_is_trimmed(spark, data_root, workdir):
    result = ingest.ingest_initial_referrals(spark, raw(spark, data_root, "initial_referrals"),
                                             workdir)
    bad = result.clean.where((F.col("spec_spec") != F.trim("spec_spec")) |
                             (F.col("spec_spec") == ""))
    assert bad.count() == 0


def test_hrr_areas(spark, workdir):
    rows = [(1, "AK- A ", "AK"), (2, "  ", "GA"), (3, None, "GA"), (4, "GA- B", "GA"),
            (4, "GA- C", "GA")]
    result = ingest.ingest_hrr_areas(spark, spark.createDataFrame(rows, HRR_AREAS), workdir)
    got = sorted(tuple(r) for r in result.clean.collect())
    assert got == [(1, "AK- A", "AK", False), (2, None, "GA", True), (3, None, "GA", None)]
    assert result.quarantine(spark).count() == 2


def test_quads(spark, workdir):
    rows = [(1, 10, 20, 11, 21, 2015), (2, 10, 20, 10, 21, 2015), (3, 10, 20, 11, 20, 2015),
            (4, 10, 20, 11, None, 2015), (5, 10, 20, 11, 21, 2015)]
    result = ingest.ingest_estimation_quads(spark, spark.createDataFrame(rows, ESTIMATION_QUADS),
                                            workdir)
    got = {r.quad_id: (r.valid, r.reason, r.duplicate_of) for r in result.clean.collect()}
    assert got == {1: (True, None, None), 2: (False, "same doctor", None),
                   3: (False, "same specialist", None), 4: (False, "missing id", None),
                   5: (True, None, 1)}


def test_file_order_over_several_files(spark, workdir):
    folder = f"{workdir}/pairs"
    for i, ids in enumerate([[5, 3], [9], [1, 7, 2]]):
        spark.createDataFrame([(x,) for x in ids], "Specialist_ID long").coalesce(1) \
            .write.parquet(f"{folder}/f{i}")
    # One folder per file, read together: names order the files.
    df = spark.read.parquet(f"{folder}/f0", f"{folder}/f1", f"{folder}/f2")
    got = [(r.file_row, r.Specialist_ID) for r in with_file_row(df).orderBy("file_row").collect()]
    assert got == [(1, 5), (2, 3), (3, 9), (4, 1), (5, 7), (6, 2)]


def test_specialist_quality_takes_first_stored_row(spark, workdir):
    path = f"{workdir}/pairs.parquet"
    rows = [(7, 1, 1.0, None, 10.0), (7, 2, 1.0, 0.5, 20.0), (8, 3, 1.0, 0.25, None)]
    spark.createDataFrame(rows, "Specialist_ID long, PCP_ID long, shared_patients double, "
                                "spec_qual double, total_spec_patients double") \
        .coalesce(1).write.parquet(path)
    got = sorted(tuple(r) for r in referrals.specialist_quality(spark.read.parquet(path))
                 .collect())
    assert got == [(7, None, 10.0), (8, 0.25, None)]


def test_csv_reader(spark, workdir):
    path = f"{workdir}/areas.csv"
    with open(path, "w") as f:
        f.write('hrrstate,hrrnum,hrrcity\nNA,1,""\n,2, b \n08,3,NA\n')
    df = read_csv_declared(spark, path, HRR_AREAS)
    assert df.columns == ["hrrnum", "hrrcity", "hrrstate"]
    assert_same_rows(spark_rows(df), [(1, None, None), (2, "b", None), (3, None, "08")],
                     ordered=False)


def test_empty_inputs_give_no_rows(spark, sf0001, workdir):
    from cohortlens.plans import choice_queries, ingest_queries
    for name in ("estimation_quads", "logit_choices"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(
            f"{workdir}/{name}.parquet")
    assert ingest_queries.ingest_estimation_quads(spark, workdir).collect() == []
    assert choice_queries.choice_set_check(spark, workdir).collect() == []


PAIR = StructType([StructField("row_id", LongType()), StructField("npi", LongType()),
                   StructField("region", IntegerType()), StructField("note", StringType())])


def _csv(workdir, text):
    with open(f"{workdir}/rows.csv", "w") as out:
        out.write("npi,region,note\n" + text)
    return f"{workdir}/rows.csv"


def test_csv_values_are_read_exactly(spark, workdir):
    path = _csv(workdir, '9007199254740993,8.0,"says ""yes"", twice"\n1e+05,NA,\n')
    assert [tuple(r) for r in read_csv_declared(spark, path, PAIR).collect()] == [
        (1, 9007199254740993, 8, 'says "yes", twice'), (2, 100000, None, None)]


def test_csv_values_that_do_not_fit_are_reported(spark, workdir):
    path = _csv(workdir, "1,8.7,a\n")
    with pytest.raises(Exception, match="column region holds 8.7"):
        read_csv_declared(spark, path, PAIR).collect()
    assert read_csv_declared(spark, path, PAIR, bad_values="null").first().region is None


def test_csv_line_breaks_in_fields(spark, workdir):
    path = _csv(workdir, '1,8,"two\nlines"\n2,9,b\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_declared(spark, path, PAIR).collect()
    rows = read_csv_declared(spark, path, PAIR, multi_line=True).collect()
    assert [(r.row_id, r.note) for r in rows] == [(1, "two\nlines"), (2, "b")]


def test_csv_rows_are_numbered_in_file_order_over_splits(spark, workdir):
    path = _csv(workdir, "".join(f"{i},{i % 7},n{i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_csv_declared(spark, path, PAIR)
        assert found.rdd.getNumPartitions() > 3
        assert all(r.row_id == r.npi for r in found.collect()) and found.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_import_quarantines_values_that_do_not_fit(spark, workdir):
    # The ids and values are made up for this test.
    header = "Year,doctor,specialist,doc_hrr,spec_hrr,num_ref\n"
    path = f"{workdir}/rows.csv"
    with open(path, "w") as out:
        out.write(header + "2010,9007199254740993,2, 7\t,NA,0.1\n2011,1,2,8.7,3,1\n"
                  "2012,1,2,8.00000000001,3,1d\n2013,1,2,1e+02,3,1e999\n2014,1,2,9,3,NaN\n")
    found = ingest.import_csv(spark, path, "full_referrals", f"{workdir}/out")
    rows = sorted(found.clean.collect(), key=lambda r: r.Year)
    assert tuple(rows[0]) == (9007199254740993, 2, 2010, 7, None, 0.1)
    assert [r.Year for r in rows] == [2010, 2014]
    assert {r.Year: r.problems for r in found.quarantine(spark).collect()} == {
        2011: "column doc_hrr holds 8.7",
        2012: "column doc_hrr holds 8.00000000001; column num_ref holds 1d",
        2013: "column num_ref holds 1e999"}


def test_csv_import_numbers_quarantined_rows_too(spark, workdir):
    # Odd text in quotes, made up for this test.
    names = [f.name for f in SCHEMAS["initial_referrals"].fields if f.name != "row_id"]
    blank = dict.fromkeys(names, "")
    rows = [{**blank, "doctor": "1", "spec_spec": '" a, ""b""\nc "'},
            {**blank, "doctor": "x"}, {**blank, "doctor": "3", "spec_spec": "NA"}]
    os.mkdir(f"{workdir}/in")
    for number, part in enumerate((rows[:1], rows[1:])):
        with open(f"{workdir}/in/part-{number}.csv", "w") as out:
            out.write("\n".join([",".join(names), *[",".join(r.values()) for r in part], ""]))
    found = ingest.import_csv(spark, f"{workdir}/in", "initial_referrals", f"{workdir}/out").clean
    assert sorted((r.row_id, r.doctor, r.spec_spec) for r in found.collect()) == [
        (1, 1, 'a, "b"\nc'), (3, 3, None)]


def test_csv_plain_numbers_are_cast_first(spark, workdir, capsys):
    """Exact decimals and patterns are slow; only numbers that no plain cast reads need them."""
    path = _csv(workdir, "12,+7,a\n12.0,-7,b\n1.2e1,7.,c\n12.5,2147483648,d\n")
    found = read_csv_declared(spark, path, PAIR, bad_values="null")
    assert [(r.npi, r.region) for r in found.collect()] == [(12, 7), (12, -7), (12, 7), (None, None)]
    found.select("region").explain()
    assert "Project [coalesce(" in capsys.readouterr().out
