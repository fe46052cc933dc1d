"""The writing jobs: each written table equals the query it is made from."""

from __future__ import annotations

import glob

from cohortlens.operators import choices, referrals
from cohortlens.operators import evaluation as ev
from cohortlens.plans import jobs
from cohortlens.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows


def test_referral_preparation_writes_its_tables(spark, sf0001, workdir):
    full = read_table(spark, sf0001, "full_referrals")
    initial = read_table(spark, sf0001, "initial_referrals")
    choice_rows = read_table(spark, sf0001, "logit_choices")
    quads = read_table(spark, sf0001, "estimation_quads")
    res = jobs.referral_preparation_job(spark, full, initial, choice_rows, quads, workdir)
    assert_same_rows(spark_rows(res.result), spark_rows(referrals.movers(initial)))
    written = {k: spark.read.parquet(v) for k, v in res.outputs.items()}
    assert_same_rows(spark_rows(written["same_region_referrals"]),
                     spark_rows(referrals.same_region_referrals(full)))
    assert_same_rows(spark_rows(written["choice_data"]),
                     spark_rows(choices.with_choice_features(choice_rows)))
    assert_same_rows(spark_rows(written["estimation_quads"]), spark_rows(quads))


def test_classifier_comparison_writes_reports(spark, sf0001, workdir):
    preds = read_table(spark, sf0001, "race_predictions")
    roster = read_table(spark, sf0001, "race_roster")
    res = jobs.classifier_comparison_job(spark, preds, roster, workdir)
    cells = ev.evaluate_methods(preds).cells
    assert_same_rows(spark_rows(spark.read.parquet(res.outputs["confusion_cells"])),
                     spark_rows(cells))
    assert_same_rows(spark_rows(spark.read.parquet(res.outputs["class_metrics"])),
                     spark_rows(ev.class_metrics(cells)))
    rows = res.result.collect()
    assert [r.ordinal for r in rows] == sorted(r.ordinal for r in rows)
    acc = {r.method: r.accuracy for r in ev.accuracy(cells).collect()}
    for r in rows:
        assert r.accuracy == acc[r.method]
        assert r.accuracy_lower <= r.accuracy <= r.accuracy_upper
    report = spark.read.option("header", True).csv(res.outputs["method_accuracy_table"])
    assert report.columns == ["Method", "Count", "Accuracy"]


def test_balance_job_writes_headers_and_blank_nulls(spark, sf0001, workdir):
    res = jobs.balance_table_job(spark, read_table(spark, sf0001, "initial_referrals"),
                                 read_table(spark, sf0001, "estimation_quads"), workdir)
    text = open(glob.glob(f"{res.outputs['balance_table_csv']}/*.csv")[0]).read()
    lines = text.splitlines()
    assert lines[0] == ("variable,Included PCPs,Not Included PCPs,Included Specialists,"
                        "Not Included Specialists")
    assert len(lines) == 12
    assert lines[3].startswith("Mean Specialist Quality,,,")
    # Cells are rounded to two places in the printed report.
    assert all(len(v.split(".")[1]) <= 2 for line in lines[1:] for v in line.split(",")[1:]
               if "." in v)


def test_command_line_reads_csv_inputs(spark, sf0001, workdir):
    # CSV copies of two input tables, written by the test itself.
    for name in ("initial_referrals", "estimation_quads"):
        read_table(spark, sf0001, name).coalesce(1).write.option("header", True) \
            .option("nullValue", "NA").csv(f"{workdir}/in/{name}.csv")
    jobs.main(["balance-table", "--data", f"{workdir}/in", "--format", "csv",
               "--out", f"{workdir}/out"])
    from_csv = spark.read.parquet(f"{workdir}/out/balance_table")
    expected = jobs.balance_table_job(spark, read_table(spark, sf0001, "initial_referrals"),
                                      read_table(spark, sf0001, "estimation_quads"),
                                      f"{workdir}/direct").result
    assert_same_rows(spark_rows(from_csv), spark_rows(expected))
