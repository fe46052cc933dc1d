"""Streaming jobs: final tables equal the batch queries, across several files,
repeated files and a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import referrals
from cohortlens.sources.tables import read_table
from cohortlens.streaming import evaluation_stream, profile_upsert, referral_streams
from tests.helpers import assert_same_rows, spark_rows


def split_into_files(df, folder: str, parts: int, order_col: str | None = None) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet files part_0 .. part_{n-1}."""
    paths = []
    if order_col:
        keyed = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    else:
        keyed = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        path = f"{folder}/part_{i}"
        keyed.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_in(spark, staging: list[str], source: str):
    """Move staged part folders' files into the watched source folder."""
    for folder in staging:
        for f in glob.glob(f"{folder}/*.parquet"):
            shutil.copy(f, f"{source}/{folder.rsplit('/', 1)[1]}.parquet")


@pytest.fixture()
def full(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "full_referrals")


def test_same_region_stream_restart(spark, full, workdir):
    parts = split_into_files(full, f"{workdir}/staging", 3)
    source = f"{workdir}/source"
    os.makedirs(source)
    stream_in(spark, parts[:2], source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    referral_streams.run_same_region_stream(spark, source, out, ck,
                                            max_files_per_trigger=1).awaitTermination()
    stream_in(spark, parts[2:], source)
    referral_streams.run_same_region_stream(spark, source, out, ck).awaitTermination()
    expected = spark_rows(referrals.same_region_referrals(full))
    assert_same_rows(spark_rows(spark.read.parquet(out)), expected)


def test_out_degree_stream_ignores_repeats(spark, full, workdir):
    parts = split_into_files(full, f"{workdir}/staging", 3)
    source = f"{workdir}/source"
    os.makedirs(source)
    stream_in(spark, parts[:2], source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    referral_streams.run_out_degree_stream(spark, source, out, ck,
                                           max_files_per_trigger=1).awaitTermination()
    stream_in(spark, parts[2:], source)
    # The first file arrives a second time under a new name.
    shutil.copy(glob.glob(f"{parts[0]}/*.parquet")[0], f"{source}/again.parquet")
    referral_streams.run_out_degree_stream(spark, source, out, ck).awaitTermination()
    got = spark_rows(referral_streams.read_out_degree(spark, out))
    assert_same_rows(got, spark_rows(referrals.out_degree_same_region(full)))


def test_evaluation_stream_equals_batch(spark, data_root, workdir):
    preds = read_table(spark, f"{data_root}/odd", "race_predictions")
    parts = split_into_files(preds, f"{workdir}/staging", 3)
    source = f"{workdir}/source"
    os.makedirs(source)
    stream_in(spark, parts[:1], source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    evaluation_stream.run_tally_stream(spark, source, out, ck).awaitTermination()
    stream_in(spark, parts[1:], source)
    evaluation_stream.run_tally_stream(spark, source, out, ck,
                                       max_files_per_trigger=1).awaitTermination()
    got = spark_rows(evaluation_stream.read_cells(spark, out))
    assert_same_rows(got, spark_rows(ev.evaluate_methods(preds).cells))


@pytest.mark.parametrize("role", ["doctor", "specialist"])
def test_profile_upsert_any_order(spark, data_root, workdir, role):
    initial = read_table(spark, f"{data_root}/odd", "initial_referrals")
    # Later rows arrive first: the files are streamed in descending row_id order.
    parts = split_into_files(initial, f"{workdir}/staging", 3, order_col="row_id")[::-1]
    source = f"{workdir}/source"
    os.makedirs(source)
    table, ck = f"{workdir}/table", f"{workdir}/ck"
    for i, part in enumerate(parts):
        shutil.copy(glob.glob(f"{part}/*.parquet")[0], f"{source}/batch_{i}.parquet")
        profile_upsert.run_profile_upsert(spark, source, table, ck, role).awaitTermination()
    got = profile_upsert.read_profiles(spark, table)
    expected = (referrals.doctor_profiles if role == "doctor"
                else referrals.specialist_profiles)(initial, order_as="first_row_id")
    assert got.columns == expected.columns
    assert_same_rows(spark_rows(got), spark_rows(expected))
    # Merging a batch again changes nothing.
    before = spark_rows(got)
    profile_upsert.merge_batch(spark, initial, 99, table, role)
    assert_same_rows(spark_rows(profile_upsert.read_profiles(spark, table)), before)


def test_snapshots_bound_what_readers_scan(spark, full, workdir):
    parts = split_into_files(full, f"{workdir}/staging", 5)
    source = f"{workdir}/source"
    os.makedirs(source)
    stream_in(spark, parts[:3], source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    # One file per batch and a snapshot every second batch: batches 0-2, then 3-4.
    referral_streams.run_out_degree_stream(spark, source, out, ck, max_files_per_trigger=1,
                                           snapshot_every=2).awaitTermination()
    stream_in(spark, parts[3:], source)
    referral_streams.run_out_degree_stream(spark, source, out, ck, max_files_per_trigger=1,
                                           snapshot_every=2).awaitTermination()
    committed = sorted(r.batch_id for r in spark.read.parquet(f"{out}/snapshot_commits")
                       .collect())
    assert committed == [1, 3]
    got = spark_rows(referral_streams.read_out_degree(spark, out))
    assert_same_rows(got, spark_rows(referrals.out_degree_same_region(full)))
    # The newest snapshot with the one update after it already holds the answer.
    from cohortlens.streaming.updates import read_current
    assert_same_rows(spark_rows(read_current(spark, out, ["npi"], "deg")
                                .selectExpr("npi", "CAST(deg AS BIGINT) AS deg")), got)


def test_tally_stream_with_snapshots_equals_batch(spark, data_root, workdir):
    preds = read_table(spark, f"{data_root}/odd", "race_predictions")
    parts = split_into_files(preds, f"{workdir}/staging", 4)
    source = f"{workdir}/source"
    os.makedirs(source)
    stream_in(spark, parts, source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    evaluation_stream.run_tally_stream(spark, source, out, ck, max_files_per_trigger=1,
                                       snapshot_every=3).awaitTermination()
    got = spark_rows(evaluation_stream.read_cells(spark, out))
    assert_same_rows(got, spark_rows(ev.evaluate_methods(preds).cells))


def test_snapshot_without_commit_marker_is_ignored(spark, workdir):
    from cohortlens.streaming.updates import read_current, write_batch
    out = f"{workdir}/table"
    for batch_id, rows in enumerate([[(1, 2), (2, 1)], [(1, 3)], [(3, 1)]]):
        write_batch(spark.createDataFrame(rows, "npi long, deg long"), batch_id, out,
                    ["npi"], "deg", snapshot_every=2)
    # Batch 1 wrote a committed snapshot. A later snapshot left half-written by a
    # crash (made up here: wrong values, no marker) must not be read.
    spark.createDataFrame([(1, 99)], "npi long, deg long").write.parquet(
        f"{out}/snapshots/batch_id=2")
    got = {r.npi: r.deg for r in read_current(spark, out, ["npi"], "deg").collect()}
    assert got == {1: 3, 2: 1, 3: 1}


def test_replaying_a_snapshot_batch_changes_nothing(spark, workdir):
    from cohortlens.streaming.updates import read_current, write_batch
    out = f"{workdir}/table"
    batches = [[(1, 2), (2, 1)], [(1, 3)], [(3, 1)], [(2, 4)]]
    for batch_id, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, "npi long, deg long"), batch_id, out,
                    ["npi"], "deg", snapshot_every=2)
    before = {r.npi: r.deg for r in read_current(spark, out, ["npi"], "deg").collect()}
    # A restart replays batch 3, which also writes the second snapshot.
    write_batch(spark.createDataFrame(batches[3], "npi long, deg long"), 3, out, ["npi"], "deg",
                snapshot_every=2)
    after = {r.npi: r.deg for r in read_current(spark, out, ["npi"], "deg").collect()}
    assert before == after == {1: 3, 2: 4, 3: 1}
