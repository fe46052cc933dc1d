"""Referrals of doctors who moved, and cumulative windows under late rows and restarts."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators import history
from cohortlens.plans import referral_queries
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import read_table
from cohortlens.streaming import referral_windows
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_referrals_since_the_move(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = referral_queries.build_initial_referrals(spark, path)
    names, rows = duckdb_rows(path, history.MOVED_REFERRALS_SQL)
    assert found.columns == ["row_id", *names] and rows
    assert_same_rows(spark_rows(found.drop("row_id")), rows)
    assert found.select("row_id").distinct().count() == len(rows)


def test_windows_take_late_rows_and_restarts(spark, data_root, workdir):
    """The newest years arrive first, over several runs, with a snapshot in between."""
    path = f"{data_root}/odd"
    rows = read_table(spark, path, "initial_referrals").orderBy("Year", ascending=False).collect()
    source, out, checkpoint = (f"{workdir}/{name}" for name in ("source", "out", "checkpoint"))
    for part in range(4):
        own = rows[len(rows) * part // 4:len(rows) * (part + 1) // 4]
        spark.createDataFrame(own, SCHEMAS["initial_referrals"]).coalesce(1) \
            .write.mode("append").parquet(source)
        referral_windows.run_referral_windows(spark, source, out, checkpoint,
                                              snapshot_every=2).awaitTermination()
    _, expected = duckdb_rows(path, referral_windows.REFERRAL_WINDOWS_SQL)
    assert_same_rows(spark_rows(referral_windows.read_windows(spark, out)), expected)
    assert os.path.exists(f"{out}/windows/snapshots")
    # A batch that runs again after a stop changes nothing.
    last = spark.createDataFrame(rows[len(rows) * 3 // 4:], SCHEMAS["initial_referrals"])
    referral_windows.merge_rows(last, 3, out, snapshot_every=2)
    assert_same_rows(spark_rows(referral_windows.read_windows(spark, out)), expected)


def test_busy_providers_are_not_sorted_in_memory(spark, data_root, capsys):
    """Attributes are looked up in hash tables of their own partition, none is broadcast."""
    referral_queries.referrals_as_of(spark, f"{data_root}/odd").explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
