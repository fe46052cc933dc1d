"""Physical-plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import re

from cohortlens.plans import evaluation_queries, referral_queries


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = referral_queries.out_degree_same_region(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == \
        ["doc_hrr", "doctor", "spec_hrr", "specialist"]
    assert "PushedFilters: [IsNotNull(doc_hrr), IsNotNull(spec_hrr)]" in plan


def test_distinct_counts_shuffle_on_group_and_value(spark, sf001):
    plan = referral_queries.specialist_in_degree(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    # The busy specialist's rows are spread by doctor before the per-specialist count,
    # and partial aggregates run before both shuffles.
    assert re.search(r"hashpartitioning\(specialist#\d+L, doctor#\d+L", plan)
    assert plan.count("partial_count") >= 1


def test_first_rows_aggregate_before_the_shuffle(spark, sf001):
    plan = referral_queries.movers(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(doctor")
    assert "partial_min" in plan[exchange:]


def test_evaluation_scans_predictions_once(spark, sf001):
    plan = executed_plan(evaluation_queries.ppv_by_method(spark, sf001))
    # The checkpointed tallies replace every read of the prediction file.
    assert "race_predictions" not in plan


def test_python_udfs_see_only_aggregated_rows(spark, sf001):
    plan = executed_plan(evaluation_queries.classifier_comparison_table(spark, sf001))
    assert "ArrowEvalPython" in plan
    assert "FileScan" not in plan and "race_predictions" not in plan


def test_no_forced_broadcast_of_provider_tables(spark, sf001):
    df = referral_queries.balance_table(spark, sf001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()


def test_file_offsets_are_broadcast_whatever_the_estimate(spark, sf001):
    from cohortlens.sources.tables import table_path, with_file_row
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = spark.read.parquet(table_path(sf001, "referral_pairs"))
        plan = with_file_row(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The rows keep their place; only the one-row-per-file offsets move.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mover_shares_reduce_rows_before_the_join(spark, sf001):
    plan = referral_queries.mover_homophily_shift(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    join = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"))
               if i >= 0)
    below = plan[join:]
    # The referral rows reach the join only through the per-(doctor, region,
    # attribute) aggregate, whose partial step runs before its shuffle.
    assert "partial_count" in below
    generate = below.index("Generate inline")
    assert "HashAggregate" in below[:generate]


def test_tallies_merge_in_parallel_before_one_partition(spark, sf001, monkeypatch):
    from cohortlens.operators import evaluation as ev
    from cohortlens.sources.tables import read_table
    seen = []
    monkeypatch.setattr(ev, "checkpointed", lambda df: seen.append(df) or df)
    ev.evaluate_methods(read_table(spark, sf001, "race_predictions"))
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    single = plan.index("Exchange SinglePartition")
    hashed = plan.index("Exchange hashpartitioning")
    # Top-down: the one-partition exchange, then the final merge, then the keyed shuffle.
    assert single < hashed and "HashAggregate" in plan[single:hashed]
