"""Jobs that write their tables, runnable from the command line.

    python -m cohortlens.plans.jobs balance-table --data DIR --out DIR
    python -m cohortlens.plans.jobs referral-preparation --data DIR --out DIR
    python -m cohortlens.plans.jobs classifier-comparison --data DIR --out DIR

Each job reads only the input tables it needs, writes its outputs below ``--out``
and returns the main result read back from what it wrote, so that later steps
start from the written table instead of recomputing the plan.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import choices, cohorts
from cohortlens.operators import evaluation as ev
from cohortlens.operators import referrals
from cohortlens.session import build_session, scratch_path
from cohortlens.sources.sinks import write_report, write_table
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import bind_schema, read_csv_declared, read_table


@dataclass
class JobResult:
    result: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)


def balance_table_job(spark: SparkSession, initial: DataFrame, quads: DataFrame,
                      out_dir: str) -> JobResult:
    """Write the balance table as Parquet (full precision) and as a headed CSV report
    with cells rounded to two places and nulls as blank fields."""
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    included = referrals.provider_inclusion(roster, referrals.estimation_members(quads),
                                            referrals.out_degree(initial))
    table = cohorts.balance_table(cohorts.cohort_summary(included))
    parquet = write_table(table.coalesce(1), f"{out_dir}/balance_table")
    written = spark.read.parquet(parquet)
    csv = write_report(cohorts.with_headers(written, digits=2), f"{out_dir}/balance_table_csv")
    return JobResult(written, {"balance_table": parquet, "balance_table_csv": csv})


def referral_preparation_job(spark: SparkSession, full: DataFrame, initial: DataFrame,
                             choice_rows: DataFrame, quads: DataFrame,
                             out_dir: str) -> JobResult:
    """Same-region edges, choice data with features, movers; quads passed on unchanged."""
    outputs = {
        "same_region_referrals": write_table(referrals.same_region_referrals(full),
                                             f"{out_dir}/same_region_referrals"),
        "choice_data": write_table(choices.with_choice_features(choice_rows),
                                   f"{out_dir}/choice_data"),
        "estimation_quads": write_table(quads, f"{out_dir}/estimation_quads"),
        "movers": write_table(referrals.movers(initial), f"{out_dir}/movers"),
    }
    return JobResult(spark.read.parquet(outputs["movers"]), outputs)


def classifier_comparison_job(spark: SparkSession, predictions: DataFrame, roster: DataFrame,
                              out_dir: str) -> JobResult:
    """Score the six methods once, write the cells, then every report from the cells."""
    evaluation = ev.evaluate_methods(predictions)
    methods = ev.method_table(spark)
    outputs = {"confusion_cells": write_table(evaluation.cells, f"{out_dir}/confusion_cells"),
               "label_check": write_table(evaluation.problems, f"{out_dir}/label_check")}
    cells = spark.read.parquet(outputs["confusion_cells"])
    written = ev.Evaluation(evaluation.keys, evaluation.tallies, evaluation.levels,
                            spark.read.parquet(outputs["label_check"]), cells)
    metrics_path = write_table(ev.class_metrics(cells), f"{out_dir}/class_metrics")
    outputs["class_metrics"] = metrics_path
    counts_path = write_table(ev.subset_counts(roster, predictions), f"{out_dir}/subset_counts")
    outputs["subset_counts"] = counts_path
    outputs["method_accuracy_table"] = write_report(
        ev.method_accuracy_table(cells, spark.read.parquet(counts_path), methods),
        f"{out_dir}/method_accuracy_table")
    outputs["ppv_by_method"] = write_report(
        ev.ppv_by_method(spark.read.parquet(metrics_path), methods), f"{out_dir}/ppv_by_method")
    comparison = write_table(ev.classifier_comparison(written, methods).coalesce(1),
                             f"{out_dir}/classifier_comparison")
    outputs["classifier_comparison"] = comparison
    return JobResult(spark.read.parquet(comparison).orderBy("ordinal"), outputs)


# ------------------------------------------------------------ (spark, data_dir) forms


def balance_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_table_job(spark, read_table(spark, data_dir, "initial_referrals"),
                             read_table(spark, data_dir, "estimation_quads"),
                             scratch_path(spark, "balance_table")).result


def referral_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_preparation_job(
        spark, read_table(spark, data_dir, "full_referrals"),
        read_table(spark, data_dir, "initial_referrals"),
        read_table(spark, data_dir, "logit_choices"),
        read_table(spark, data_dir, "estimation_quads"),
        scratch_path(spark, "referral_preparation")).result


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_comparison_job(spark, read_table(spark, data_dir, "race_predictions"),
                                     read_table(spark, data_dir, "race_roster"),
                                     scratch_path(spark, "classifier_comparison")).result


def _loader(spark: SparkSession, args):
    overrides = dict(item.split("=", 1) for item in args.table)

    def load(name: str) -> DataFrame:
        path = overrides.get(name)
        if args.format == "csv":
            return read_csv_declared(spark, path or f"{args.data}/{name}.csv", SCHEMAS[name])
        if path:
            return bind_schema(spark.read.parquet(path), SCHEMAS[name])
        return read_table(spark, args.data, name)
    return load


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens.plans.jobs")
    parser.add_argument("job", choices=["balance-table", "referral-preparation",
                                        "classifier-comparison"])
    parser.add_argument("--data", default=".", help="folder holding the input tables")
    parser.add_argument("--table", action="append", default=[], metavar="NAME=PATH",
                        help="path of one input table, overriding --data")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                        help="input format; CSV files are read with the declared schemas")
    parser.add_argument("--out", required=True, help="folder for the written tables")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"cohortlens-{args.job}", master=args.master)
    load = _loader(spark, args)
    if args.job == "balance-table":
        res = balance_table_job(spark, load("initial_referrals"), load("estimation_quads"),
                                args.out)
    elif args.job == "referral-preparation":
        res = referral_preparation_job(spark, load("full_referrals"), load("initial_referrals"),
                                       load("logit_choices"), load("estimation_quads"), args.out)
    else:
        res = classifier_comparison_job(spark, load("race_predictions"), load("race_roster"),
                                        args.out)
    for name, path in res.outputs.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
