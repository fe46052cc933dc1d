"""Every job runs on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from cohortlens.plans import (choice_queries, evaluation_queries, ingest_queries, jobs,
                              referral_queries, stream_queries)

MODULES = [choice_queries, evaluation_queries, ingest_queries, referral_queries,
           stream_queries]
JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")]
JOBS += [("jobs", n, getattr(jobs, n)) for n in
         ("balance_table_report", "referral_preparation", "classifier_comparison")]


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_runs_on_odd_rows(spark, data_root, module, name, fn):
    df = fn(spark, f"{data_root}/odd")
    rows = df.collect()
    assert len(df.columns) == len(set(c.lower() for c in df.columns))
    assert rows is not None
