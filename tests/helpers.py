"""Comparison helpers: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import math

import duckdb

PROJECT_TABLES = ("hrr_areas", "full_referrals", "initial_referrals", "logit_choices",
                  "estimation_quads", "race_roster", "race_predictions", "referral_pairs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(f"SET VARIABLE referral_pairs_path = '{data_dir}/referral_pairs.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return names, rows


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, f"{value:.9e}")
    return (3, repr(value))


def _norm(rows):
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = _norm(actual), _norm(expected)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            assert same_value(x, y), f"row {i}: {a} != {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
