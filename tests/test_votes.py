"""Error rates from votes and intervals of accuracy differences, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators import votes
from cohortlens.operators.evaluation import AGREEMENT_COLUMNS, clean_predictions
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def plain_rates(rows):
    """Rates by (method, race, vote), row by row."""
    def cast(row):
        found = {"Facial": row.zocdoc, "Name Prism": row.np_mdppas, "WRU": row.wru_mdppas}
        if row.rf_pred_model in (1, 2, 3, 4):
            found["Name and Facial" if row.rf_pred_model == 1 else "Name based"] = row.rf_pred_race
        return {m: v for m, v in found.items() if v is not None}

    rows = [own for row in rows if (own := cast(row))]
    labels = sorted({v for own in rows for v in own.values()})
    chances = [{r: sum(v == r for v in own.values()) / len(own) for r in labels} for own in rows]
    before = None
    while True:
        prior = {r: sum(c[r] for c in chances) / len(rows) for r in labels}
        given, total = defaultdict(float), defaultdict(float)
        for own, chance in zip(rows, chances):
            for method, vote in own.items():
                for race in labels:
                    given[method, race, vote] += chance[race]
                    total[method, race] += chance[race]
        rates = {(m, r, v): given[m, r, v] / total[m, r] for m, r in total if total[m, r]
                 for v in labels}
        if before and max(abs(rates[k] - before[k]) for k in rates) <= 1e-6:
            return rates, labels
        before = rates
        for own, chance in zip(rows, chances):
            likely = {r: prior[r] * np.prod([rates.get((m, r, v), 0) for m, v in own.items()])
                      for r in labels}
            chance.update({r: likely[r] / sum(likely.values()) for r in labels})


@pytest.mark.parametrize("folder", FOLDERS)
def test_rates_equal_a_plain_search(spark, data_root, folder):
    table = read_table(spark, f"{data_root}/{folder}", "race_predictions")
    rates, labels = plain_rates(table.collect())
    found = {tuple(r)[:3]: r.rate for r in votes.vote_reliability(table).collect()}
    assert len(found) == 5 * len(labels) ** 2
    for key, rate in found.items():
        assert rate == (None if key not in rates else pytest.approx(
            rates[key] if rates[key] >= 1e-4 else 0, abs=1e-6))


def test_planted_error_rates_come_back(spark):
    draw, rows = random.Random(4), []
    right = {"rf_pred_race": 0.9, "np_mdppas": 0.8, "wru_mdppas": 0.7, "zocdoc": 0.85}
    for npi in range(20_000):
        race = draw.choice(["asian", "black", "white"])
        vote = {c: race if draw.random() < p else draw.choice(["asian", "black", "white"])
                for c, p in right.items()}
        rows.append({"npi": npi, "rf_pred_model": 1, **vote})
    table = spark.createDataFrame(rows, SCHEMAS["race_predictions"])
    found = {tuple(r)[:3]: r.rate for r in votes.vote_reliability(table).collect()}
    for method, column in (("Name and Facial", "rf_pred_race"), ("WRU", "wru_mdppas")):
        for race in ("asian", "black", "white"):
            assert found[method, race, race] == pytest.approx(
                right[column] + (1 - right[column]) / 3, abs=0.03)
    assert found["Name based", "asian", "asian"] is None
    assert votes.vote_reliability(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_intervals_equal_drawing_providers(spark, data_root, folder):
    table = read_table(spark, f"{data_root}/{folder}", "race_predictions")
    found = votes.method_difference_interval(table).collect()
    rows = clean_predictions(table).collect()
    assert [(r.method_a, r.method_b) for r in found] == [
        (a, b) for i, a in enumerate(AGREEMENT_COLUMNS) for b in AGREEMENT_COLUMNS[i + 1:]]
    for result in found:
        providers = defaultdict(lambda: [0, 0])
        for row in rows:
            if None not in (row[result.method_a], row[result.method_b], row.true_race):
                own = providers[row.npi]
                own[0] += (row[result.method_a] == row.true_race) - (row[result.method_b] == row.true_race)
                own[1] += 1
        lead, n = np.array(list(providers.values())).T
        assert result.n == n.sum() and result.difference == pytest.approx(lead.sum() / n.sum())
        drawn = np.random.default_rng(5).integers(len(n), size=(4000, len(n)))
        bounds = np.quantile(lead[drawn].sum(axis=1) / n[drawn].sum(axis=1), [0.025, 0.975])
        slack = (bounds[1] - bounds[0]) / 10 + 1 / n.sum()
        assert abs(result.lower - bounds[0]) <= slack and abs(result.upper - bounds[1]) <= slack
    shuffled = votes.method_difference_interval(table.repartition(7))
    assert shuffled.collect() == found
    assert {tuple(r)[2:] for r in votes.method_difference_interval(table.limit(0)).collect()} == {
        (0, None, None, None)}
