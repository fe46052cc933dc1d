"""How reliable the prediction methods are: error rates without a recorded race, and
intervals for differences in accuracy.

Spark reduces the predictions to a short table first: the different combinations of votes,
or the different records of providers, with their counts. Only these are iterated over.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.evaluation import (AGREEMENT_COLUMNS, METHODS, Method, clean_predictions,
                                             subset_predicate)

# The majority vote follows from the others, so it has no say of its own.
VOTING_METHODS = tuple(m for m in METHODS if m.column != "common_pred")
LEAST_CHANGE = 1e-6
LEAST_RATE = 1e-4
MOST_ROUNDS = 100_000
DRAWS = 10_000
_DRAWS_AT_ONCE = 500


def _error_rates(votes: np.ndarray, counts: np.ndarray, labels: int) -> np.ndarray:
    """Rates by method, race and vote that explain the votes best, by expectation maximisation.

    ``votes`` has a row for each combination and a column for each method; -1 is no vote.
    """
    cast = (votes[:, :, None] == np.arange(labels)).astype(float)
    chances = cast.sum(axis=1) / (votes >= 0).sum(axis=1)[:, None]
    rates = None
    for _ in range(MOST_ROUNDS):
        weights = chances * counts[:, None]
        prior = weights.sum(axis=0) / counts.sum()
        given = np.einsum("pr,pmv->mrv", weights, cast)
        total = given.sum(axis=2, keepdims=True)
        before, rates = rates, np.divide(given, total, out=np.full_like(given, np.nan),
                                         where=total > 0)
        if before is not None and np.nanmax(np.abs(rates - before), initial=0) <= LEAST_CHANGE:
            return rates
        likely = np.tile(prior, (len(votes), 1))
        for method, own in enumerate(votes.T):
            likely[own >= 0] *= np.nan_to_num(rates[method].T[own[own >= 0]])
        chances = likely / likely.sum(axis=1, keepdims=True)
    raise ArithmeticError(f"the error rates still change after {MOST_ROUNDS} rounds")


def vote_reliability(predictions: DataFrame,
                     methods: Sequence[Method] = VOTING_METHODS) -> DataFrame:
    """For each method and race: how often the method votes for each label.

    The race is never looked up. Methods that often agree with the others are taken to be
    right more often. At most labels to the power of methods combinations of votes reach
    the Spark driver. Rates are null for a method and race that never meet.
    """
    names = [f"vote_{m.ordinal}" for m in methods]
    rows = predictions.select(*[F.when(subset_predicate(m.scored_subset), F.col(m.column)).alias(n)
                                for m, n in zip(methods, names)])
    tallies = rows.where(F.coalesce(*names).isNotNull()).groupBy(*names).count() \
        .orderBy(*names).toPandas()
    labels = sorted({vote for name in names for vote in tallies[name].dropna()})
    schema = "method string, race string, vote string, rate double"
    if not labels:
        return predictions.sparkSession.createDataFrame([], schema)
    votes = np.column_stack([pd.Categorical(tallies[name], labels).codes for name in names])
    rates = _error_rates(votes, tallies["count"].to_numpy(dtype=float), len(labels))
    return predictions.sparkSession.createDataFrame([
        (method.name, race, vote, None if np.isnan(rate) else float(rate) if rate >= LEAST_RATE else 0.0)
        for method, by_race in zip(methods, rates) for race, by_vote in zip(labels, by_race)
        for vote, rate in zip(labels, by_vote)], schema)


def _drawn_anew(records: pd.DataFrame) -> pd.DataFrame:
    """The interval of one pair's difference when its providers are drawn with replacement."""
    records = records.sort_values(["lead", "rows"])
    lead, rows, providers = (records[c].to_numpy() for c in ("lead", "rows", "providers"))
    draw, found = np.random.default_rng(len(records)), []
    for _ in range(DRAWS // _DRAWS_AT_ONCE):
        drawn = draw.multinomial(providers.sum(), providers / providers.sum(), _DRAWS_AT_ONCE)
        found.append(drawn @ lead / (drawn @ rows))
    lower, upper = np.quantile(np.concatenate(found), [0.025, 0.975])
    n = rows @ providers
    return pd.DataFrame({"method_a": records["method_a"].iloc[:1], "method_b": records["method_b"].iloc[:1],
                         "n": n, "difference": lead @ providers / n, "lower": lower, "upper": upper})


def method_difference_interval(predictions: DataFrame,
                               columns: Sequence[str] = AGREEMENT_COLUMNS) -> DataFrame:
    """Differences in accuracy for every two methods on the rows both predict.

    The 95% interval comes from drawing providers anew, each with all its rows. Providers
    with equal numbers of rows and of right answers are alike, so the draws run over their
    counts; no provider is dealt with twice. ``n`` is 0 and the rest null without such rows.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    truth = F.col("true_race")
    slots = [F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
                      ((F.col(a) == truth).cast("int") - (F.col(b) == truth).cast("int")).alias("lead"))
             for a, b in pairs]
    records = (clean_predictions(predictions).select("npi", F.inline(F.array(*slots)))
               .where("lead IS NOT NULL").groupBy("method_a", "method_b", "npi")
               .agg(F.sum("lead").alias("lead"), F.count(F.lit(1)).alias("rows"))
               .groupBy("method_a", "method_b", "lead", "rows")
               .agg(F.count(F.lit(1)).alias("providers")))
    found = records.groupBy("method_a", "method_b").applyInPandas(
        _drawn_anew, "method_a string, method_b string, n long, difference double, "
                     "lower double, upper double")
    every = predictions.sparkSession.createDataFrame(
        [(*pair, i) for i, pair in enumerate(pairs)], "method_a string, method_b string, place int")
    return every.join(found, ["method_a", "method_b"], "left").orderBy("place").drop("place") \
        .fillna(0, "n")
