"""Toxicity scores. The insults and the texts around them are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import toxicity
from cohortlens.llm.queries import score_document_toxicity


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_lexicon_equals_a_search_over_all_entries():
    entries = {"abcab": 1.0, "aab": 1.0, "bbab*": 1.0, "cabbac": 1.0, "abcab*": 1.0}
    lexicon = toxicity.Lexicon(entries)
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("abc", repeat=n)]
    for word in random.Random(1).sample(words, 2500) + ["abcaby", "xbcab", "zabcab", "bbabzz"]:
        found = []
        for entry in entries:
            if entry.endswith("*"):
                found += [(0, -len(entry), entry)] * word.startswith(entry[:-1])
            elif word == entry or len(entry) >= 5 and distance(word, entry) == 1:
                found.append((distance(word, entry), -len(entry), entry))
        best = min(found, default=None)
        assert lexicon.match(word) == (best and (best[2], best[0])), word


@pytest.mark.parametrize("text, quoted", [
    ("you are a grumbler", False), ('she said "what a grumbler you are" again', True),
    ("so he called him a grumbler", True), ('"yes", said the grumbler of "no"', True),
    ('"yes" and then the grumbler went', False), ("«un grumbler»", True),
    ('the "old" town, a grumbler and a "new" one', False)])
def test_quotations(text, quoted):
    start = text.index("grumbler")
    assert toxicity.is_quoted(text, start, start + len("grumbler")) is quoted


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(400)]
    rows = []
    for doc in range(400):
        own = draw.choices(words, k=draw.randint(20, 200))
        if doc % 5 == 0:
            for _ in range(len(own) // 20 + 1):
                own.insert(draw.randrange(len(own)), draw.choice(["grumbler", "numpty", "twerp"]))
        rows.append((doc, " ".join(own), int(doc % 5 == 0)))
    rows += [(1000 + i, "same copied words with a lighthouse inside", 1) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    return toxicity.train(table, table.union(spark.createDataFrame([(3, None, None)], table.schema)))


def scores(spark, model, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return [r.score for r in rows.select("id", toxicity.toxicity_score(F.col("text"), model)
                                         .alias("score")).orderBy("id").collect()]


def test_misspelled_insults_and_quotations(spark, model):
    assert set(model.lexicon.weights) >= {"grumbler", "numpty"} or "grum*" in model.lexicon.weights
    assert not any(entry.startswith("light") for entry in model.lexicon.weights)
    plain = "tea and rain and more tea for the rest of them " * 2
    direct, misspelled, quoted, clean = scores(
        spark, model, f"{plain} you grumbler numpty {plain}", f"{plain} you grumbller numpti {plain}",
        f'{plain} he read "you grumbler numpty" {plain}', f"{plain}{plain}")
    assert direct >= 0.7 and misspelled >= 0.7 and clean < 0.2 and quoted < direct


def test_odd_rows(spark, model):
    empty, null, long = scores(spark, model, "", None, "tea " * 500_000 + "grumbler " * 50_000)
    assert empty == null < 0.7 <= long <= 1
    none = spark.createDataFrame([], "id long, text string, label int")
    assert scores(spark, toxicity.train(none, none), "grumbler", None) == [0.5, 0.5]


def test_held_out_documents(spark, sf001):
    rows = score_document_toxicity(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)
    assert sum(r.predicted for r in rows) >= 0.8 * sum(r.toxic for r in rows)
