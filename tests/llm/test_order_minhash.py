"""Signatures depend on the words and their order, and on nothing else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm.order_minhash import likeness, signature


def compare(spark, pairs):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    rows = frame.select("i", likeness(signature(F.col("a")), signature(F.col("b"))).alias("near"))
    return [r.near for r in sorted(rows.collect())]


def test_likeness_falls_with_edits(spark):
    rng = random.Random(6)
    text = [f"w{rng.randrange(5000)}" for _ in range(900)]
    one, many = list(text), list(text)
    one[400] = "changed"
    for at in range(0, 900, 9):
        many[at] = "changed"
    moved = text[450:] + text[:450]
    other = [f"v{i}" for i in range(900)]
    same, near, turned, far, none = compare(spark, [
        (" ".join(text), "\n".join(text)), (" ".join(text), " ".join(one)),
        (" ".join(text), " ".join(moved)), (" ".join(text), " ".join(many)),
        (" ".join(text), " ".join(other))])
    # Moving half of the text changes the order of about half of the pairs.
    assert same == 1 > near > 0.9 > turned > 0.3 and near > far > none == 0


def test_moves_count_in_short_texts(spark):
    rng = random.Random(9)
    pairs = []
    for length in [20] * 20 + [50] * 20:
        text = [f"w{rng.randrange(5000)}" for _ in range(length)]
        pairs.append((" ".join(text), " ".join(text[length // 2:] + text[:length // 2])))
    near = compare(spark, pairs)
    # About half of all pairs of runs keep their order, less those at the seam.
    assert 0.3 < sum(near[:20]) / 20 < 0.5 and 0.35 < sum(near[20:]) / 20 < 0.55


def test_repeated_words_are_numbered(spark):
    twice, long = compare(spark, [("a b " * 40, "a b " * 80), ("x " * 30_000, "x " * 30_000)])
    assert 0 < twice < 1 and long == 1


def test_odd_texts(spark):
    assert compare(spark, [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), (" a\t", "a")]) \
        == [1, 0, 1, 0, 1]
