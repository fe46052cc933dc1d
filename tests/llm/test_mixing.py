"""The mix meets its targets, repeats nothing more than allowed and keeps texts whole."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import Mixture, permuted, source_targets

SCHEMA = "doc_id long, text string, source string, Target string"


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        sent = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit("k"))).collect()
        assert sorted(r[0] for r in sent) == list(range(size))
    assert [r[0] for r in sent] != list(range(size))


def reshared(sizes, weights, share, most):
    """Targets by repeated resharing of what exceeds the limits."""
    left, free, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        unit = left / sum(weights[i % len(weights)] for i in free)
        over = {i for i in free if unit * weights[i % len(weights)] > most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else unit * weights[i % len(weights)]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [5, 1000, 30, 0, 200], [9]])
def test_targets_equal_repeated_resharing(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    expected = reshared(sizes, (3, 1, 2), 1.5, 2)
    assert [found[n] for n in names] == pytest.approx(expected)


def test_mix_meets_targets(spark):
    rows = [(i, f"w{i} and\n more " * (i % 50), "big" if i % 3 else None, "x")
            for i in range(900)]
    mix = Mixture(spark.createDataFrame(rows, SCHEMA), shards=4, block_words=16)
    docs = mix.documents().collect()
    assert len(docs) == 900 and all(d.taken <= 2 * d.size for d in docs)
    for source in ("big", None):
        own = [d for d in docs if d.source == source]
        assert sum(d.taken for d in own) == pytest.approx(own[0].target, abs=48)
    blocks = mix.blocks().collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(d.taken for d in docs)
    slots = Counter(b.shard for b in blocks)
    assert max(slots.values()) - min(slots.values()) <= 1
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks)


def test_mixed_documents_keep_their_layout(spark):
    rows = [(i, f"  line {i}\n\n  next  line\n", f"s{i % 4}", None) for i in range(400)]
    found = Mixture(spark.createDataFrame(rows, SCHEMA), block_words=8).mixed_documents()
    assert found.columns == ["doc_id", "text", "source", "Target"]
    whole = {r[0]: r[1] for r in rows}
    texts = found.collect()
    assert any(r.text == whole[r.doc_id] for r in texts)
    assert all(r.text in whole[r.doc_id] or len(r.text.split()) < 4 for r in texts)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, "", "a", None), (None, "one", "a", None),
            (None, "one", "a", None), (7, "word " * 30_000, "b", None)]
    mix = Mixture(spark.createDataFrame(rows, SCHEMA))
    docs = mix.documents().collect()
    assert len(docs) == 5
    assert [d.taken for d in docs if d.size == 0] == [0, 0]
    assert {r.doc_id for r in mix.mixed_documents().collect()} <= {None, 7}
    empty = Mixture(spark.createDataFrame([], SCHEMA))
    assert empty.documents().count() == empty.blocks().count() == 0
