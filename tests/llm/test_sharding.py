"""Shards are gapless, near equal in bytes, repeatable and keep equal texts together."""

from __future__ import annotations

from collections import defaultdict

from cohortlens.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, Shard string"


def placed(spark, rows, shards):
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), shards)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    return [tuple(r) for r in found.collect()]


def by_shard(rows):
    groups = defaultdict(list)
    for doc, text, shard, slot in rows:
        groups[shard].append((slot, len((text or "").encode()) + 16))
    return groups


def test_sizes_are_near_equal_and_slots_gapless(spark):
    rows = [(i, "wörd " * (i % 97), "x") for i in range(4000)]
    groups = by_shard(placed(spark, rows, 8))
    sizes = [sum(size for _, size in group) for group in groups.values()]
    assert sorted(groups) == list(range(8))
    assert max(sizes) < 1.04 * min(sizes)
    for group in groups.values():
        assert sorted(slot for slot, _ in group) == list(range(len(group)))


def test_small_groups_stay_together_and_a_huge_one_is_split(spark):
    rows = [(i, "copied into a third of all rows", None) for i in range(2000)]
    rows += [(2000 + i, f"text of its own, number {i // 2}", None) for i in range(4000)]
    found = placed(spark, rows, 10)
    shards = defaultdict(set)
    for _, text, shard, _ in found:
        shards[text].add(shard)
    assert len(shards.pop("copied into a third of all rows")) >= 3
    assert all(len(s) == 1 for s in shards.values())
    sizes = [sum(size for _, size in group) for group in by_shard(found).values()]
    assert max(sizes) < 1.08 * min(sizes)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", None), (2, "long " * 50_000, None)]
    found = placed(spark, rows, 3)
    assert len(found) == 4
    assert placed(spark, rows, 3) == found
    assert placed(spark, [], 3) == []
