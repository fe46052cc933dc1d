"""Fingerprints against a plain definition; groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from cohortlens.llm.simhash import (bucket_links, drop_near_duplicates, fingerprint_groups,
                                    near_duplicates, text_fingerprint)


def plain_fingerprint(text):
    words = (text or "").replace("A", "a").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, ids, radius=4):
    """Smallest id in each group, by comparing all pairs."""
    label = {v: min(i for i, w in zip(ids, values) if w == v) for v in values}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= radius and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def cloud(rng, size):
    """Random fingerprints, and chains and clusters of near ones."""
    values = [rng.getrandbits(64) for _ in range(size)]
    for base in values[:size // 4]:
        for _ in range(5):
            base ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
            values.append(base)
    return values


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_its_definition():
    for text in ["a A b c d e f", "one", "a b c", "", None, "é ü ß a b c d", "x y " * 3000]:
        assert text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_bucket_links_connect_exactly_the_near_ones():
    rng = random.Random(3)
    values = sorted(set(cloud(rng, 60)))
    links = bucket_links(np.array([signed(v) for v in values]))
    groups = {signed(v): signed(v) for v in values}

    def root(v):
        return v if groups[v] == v else root(groups[v])
    for a, b in links:
        groups[root(a)] = root(b)
    expected = components(values, list(range(len(values))))
    pairs = {(root(signed(v)), expected[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_groups_equal_all_pairs(spark):
    values = cloud(random.Random(5), 200)
    rows = [(i, signed(v)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "id long, fingerprint long")
    expected = components(values, range(len(values)))
    found = {r.fingerprint: r.component_id for r in fingerprint_groups(frame).collect()}
    assert found == {signed(v): c for v, c in expected.items()}


def test_tiles_lose_no_link(spark):
    from cohortlens.llm.simhash import fingerprint_links
    from cohortlens.operators.components import connected_components
    values = [signed((1 << 40) - 1 ^ (1 << i) ^ (1 << j)) for i in range(20) for j in range(i)]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = fingerprint_links(frame, most_in_tile=10)
    assert {r.component for r in connected_components(links, "first", "second").collect()} \
        == {min(values)}


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text + " end", "x"), (9, text, "x"), (4, None, "x"), (2, " ", "x"),
            (7, "something else", "x"), (7, "something else", "x"), (None, "no id", "x"),
            (None, "still none", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, None), (0, None), (2, 2), (3, 3), (4, 2), (5, 3), (7, 7), (7, 7), (9, 3)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_equal_ids_and_clashing_names(spark):
    """Of equal rows one stays; a text whose id another text shares is judged by itself."""
    first, second = (" ".join(f"{w}{i}" for i in range(200)) for w in "ab")
    rows = [(1, first, 1, 1), (2, first + " end", 2, 2), (2, second, 3, 3), (2, second, 4, 3),
            (3, second + " end", 5, 5)]
    docs = spark.createDataFrame(rows, "id long, text string, copy int, __fingerprint int")
    kept = drop_near_duplicates(docs, id_column="id")
    assert kept.columns == docs.columns
    assert sorted((r.id, r.text) for r in kept.collect()) == [(1, first), (2, second)]
