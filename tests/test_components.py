"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from cohortlens.operators.components import connected_components


def expected(links):
    label = {n: n for link in links for n in link if n is not None}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links += [(5, 5), (400, 400), (None, 7), (500, None), (41, 40), (41, 40)]
    rng.shuffle(links)
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == expected(links)


def test_no_links(spark):
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty, "a", "b").collect() == []
