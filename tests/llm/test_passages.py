"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.passages import remove_repeated_passages, window_hashes


def plain(docs, length):
    """The words left of each document, by comparing every window with all earlier ones."""
    first = {}
    # Bytes split at spaces, tabs and line breaks only; a no-break space is part of a word.
    tokens = [(i, [w.decode() for w in (t or "").encode().split()]) for i, t in docs]
    for i, own in tokens:
        for at in range(len(own) - length + 1):
            window = tuple(own[at:at + length])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    kept = []
    for i, own in tokens:
        gone = set()
        for at in range(len(own) - length + 1):
            if i is not None and first[tuple(own[at:at + length])] < i:
                gone.update(range(at, at + length))
        kept.append((i, len(own), " ".join(w for n, w in enumerate(own) if n not in gone)))
    return sorted(kept, key=str)


def test_window_hashes_tell_runs_apart():
    values = np.random.default_rng(0).integers(0, 3, 300).astype(np.uint64)
    for length in (1, 7, 25, 50):
        hashes = window_hashes(values, length)
        runs = [tuple(values[i:i + length]) for i in range(301 - length)]
        assert len(hashes) == len(runs)
        assert len(set(hashes.tolist())) == len(set(runs)) == len(set(zip(hashes.tolist(), runs)))


def test_equal_to_plain_search(spark):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(40)) for _ in range(3)]
        parts.insert(1, rng.choice(shared)[rng.randrange(3):])
        parts.insert(3, rng.choice(shared))
        docs.append((i * 7 % 61, " \n".join(" ".join(p) for p in parts)))
    docs += [(200, docs[3][1]), (200, docs[3][1]), (201, None), (202, ""), (None, docs[3][1]),
             (203, "und " * 2000), (204, "und " * 60), (205, "é è " * 30), (206, "é è " * 70)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string")
    found = remove_repeated_passages(frame).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain(docs, 50)
    assert remove_repeated_passages(frame.limit(0)).agg(F.count("*")).first()[0] == 0


def test_texts_with_equal_ids_lose_only_their_own_repeats(spark):
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared = text(80)
    docs = [(1, text(20) + shared), (2, text(400) + shared + text(9)), (2, text(500)), (2, text(30)),
            (2, shared + text(450))]
    docs = [(i, " ".join(own)) for i, own in docs]
    found = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(docs, 50)
