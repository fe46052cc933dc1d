"""Source divergence against a plain sum over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from cohortlens.llm import divergence
from cohortlens.llm.queries import compare_sources


def plain_divergence(docs, least_documents=10, most_terms=10):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    rows = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least_documents]
        own = {s: {t: c[t] for t in kept} for (other, s), c in counts.items() if other == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}
        share = lambda c: {t: 1 + 10 ** 9 * (n + 2) // (sum(c.values()) + 2 * len(kept))
                           for t, n in c.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        shares = {s: share(c) for s, c in own.items()}
        overall = share(whole)
        for source, p in shares.items():
            parts = {"pair": [(-sum(apart(p[t], q[t]) for t in kept), other)
                              for other, q in shares.items() if other != source],
                     "term": [(-apart(p[t], overall[t]), t) for t in kept
                              if own[source][t] and p[t] > overall[t]]}
            for part, found in parts.items():
                found = sorted(found, key=lambda f: (f[0], f[1].encode()))
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, item)
                         in enumerate(found, 1) if part == "pair" or rank <= most_terms}
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = duckdb.sql(f"SELECT lang, source, text FROM '{path}/documents.parquet'").fetchall()
    rows = compare_sources(spark, path).collect()
    expected = plain_divergence(docs)
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_blocks_add_up_to_the_joint_tables():
    counts = np.random.default_rng(1).zipf(1.3, (3000, 4)).clip(max=5000) - 1
    counts = counts[np.argsort(counts.sum(axis=1))]
    expected, found = Counter(), Counter()
    for row in counts.tolist():
        expected.update((i, row[i], j, row[j]) for i in range(4) for j in range(i + 1, 4))
    for cells in divergence._joint_counts(counts):
        for *cell, n in zip(*(column.tolist() for column in cells)):
            found[tuple(cell)] += int(n)
    assert found == expected


def test_odd_rows(spark):
    schema = "lang string, source string, text string, value long"
    docs = [("en", "a", "Tea tea Über", 1), ("en", "b", "tea " * 300_000, 1), ("en", "b", None, 2),
            (None, None, "", 3), ("en", None, "tea", 4), ("en", None, "tea", 4), ("xx", "a", None, 1),
            ("xx", "b", "", 1)]
    table = spark.createDataFrame(docs, schema)
    rows = {tuple(r) for r in divergence.source_divergence(table, least_documents=1).collect()}
    assert rows == plain_divergence([d[:3] for d in docs], least_documents=1)
    assert ("xx", "a", "pair", "b", 0, 1) in rows
    assert divergence.source_divergence(table.limit(0)).count() == 0
