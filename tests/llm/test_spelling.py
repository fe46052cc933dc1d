"""Spelling variants against a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from cohortlens.llm import spelling
from cohortlens.llm.queries import group_spelling_variants

SCHEMA = "doc_id long, text string"


def one_edit_apart(one, other):
    short, long = sorted((one, other), key=len)
    if one == other or len(long) - len(short) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def plain_variants(docs):
    found = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{doc}:{run}".encode())
            if check % 31 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            found[run] += 1
    words = {w: n for w, n in found.items() if n >= 2 and len(w) >= 7}
    deleted = {}
    for word in words:
        for key in {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}:
            deleted.setdefault(key, []).append(word)
    near = {w: {v for key in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}
                for v in deleted[key] if one_edit_apart(w, v)} for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = duckdb.sql(f"SELECT doc_id, text FROM '{path}/documents.parquet'").fetchall()
    rows = group_spelling_variants(spark, path).collect()
    assert {tuple(r) for r in rows} == plain_variants(docs) and len(rows) == len(plain_variants(docs))


def made_up_words(letters, sizes, number, seed):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.choice(sizes))) for _ in range(number)})


@pytest.mark.parametrize("most_in_group", [3, 20_000])
def test_near_words_of_few_letters(spark, most_in_group):
    """Repeated letters and crowded groups: every pair is found once."""
    words = made_up_words("ab", range(7, 12), 900, 1) + ["a" * n for n in (150, 151, 152, 153)]
    counts = {w: 2 + i % 5 for i, w in enumerate(dict.fromkeys(words))}
    rows = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"),
                               most_in_group=most_in_group).collect()
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    assert {r.word: r.n_near for r in rows} == {w: len(v) for w, v in near.items() if v}
    for row in rows:
        best = min(near[row.word], key=lambda v: (-counts[v], v))
        assert (row.best, row.best_n) == (best, counts[best])


def test_forms_lead_to_a_root(spark):
    text = " ".join(["colours"] * 2 + ["colourse"] * 20 + ["colouræse"] * 200)
    rows = spelling.spelling_variants(spark.createDataFrame([(1, text)], SCHEMA),
                                      slip_every=1 << 40).collect()
    assert {r.word: (r.form, r.root) for r in rows} == {
        "colours": ("colourse", "colouræse"), "colourse": ("colouræse", "colouræse"),
        "colouræse": (None, "colouræse")}


def test_odd_rows(spark):
    long = "Ünusual " * 200_000
    docs = [(1, None), (2, ""), (None, "seldoms seldoms"), (3, "x" * 40_000), (3, "x" * 40_000),
            (4, long)]
    table = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS word", "2 AS n")
    rows = {r.word: r.n for r in spelling.spelling_variants(table, slip_every=1 << 40).collect()}
    assert rows == {"seldoms": 2, "x" * 40_000: 2, "Ünusual": 200_000}
    assert spelling.spelling_variants(table.limit(0)).count() == 0
