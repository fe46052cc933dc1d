"""Whole, partial and altered benchmark passages are found; other texts are left alone."""

from __future__ import annotations

import random

from cohortlens.llm.decontamination import (CHANGE_COST, LEAST_MATCHING_WORDS, LEAST_SHARE,
                                             contaminated_texts, find_contamination,
                                             remove_contaminated)

VOCABULARY = [f"word{i}" for i in range(400)]


def tables(spark):
    rng = random.Random(7)
    text = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    items = [text(n) for n in (16, 30, 60, 60)]
    changed = list(items[2])
    for at in range(5, 60, 9):
        changed[at] = "changed"
    docs = {
        1: text(50) + items[0] + text(20), 2: items[1], 3: text(5) + changed + text(30),
        4: text(300) + items[3][20:45], 5: text(400), 6: items[2][:8] + text(80),
        7: text(20_000) + items[1] + items[3], 8: [], 9: items[0][:9],
    }
    rows = [(i, ", ".join(w.upper() if i % 2 else w for w in words), "x")
            for i, words in docs.items()]
    rows += [(2, rows[1][1], "copy"), (10, None, None), (None, rows[0][1], None)]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)] + [(9, None), (None, "a b")]
    return (spark.createDataFrame(rows, "doc_id int, text string, item_id string"),
            spark.createDataFrame(benchmark, "item_id int, text string"))


def test_passages_are_found(spark):
    docs, benchmark = tables(spark)
    found = find_contamination(docs, benchmark).collect()
    pairs = sorted((r.doc_id or 0, r.item_id) for r in found)
    assert pairs == [(0, 0), (1, 0), (2, 1), (2, 1), (3, 2), (4, 3), (7, 1), (7, 3)]
    places = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.matching_words) for r in found}
    assert places[1, 0] == (50, 16, 16) and places[4, 3] == (300, 25, 25)
    assert places[7, 3] == (20_030, 60, 60) and places[3, 2][2] >= 48


def test_clean_documents_stay_as_they_are(spark):
    docs, benchmark = tables(spark)
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 8, 9, 10]
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_one_changed_word_hides_no_short_item(spark):
    rng = random.Random(8)
    items = {n: [f"{rng.choice(VOCABULARY)}of{n}" for _ in range(n)] for n in (1, 3, 6, 9, 10, 11, 15, 16)}
    docs = [(n, -1, items[n]) for n in items]
    docs += [(n, at, items[n][:at] + ["changed"] + items[n][at + 1:]) for n in items for at in range(n)]
    rows = [(n, at, " ".join(["before"] * 12 + words + ["after"] * 12)) for n, at, words in docs]
    found = find_contamination(
        spark.createDataFrame(rows, "n int, at int, text string")
        .selectExpr("struct(n, at) AS doc_id", "text"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id int, text string"))
    pairs = {(r.doc_id.n, r.doc_id.at): (r.item_id, r.matching_words) for r in found.collect()}
    assert pairs == {(n, at): (n, n - (at >= 0)) for n, at, _ in docs if at < 0 or n >= 6}


def plain_overlap(words, item):
    """The best overlap over all alignments of a document and an item."""
    best = None
    for shift in range(1 - len(item), len(words)):
        same = [words[shift + i] == w for i, w in enumerate(item) if 0 <= shift + i < len(words)]
        first = max(shift, 0)
        if sum(same) >= LEAST_SHARE * len(item):
            start, end = same.index(True), len(same) - same[::-1].index(True)
            found = sum(same), end - start, first + start
        else:
            score, start, top = 0, 0, (0,)
            for at, match in enumerate(same):
                if score <= 0:
                    score, start = 0, at
                score += 1 if match else -CHANGE_COST
                if score > top[0]:
                    top = score, sum(same[start:at + 1]), at + 1 - start, first + start
            if top[0] == 0 or top[1] < LEAST_MATCHING_WORDS:
                continue
            found = top[1:]
        best = max(best, found) if best else found
    return best


def test_items_with_shared_passages_equal_a_plain_search(spark):
    rng = random.Random(9)
    text = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    start, passage = text(11), text(25)
    items = [start + text(40), start + text(40), text(12) + passage + text(9), passage, text(14)]
    docs = [text(30) + items[i] + text(30) for i in range(5)]
    docs += [text(9) + passage[:20] + text(15), start + text(60), items[0][20:45] + items[1][5:30]]
    for doc in docs[:4]:
        doc = list(doc)
        doc[48] = doc[40] = "changed"
        docs.append(doc)
    tables = [spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)],
                                    f"{name} int, text string")
              for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = find_contamination(*tables).collect()
    expected = {(d, i): plain_overlap(doc, item) for d, doc in enumerate(docs)
                for i, item in enumerate(items) if plain_overlap(doc, item)}
    assert {(r.doc_id, r.item_id): (r.matching_words, r.n_words, r.first_word)
            for r in found} == expected and len(found) == len(expected)


def test_hits_meet_their_own_item_only(spark):
    docs, benchmark = tables(spark)
    plan = contaminated_texts(docs, benchmark)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
