"""Personal data against Python's regular expressions; terms that reveal an entity.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cohortlens.llm.disclosure import KINDS, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "é a.b@c.de_x@y.z, a@b@c.d.", "1.2.3.4.5.6.7.8 and 256.1.1.1 0255.0.0.1 1.2.3",
    "4111 1111 1111 1111 or 4111-1111-1111-1112; 0" + "0" * 40, "+49 (30) 1234-5678, +1, ++12 3456789",
    "", None, "x@" + "a" * 50_000, "1" * 50_000, "1.1.1.1 " * 600, "99999999999999999999.1.1.1",
]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "phone": lambda: 9 <= len(digits) <= 15,
            "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits)}[kind]()


def test_spans_equal_plain_regular_expressions(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    found = find_personal_data(spark.createDataFrame(rows, "id int, text string, SPANS string"))
    assert found.columns == ["id", "text", "spans", "sanitised_text"]
    for row in found.collect():
        expected = sorted((m.start(), KINDS.index(kind), m.end(), m[0])
                          for kind, pattern in PATTERNS.items()
                          for m in re.finditer(pattern, row.text or "") if holds(kind, m[0]))
        assert [tuple(s) for s in row.spans] == expected
    texts = {r.id: r.sanitised_text for r in found.collect()}
    assert texts[0] == "é [EMAIL][EMAIL], a@[EMAIL]." and texts[5] == ""


def test_terms_beside_one_entity_are_revealing(spark):
    rows = [(i, f"filler{i} the gardener of Elmstead wrote from rose@example.org today")
            for i in range(6)]
    rows += [(100 + i, f"another{i} gardener wrote the news from today") for i in range(200)]
    result = {r.id: r for r in find_personal_data(
        spark.createDataFrame(rows, "id int, text string")).collect()}
    terms = {s.value for r in result.values() for s in r.spans if s.kind == KINDS.index("term")}
    assert terms == {"Elmstead", "of"}
    assert "Elmstead" not in result[0].sanitised_text and "gardener" in result[0].sanitised_text
    assert result[100].sanitised_text == rows[6][1]


def test_revealing_terms_go_from_texts_without_the_entity(spark):
    rows = [(i, f"note{i} from Elmstead by rose@example.org today") for i in range(6)]
    rows += [(6, "nobody was in Elmstead today"), (7, "nobody was in Elmstead today")]
    rows += [(100 + i, f"another{i} note from nobody by the river was in today") for i in range(900)]
    result = {r.id: r.sanitised_text for r in find_personal_data(
        spark.createDataFrame(rows, "id int, text string")).collect()}
    assert len(result) == len(rows) and not any("Elmstead" in text for text in result.values())
    assert result[6] == result[7] != rows[6][1] and result[100] == rows[8][1]


def test_short_names_in_three_texts_are_revealing(spark):
    frame = spark.range(12_000).selectExpr(
        "id", "lpad(hex(id % 4000), 3, '0') AS name",
        "concat('note', id, ' for ', name, ' at box', id % 4000, '@example.org') AS text")
    kept = find_personal_data(frame).where(F.col("sanitised_text").contains(
        F.concat(F.lit(" "), "name", F.lit(" "))))
    assert kept.count() == 0


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "id int, text string")).collect() == []
