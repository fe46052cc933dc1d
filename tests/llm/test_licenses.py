"""License phrases and rules, against plain Python over the same words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cohortlens.llm.licenses import NOT_WORD, PHRASES, rules, scan_licenses

TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "see the MIT License; all RIGHTS reserved",
    "CC-BY cc by CC_BY, and cc bye", "GNU General Public License, version 3 or later", "", None,
    "all rights reserved " * 700, "çc by l'été", "SPDX-License-Identifier: LGPL-2.1-only",
    "This work is under a Creative Commons Attribution-ShareAlike 4.0 International licence",
]


def places(text):
    found = [w for w in re.split(NOT_WORD, (text or "").lower()) if w]
    return sorted((i, label) for phrase, label in PHRASES.items()
                  for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split())


def test_scan(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] * 2
    found = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, N_words string"))
    assert found.columns == ["doc_id", "text", "n_words", "phrases", "detections", "license_score"]
    result = found.collect()
    assert len(result) == 2 * len(TEXTS)
    for row in result:
        assert [(p.start, p.label) for p in row.phrases] == places(row.text)
        assert row.n_words == len([w for w in re.split(NOT_WORD, row.text or "") if w])
        assert 0 <= row.license_score <= 1
    labels = {r.doc_id: {d.label for d in r.detections} for r in result}
    assert labels[0] == {"apache-2.0"} and labels[1] == {"mit"} and labels[3] == {"gpl-3.0"}
    assert labels[8] == {"lgpl-2.1"} and labels[9] == {"cc-by-sa-4.0"}
    assert not labels[4] and not labels[5]
    first = next(r for r in result if r.doc_id == 0)
    assert (first.detections[0].start, first.detections[0].end) == (0, 8)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert scan_licenses(empty).select(F.size("detections")).collect() == []


def test_there_are_hundreds_of_rules():
    assert len(rules()) > 300 and all(re.compile(rule[2]) for rule in rules())


def example(pattern, rng):
    """A text that the pattern matches, with its choices made at random."""
    pattern = re.sub(r"\(\?: \[\^ \]\+\)(\{0,\d+\}|\?)", lambda m: rng.choice(["", " any"]), pattern)
    pattern = re.sub(r"\(\?:\[\^ \]\+ \)\{1,\d+\}", "its owner ", pattern)
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        chosen = "" if group[2] and rng.random() < 0.5 else rng.choice(group[1].split("|"))
        pattern = pattern[:group.start()] + chosen + pattern[group.end():]
    pattern = pattern.replace("[0-9]{2}", "07").replace("[sc]", rng.choice("sc")) \
        .replace("[sz]", rng.choice("sz"))
    return re.sub(r"(.)\?", lambda m: rng.choice(["", m[1]]), pattern)


def test_every_rule_finds_its_statements(spark):
    rng = random.Random(5)
    texts = []
    for label, keyword, pattern, *_ in rules():
        made = [example(pattern, rng) for _ in range(30)]
        assert all(re.fullmatch(pattern, text) and keyword in text for text in made), pattern
        texts.append((label, made[0]))
    found = scan_licenses(spark.createDataFrame(texts, "label string, text string"))
    missed = found.where(~F.exists("detections", lambda d: d["label"] == F.col("label")))
    assert [(r.label, r.text, r.detections) for r in missed.collect()] == []


# Sentences of license texts and notices, as they are printed.
SENTENCES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights""",
    "ncsa": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal with
        the Software without restriction""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    "0bsd": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" """,
    "bsd": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:""",
    "bsd-3-clause": """Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from
        this software without specific prior written permission.""",
    "bsd-4-clause": """All advertising materials mentioning features or use of this software
        must display the following acknowledgement:""",
    "apache-2.0": "you may not use this file except in compliance with the License.",
    "gpl-2.0": """You must cause any work that you distribute or publish, that in
        whole or in part contains or is derived from the Program or any
        part thereof, to be licensed as a whole at no charge to all third parties""",
    "gpl-3.0": """When you convey a covered work, you waive any legal power to forbid
        circumvention of technological measures""",
    "lgpl-2.1": """A program that contains no derivative of any portion of the
        Library, but is designed to work with the Library by being compiled""",
    "agpl-3.0": """your modified version must prominently offer all users interacting with it
        remotely through a computer network (if your version supports such interaction)""",
    "mpl-2.0": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "epl": "This program and the accompanying materials are made available under the terms of",
    "zlib": """Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software.""",
    "boost-1.0": """Permission is hereby granted, free of charge, to any person or organization
        obtaining a copy of the software and accompanying documentation covered by
        this license (the "Software")""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "wtfpl": """Everyone is permitted to copy and distribute verbatim or modified
        copies of this license document, and changing it is allowed as long
        as the name is changed.""",
    "postgresql": """Permission to use, copy, modify, and distribute this software and its
        documentation for any purpose, without fee, and without a written agreement
        is hereby granted""",
    "hpnd": """Permission to use, copy, modify, and distribute this software and its
        documentation for any purpose and without fee is hereby granted""",
    "json": "The Software shall be used for Good, not Evil.",
    "beerware": """If we meet some day, and you think this stuff is worth it, you can buy me a
        beer in return""",
    "openssl": "This product includes cryptographic software written by Eric Young",
    "ofl-1.1": """Neither the Font Software nor any of its individual components,
        in Original or Modified Versions, may be sold by itself.""",
    "artistic-1.0": "the Copyright Holder maintains some semblance of artistic control",
    "ms-pl": """If you bring a patent claim against any contributor over patents that you
        claim are infringed by the software""",
    "cc0-1.0": """Affirmer hereby overtly, fully, permanently, irrevocably and
        unconditionally waives, abandons, and surrenders""",
    "cc-4.0": """the Licensor hereby grants You a worldwide, royalty-free,
        non-sublicensable, non-exclusive, irrevocable license to
        exercise the Licensed Rights in the Licensed Material""",
    "odbl-1.0": "Any Derivative Database that You Publicly Use must be only under the terms of:",
    "sspl-1.0": """available to third parties as a service, you must make the Service Source Code
        available via network download""",
    "elastic-2.0": """You may not provide the software to third parties as a hosted or managed
        service""",
}
NEAR_MISSES = [
    "Permission is hereby granted, free of charge, to any person obtaining a ticket",
    "Redistribution of income in source and binary economies", "the name is changed",
    "You may use this file in compliance with the rules", "good, not evil"]


def test_wordings_are_known_without_a_name(spark):
    texts = [*SENTENCES.items(), *((None, text) for text in NEAR_MISSES)]
    rows = scan_licenses(spark.createDataFrame(texts, "label string, text string")).collect()
    assert {r.text: {d.label for d in r.detections} for r in rows} == {
        text: {label} if label else set() for label, text in texts}


def test_suppression_equals_a_plain_comparison(spark):
    rng = random.Random(6)
    parts = [*SENTENCES.values(), *[t for t in TEXTS[:10] if t and len(t) < 200], "and then"]
    texts = [" ".join(rng.choices(parts, k=5)) for _ in range(30)]
    for row in scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        line = " " + " ".join(w for w in re.split(NOT_WORD, row.text) if w) + " "
        found = []
        for label, keyword, pattern, priority, _ in rules():
            for match in re.finditer(f"(?<= )(?:{pattern})(?= )", line, re.IGNORECASE):
                start = line[:match.start()].count(" ") - 1
                found.append((start, start + match[0].count(" ") + 1, priority, label))
        kept = {(a, b) for a, b, *_ in found if not any(
            c <= a and b <= d and (a, b) != (c, d) for c, d, *_ in found)}
        best = {place: max(p for a, b, p, _ in found if (a, b) == place) for place in kept}
        assert {(d.start, d.end): d.priority for d in row.detections} == best
