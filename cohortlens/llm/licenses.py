"""Find license statements in texts with ordered signature rules.

A text is first reduced to its words. Each rule names a keyword that all its matches hold,
and only the rules whose keyword occurs in the text are tried. The rules are regular
expressions over the words. Some know the wording of a license text or notice; others are
built from the families' names, versions and short ids in three forms of statement, from a
machine-readable tag down to a bare mention. Where
detections overlap, one that lies inside another is dropped; of two that cover the same
words, the rule with the higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import bound, matches, packed, unpacked
from cohortlens.llm.license_wordings import WORDINGS

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label, keyword, name as a pattern over words, short id as a pattern, versions
FAMILIES = (
    ("apache", "apache", "apache (?:software )?licen[sc]e", "apache", ("1.0", "1.1", "2.0")),
    ("mit", "mit", "mit licen[sc]e", "mit", ()),
    ("mit", "expat", "expat licen[sc]e", "mit", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", "bsd", ()),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|simplified bsd)(?: licen[sc]e)?", "bsd 2 clause", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|(?:new|modified) bsd)(?: licen[sc]e)?",
     "bsd 3 clause", ()),
    ("gpl", "gpl", "(?:gnu )?gpl(?: licen[sc]e)?", "gpl", ("1.0", "2.0", "3.0")),
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", "gpl", ("1.0", "2.0", "3.0")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: licen[sc]e)?", "lgpl", ("2.0", "2.1", "3.0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", "lgpl", ("2.0", "2.1", "3.0")),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e", "lgpl",
     ("2.0", "2.1", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl(?: licen[sc]e)?", "agpl", ("1.0", "3.0")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", "agpl", ("1.0", "3.0")),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl",
     ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", "epl", ("1.0", "2.0")),
    ("cddl", "common development", "common development and distribution licen[sc]e", "cddl",
     ("1.0", "1.1")),
    ("eupl", "european union", "european union public licen[sc]e", "eupl", ("1.0", "1.1", "1.2")),
    ("artistic", "artistic", "(?:perl )?artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    ("python", "python", "python (?:software foundation )?licen[sc]e", "psf", ("2.0",)),
    ("boost", "boost", "boost software licen[sc]e", "bsl", ("1.0",)),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "zlib", ()),
    ("isc", "isc", "isc licen[sc]e", "isc", ()),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", "ofl", ("1.0", "1.1")),
    ("odbl", "open database", "open (?:data commons open )?database licen[sc]e", "odbl", ("1.0",)),
    ("odc-by", "open data commons", "open data commons attribution licen[sc]e", "odc by",
     ("1.0",)),
    ("ms-pl", "microsoft public", "microsoft public licen[sc]e", "ms pl", ()),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[sc]e", "ms rl", ()),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl", ("1.0", "2.0")),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: public domain dedication)?", "cc0", ("1.0",)),
    ("cc", "creative commons", "creative commons(?: public)? licen[sc]e", "cc", ()),
    ("public-domain", "public domain", "(?:in|into|to) the public domain", "public domain", ()),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", "copyright", ()),
)
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative|ativework)s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative|ativework)s",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# The priority and score of a license's own wording.
WORDING = (6, 1.0)
# Forms of statement: a template for the pattern, its priority and the score it gives.
GRANT = ("(?:licen[sc]ed|released|distributed|published|available|provided) under "
         "(?:the |an? )?(?:terms of (?:the )?)?(?:gnu )?{name}")
TAG = "identifier "
FORMS = ((f"spdx licen[sc]e {TAG}{{short}}", 4, 1.0), (GRANT, 3, 0.95), ("{name}", 1, 0.6))


def _families() -> list[tuple]:
    commons = []
    for parts, name in CREATIVE_COMMONS.items():
        short = f"cc {parts.replace('-', ' ')}"
        commons += [(f"cc-{parts}", keyword, pattern, short, CREATIVE_COMMONS_VERSIONS)
                    for keyword, pattern in (
                        ("cc by", short), ("creative commons", f"creative commons {name}"))]
    return [*FAMILIES, *commons]


def rules() -> list[tuple[str, str, str, int, float]]:
    """Every rule: label, keyword, pattern over the words, priority and score."""
    found = [(label, keyword, pattern, *WORDING) for label, keyword, pattern in WORDINGS]
    for label, name_keyword, name, short, versions in _families():
        for form, priority, score in FORMS:
            keyword = TAG + short if "{short}" in form else name_keyword
            pattern = form.format(name=f"(?:{name})", short=short)
            found.append((label, keyword, pattern, priority, score))
            for version in versions:
                major, minor = version.split(".")
                number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
                found.append((f"{label}-{version}", keyword,
                              f"{pattern}(?: licen[sc]e)?(?: international| generic)?"
                              f"(?: version| v| ver)? v?{number}(?: or later| only)?",
                              priority + 1, min(1.0, score + 0.2)))
    # Families with several names share the rules for their short id.
    return list(dict.fromkeys(found))


def word_line(text: Column) -> Column:
    """The text's words in one line, each between single spaces; no words: one space."""
    line = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_WORD, " "))
    return F.when(line == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), line, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, pattern: Column) -> Column:
    """Matches of a pattern of whole words, with positions counted in words from 0."""
    whole = F.concat(F.lit("(?i)(?<= )(?:"), pattern, F.lit(")(?= )"))
    return F.transform(matches(line, whole, _spaces), lambda m: F.struct(
        (m["start"] - 1).alias("start"), m["end"].alias("end")))


def _phrase_places(line: Column, phrase: str, label: str) -> Column:
    found = F.transform(_places(line, F.lit(phrase)), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(label).alias("label")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,label:string>>")
    return F.when(line.rlike(f"(?i) {phrase} "), found).otherwise(none)


def _outermost(found: Column) -> Column:
    """Detections that lie in no other one; the higher priority wins a tie.

    In order of start, a detection lies inside another exactly when it ends no later than
    the furthest end so far.
    """
    empty = F.struct(F.lit(-1).cast("long").alias("reach"), F.slice(found, 1, 0).alias("kept"))
    ordered = F.sort_array(F.transform(found, lambda d: F.struct(
        d["start"], -d["end"], -d["priority"], d.alias("detection"))))
    return F.aggregate(
        F.transform(ordered, lambda d: d["detection"]), empty,
        lambda a, d: F.when(d["end"] <= a["reach"], a).otherwise(F.struct(
            d["end"].alias("reach"), F.concat(a["kept"], F.array(d)).alias("kept"))),
        lambda a: a["kept"])


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``phrases``, ``detections`` and ``license_score`` to every row.

    ``phrases`` holds every place of the fixed phrases and ``detections`` the rules that
    remain after suppression, each with its label and the words it covers (end exclusive).
    ``license_score`` is the best score among them, from 0 to 1. A null or empty text has
    no words, empty arrays and score 0; repeated rows give equal results; existing columns
    of these names are replaced.
    """
    rule_type = "array<struct<label:string,keyword:string,pattern:string,priority:int,score:double>>"
    every_rule = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(
        rule, ("label", "keyword", "pattern", "priority", "score"))]) for rule in rules()])
    keywords = sorted({rule[1] for rule in rules()})
    tags = F.array(*[F.lit(k) for k in keywords if k.startswith(TAG)])
    names = F.array(*[F.lit(k) for k in keywords if not k.startswith(TAG)])
    rows = packed(docs, line=word_line(F.col(text_column)))
    # Keywords are looked up in plain lower case, which can only admit a rule too many.
    rows = rows.withColumn("keywords", bound(F.lower("line"), lambda line: F.filter(
        F.when(F.contains(line, F.lit(TAG)), F.concat(tags, names)).otherwise(names),
        lambda k: F.contains(line, k))))
    phrases = [_phrase_places(F.col("line"), phrase, label) for phrase, label in PHRASES.items()]
    gated = F.filter(every_rule.cast(rule_type),
                     lambda r: F.array_contains(F.col("keywords"), r["keyword"]))
    detections = F.flatten(F.transform(gated, lambda r: F.transform(
        _places(F.col("line"), r["pattern"]), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), r["label"].alias("label"),
            r["priority"].alias("priority"), r["score"].alias("score")))))
    nothing = F.array().cast(
        "array<struct<start:bigint,end:bigint,label:string,priority:int,score:double>>")
    hit = F.size("keywords") > 0
    scanned = (rows.withColumn("n_words", F.greatest(_spaces(F.col("line")) - 1, F.lit(0))
                               .cast("long"))
               .withColumn("phrases", F.sort_array(F.concat(*phrases)))
               .withColumn("detections", F.when(hit, bound(detections, _outermost))
                           .otherwise(nothing))
               .withColumn("license_score", F.greatest(
                   F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])),
                              F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))))
    return unpacked(scanned, "n_words", "phrases", "detections", "license_score")
