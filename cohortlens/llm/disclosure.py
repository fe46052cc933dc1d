"""Find and sanitise personal data, and the terms that give it away.

E-mail addresses, IP addresses, payment card and phone numbers are found by pattern and
checked. They are the protected entities. A term that occurs in several different texts,
nearly always beside the same entity, reveals that entity even after it has been masked.
How much it reveals is the pointwise mutual information of term and entity over all
documents, as a share of the entity's own information content: at 1 the term occurs only
where the entity does. Terms above the lower threshold are generalised to a placeholder,
those above the upper one are removed, also in texts that do not hold the entity: there the
term still points to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import bound, broadcast_if_small, matches, packed, unpacked

# Each pattern may start only where the run of characters it begins with starts, or right
# after the match before; other starts in a run cannot match and would be tried in vain.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")

TERM_SPLIT = r"[^\p{L}\p{N}]+"
TERM = r"[\p{L}\p{N}]+"
# Different texts in which a term must stand beside an entity before it can reveal it.
LEAST_TEXTS = 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95

_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _ip_parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."),
                    lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _passes_luhn(digits: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (place % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    values = F.transform(F.split(F.reverse(digits), ""), weighed)
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_card(match: Column) -> Column:
    length = F.char_length(_digits(match))
    return F.when(length.between(12, 19), _passes_luhn(_digits(match))).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.char_length(_digits(match)).between(9, 15)


def _spans(text: Column, kind: str, pattern: str, present: Column, holds=None) -> Column:
    found = matches(text, F.lit(pattern))
    if holds is not None:
        found = F.filter(found, lambda m: holds(m["match"]))
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        m["end"].alias("end"), m["match"].alias("value")))
    return F.when(present, spans).otherwise(F.array().cast(_SPANS))


def personal_spans(text: Column) -> Column:
    """Spans of personal data by start, then kind; positions in code points."""
    some = text.rlike("[0-9]")
    return F.array_sort(F.concat(
        _spans(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        _spans(text, "ip", IP, some & text.rlike(r"[0-9]\.[0-9]"), _ip_parts_fit),
        _spans(text, "card", CARD, some & text.rlike(r"[0-9][ -]?[0-9]"), _is_card),
        _spans(text, "phone", PHONE, some & F.contains(text, F.lit("+")), _is_phone)))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(text, TERM_SPLIT), ""))


def _revealing_terms(rows: DataFrame) -> DataFrame:
    """Terms that reveal an entity, with the largest share that each reveals of one."""
    distinct_terms = _distinct_terms(F.col("text"))
    # An entity's own parts are no evidence against it.
    own = F.flatten(F.transform("spans", lambda s: F.split(s["value"], TERM_SPLIT)))
    beside = (rows.where(F.size("spans") > 0)
              .select(F.xxhash64("text").alias("copy"), "entities",
                      F.array_except(distinct_terms, own).alias("terms"))
              .withColumn("entity", F.explode("entities")))
    entities = (beside.groupBy("entity", "copy").agg(F.count("*").alias("docs"))
                .groupBy("entity").agg(F.count("*").alias("texts"),
                                       F.sum("docs").alias("entity_docs"))
                .where(F.col("texts") >= LEAST_TEXTS).checkpoint())
    pairs = (beside.join(broadcast_if_small(entities), "entity")
             .withColumn("term", F.explode("terms"))
             .groupBy("entity", "term", "copy")
             .agg(F.count("*").alias("docs"), F.first("entity_docs").alias("entity_docs"))
             .groupBy("entity", "term")
             .agg(F.count("*").alias("texts"), F.sum("docs").alias("both"),
                  F.first("entity_docs").alias("entity_docs"))
             .where(F.col("texts") >= LEAST_TEXTS).checkpoint())
    wanted = pairs.select("term").distinct().checkpoint()
    total = rows.agg(F.count("*").alias("all_docs"))
    term_docs = (rows.select(F.explode(distinct_terms).alias("term"))
                 .join(broadcast_if_small(wanted), "term")
                 .groupBy("term").agg(F.count("*").alias("term_docs")))
    information = F.log(F.col("all_docs") / F.col("entity_docs"))
    shared = F.log(F.col("all_docs") * F.col("both")
                   / (F.col("term_docs") * F.col("entity_docs")))
    return (pairs.join(term_docs, "term").crossJoin(F.broadcast(total))
            .where(F.col("all_docs") > F.col("entity_docs"))
            .groupBy("term").agg(F.max(shared / information).alias("revealed"))
            .where(F.col("revealed") >= GENERALISE_AT))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` to every row.

    ``spans`` lists start, kind (an index into ``KINDS``), end (exclusive) and value, in
    order. In ``sanitised_text`` every span gives way to a placeholder such as ``[EMAIL]``;
    terms that reveal too much are removed without one. A null text counts as empty and
    has no spans; repeated rows get equal results; existing columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = packed(docs, text=text, spans=personal_spans(text))
    rows = rows.withColumn("entities", F.array_sort(F.array_distinct(
        F.transform("spans", lambda s: F.lower(s["value"])))))
    revealing = _revealing_terms(rows).checkpoint()
    # Copies share their terms. Only texts that hold a revealing term are listed.
    by_text = (rows.select(F.xxhash64("text").alias("copy"),
                           F.explode(_distinct_terms(F.col("text"))).alias("term"))
               .join(broadcast_if_small(revealing), "term")
               .groupBy("copy")
               .agg(F.map_from_entries(F.collect_set(F.struct("term", "revealed")))
                    .alias("terms")).checkpoint())
    joined = rows.drop("entities").join(broadcast_if_small(by_text),
                                        F.xxhash64("text") == F.col("copy"), "left")

    terms = F.filter(matches(F.col("text"), F.lit(TERM)), lambda m:
                     F.map_contains_key(F.col("terms"), m["match"])
                     & ~F.exists("spans", lambda s: (s["start"] < m["end"])
                                 & (m["start"] < s["end"])))
    added = F.transform(terms, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"),
        m["end"].alias("end"), m["match"].alias("value")))
    spans = F.when(F.col("terms").isNotNull(), F.array_sort(F.concat("spans", added))) \
        .otherwise(F.col("spans"))
    found = joined.withColumn("spans", spans)
    return unpacked(found.withColumn("sanitised_text", F.when(
        F.size("spans") > 0, _sanitised(F.col("text"), F.col("spans"), F.col("terms")))
        .otherwise(F.col("text"))), "spans", "sanitised_text")


def _sanitised(text: Column, spans: Column, terms: Column) -> Column:
    """The text with each span replaced; overlapping spans give one placeholder."""
    def placeholder(span: Column) -> Column:
        named = F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), span["kind"] + 1)
        gone = (span["kind"] == KINDS.index("term")) & (
            F.coalesce(F.element_at(terms, span["value"]), F.lit(0.0)) >= REMOVE_AT)
        return F.when(gone, F.lit("")).otherwise(named)

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["end"] + 1).cast("int"),
                              (span["start"] - done["end"]).cast("int"))
        return F.when(span["start"] < done["end"], F.struct(
            F.greatest(done["end"], span["end"]).alias("end"), done["pieces"].alias("pieces"))) \
            .otherwise(F.struct(span["end"].alias("end"), F.concat(
                done["pieces"], F.array(between, placeholder(span))).alias("pieces")))

    start = F.struct(F.lit(0).cast("long").alias("end"),
                     F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substring(
            text, (done["end"] + 1).cast("int"), F.char_length(text))))
