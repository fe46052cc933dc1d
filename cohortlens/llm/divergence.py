"""Compare how the sources of each language use its words.

A source's share of a word depends only on how often the word occurs in it: its count
level. How far two sources diverge is therefore fixed by their joint table, which says how
many words have one level in the first source and another in the second. Every word gives a
row with a one for its level in each source. These indicator columns, multiplied by their
own transpose, give the joint tables of all sources of the language at once. The product is
taken in blocks of words and added up exactly; only then is each cell priced.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DOCUMENTS = 10
MOST_TERMS = 10
# Shares are whole numbers of billionths, smoothed by two occurrences a term.
SCALE, SMOOTHING = 1_000_000_000, 2
_MOST_COLUMNS = 2048
_MOST_COUNTED = 500_000

# Letters and all characters beyond ASCII make up terms; only A to Z change case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32
                    for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """For rows of (lang, source, text): each term's occurrences and documents in each group.

    Tasks count their own texts first and pass counts on whenever their tables have grown
    to a stated size.
    """
    schema = "lang string, source string, term string, n long, docs long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(
            lambda: (Counter(), Counter()))

        def tables() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(n), "source": [source] * len(n),
                    "term": [term.decode() for term in n], "n": list(n.values()),
                    "docs": [docs[term] for term in n]})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = Counter(text.encode().translate(_TERM_BYTES).split())
                n, docs = found[lang, source]
                n.update(own)
                docs.update(own.keys())
            if sum(len(n) for n, _ in found.values()) > _MOST_COUNTED:
                yield from tables()
        yield from tables()

    return (docs.mapInArrow(count, schema).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _joint_counts(counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The cells of all joint tables of some terms: two sources, their levels, the terms.

    ``counts`` has a row for each term and a column for each source.
    """
    distinct = [np.unique(column, return_inverse=True) for column in counts.T]
    starts = np.cumsum([0, *(len(levels) for levels, _ in distinct)])
    if starts[-1] > _MOST_COLUMNS and len(counts) > 1:
        # Terms come in order of frequency, so each half has fewer levels.
        middle = len(counts) // 2
        yield from _joint_counts(counts[:middle])
        yield from _joint_counts(counts[middle:])
        return
    # Single precision holds whole numbers exactly, far beyond a block's number of terms.
    indicators = np.zeros((len(counts), starts[-1]), dtype=np.float32)
    for start, (_, place) in zip(starts, distinct):
        indicators[np.arange(len(counts)), start + place] = 1
    product = indicators.T @ indicators
    source = np.repeat(np.arange(len(distinct)), np.diff(starts))
    level = np.concatenate([levels for levels, _ in distinct])
    one, other = np.nonzero(product)
    one, other = one[source[one] < source[other]], other[source[one] < source[other]]
    yield source[one], level[one], source[other], level[other], product[one, other]


def _joint_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["lang", "one", "level", "other", "other_level", "terms"]
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for cells in _joint_counts(np.stack(rows["counts"])):
                yield pd.DataFrame({"lang": lang, **dict(zip(names[1:], cells))}) \
                    .astype({"terms": "int64"})


def _share(count: Column | str, total: str) -> Column:
    """A term's share, given its count and the name of the total; both may be huge."""
    most = F.lit(SCALE).cast("decimal(10,0)") * (F.col(count) + SMOOTHING).cast("decimal(19,0)")
    return 1 + F.call_function("div", most, (F.col(total) + SMOOTHING * F.col("kept_terms"))
                               .cast("decimal(20,0)"))


def _distance(one: str, other: str) -> Column:
    apart = F.col(one) - F.col(other)
    return F.call_function("div", apart * apart, F.col(one) + F.col(other))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source", least_documents: int = LEAST_DOCUMENTS,
                      most_terms: int = MOST_TERMS) -> DataFrame:
    """How far each source lies from the others of its language, and its most typical terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair`` the items are the language's other sources, the furthest first. In part
    ``term`` they are the terms that the source uses more than the language as a whole,
    ``most_terms`` at most. Terms found in fewer than ``least_documents`` of the language's
    documents are left out. A null text, language or source counts as the empty string,
    repeated rows count as often as they occur, and an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = docs.select(text(lang_column).alias("lang"), text(source_column).alias("source"),
                       text(text_column).alias("text"))
    kept = (term_counts(rows).groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                 F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
            .where(F.col("docs") >= least_documents).drop("docs").checkpoint())

    own = kept.select("lang", F.explode("by_source").alias("source", "n"))
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"),
                                     F.sum("lang_n").alias("lang_total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0).checkpoint())

    # One count for each source of the language, in the order of their names.
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("sources"))
    counts = F.transform("sources", lambda s: F.coalesce(F.col("by_source")[s], F.lit(0)))
    tables = (kept.join(sources, "lang").select("lang", "lang_n", counts.alias("counts"))
              .sortWithinPartitions("lang", "lang_n").drop("lang_n")
              .mapInPandas(_joint_tables, "lang string, one int, level long, other int, "
                                          "other_level long, terms long")
              .groupBy("lang", "one", "level", "other", "other_level")
              .agg(F.sum("terms").alias("terms")))
    total = lambda name: groups.select("lang", "source", F.col("total").alias(name))
    named = tables.join(sources, "lang").select(
        "lang", F.get("sources", F.col("one")).alias("source"), "level",
        F.get("sources", F.col("other")).alias("item"), "other_level", "terms")
    priced = (named.join(groups.select("lang", "source", "total", "kept_terms"), ["lang", "source"])
              .join(total("other_total").withColumnRenamed("source", "item"), ["lang", "item"])
              .withColumn("p", _share("level", "total"))
              .withColumn("q", _share("other_level", "other_total"))
              .groupBy("lang", "source", "item")
              .agg(F.sum(F.col("terms") * _distance("p", "q")).alias("value")))
    priced = priced.unionByName(priced.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", "source").join(
        groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(priced, ["lang", "source", "item"], "left").fillna(0, "value")

    typical = (kept.select("lang", F.col("term").alias("item"), "lang_n",
                           F.explode("by_source").alias("source", "n"))
               .join(groups, ["lang", "source"])
               .withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "lang_total"))
               .where("p > q").withColumn("value", _distance("p", "q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, found: found.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(
        ranked("term", typical).where(F.col("rank") <= most_terms))
