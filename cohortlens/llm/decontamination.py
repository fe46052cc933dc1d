"""Find passages of benchmark items in training documents, substituted words included.

Each fixed mask looks at some of ten consecutive words and ignores the others, so that a
changed word leaves many hashes intact. The masked hashes of the documents are joined with
those of the items. A hit fixes how document and item align. The overlap counts if most of
the item's words match, or, for a part of a longer item, if its best run of aligned words is
long enough; in that run matches outweigh changes four to one.

An item too short for these masks is looked for as a whole, with masks of its own length that
each ignore another third of it. One changed word is thus always found. In items of fewer
than six words no word may change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import bound, broadcast_if_small
from cohortlens.llm.licenses import NOT_WORD

# A one marks a word that counts. The second mask mirrors the first.
MASKS = ("1101100101", "1010011011")
SPAN = len(MASKS[0])
# Items of this many words and more are seen through the masks above.
LONG_ITEM = SPAN + 1
LEAST_CHANGEABLE_WORDS = 6
# The share of an item's words that must match for the whole item to count.
LEAST_SHARE = 0.7
# The words of a passage that counts even if it is a small part of its item.
LEAST_MATCHING_WORDS = 12
CHANGE_COST = 4
# A hash with its item and place takes some 40 bytes.
MOST_BROADCAST_HASHES = 500_000


def normal_words(text: Column) -> Column:
    """Lower-case words without punctuation; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _masks(length: int) -> tuple[str, ...]:
    """The masks for items of a length; from ``LONG_ITEM`` on they are the same."""
    if length >= LONG_ITEM:
        return MASKS
    if length < LEAST_CHANGEABLE_WORDS:
        return ("1" * length,)
    cuts = [length * third // 3 for third in range(4)]
    return tuple("1" * a + "0" * (b - a) + "1" * (length - b) for a, b in zip(cuts, cuts[1:]))


def masked_hashes(tokens: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """Hashes of all windows under the first mask, then of all under the next."""
    span = len(masks[0])

    def under(mask: str, hashes: Column) -> Column:
        counted = [i for i, mark in enumerate(mask) if mark == "1"]
        starts = F.sequence(F.lit(0), F.size(hashes) - span)
        return F.transform(starts, lambda s: F.xxhash64(
            F.lit(int(f"1{mask}", 2)), *[F.get(hashes, s + i) for i in counted]))

    return bound(F.transform(tokens, lambda t: F.xxhash64(t)), lambda hashes: F.when(
        F.size(hashes) >= span, F.concat(*[under(m, hashes) for m in masks]))
        .otherwise(F.array().cast("array<bigint>")))


def _hashed(rows: DataFrame, length: int, *columns: str) -> DataFrame:
    """One row for each masked hash, with the place of its window in the text."""
    masks = _masks(length)
    place = (F.col("at") % (F.col("hashes") / len(masks)).cast("int")).cast("int")
    return (rows.withColumn("all", masked_hashes(F.col("tokens"), masks))
            .select(*columns, F.size("all").alias("hashes"), F.posexplode("all").alias("at", "hash"))
            .select(*columns, "hash", place.alias("place")))


def _best_run(pairs: Column) -> Column:
    """The best run of aligned words: its score, first place, end and matching words."""
    zero = F.lit(0)
    names = ("score", "first", "matching", "at", "best", "best_first", "best_end", "best_matching")
    start = F.struct(*[zero.alias(n) for n in names])

    def step(a: Column, same: Column) -> Column:
        fresh = a["score"] <= 0
        score = F.greatest(a["score"], zero) + F.when(same, 1).otherwise(-CHANGE_COST)
        first = F.when(fresh, a["at"]).otherwise(a["first"])
        matching = F.when(fresh, 0).otherwise(a["matching"]) + same.cast("int")
        better = score > a["best"]
        return F.struct(
            score.alias("score"), first.alias("first"), matching.alias("matching"),
            (a["at"] + 1).alias("at"), F.greatest(score, a["best"]).alias("best"),
            F.when(better, first).otherwise(a["best_first"]).alias("best_first"),
            F.when(better, a["at"] + 1).otherwise(a["best_end"]).alias("best_end"),
            F.when(better, matching).otherwise(a["best_matching"]).alias("best_matching"))

    return F.aggregate(pairs, start, step)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Overlaps of different texts with benchmark items: the best one for each pair.

    Returns ``text_key`` (see ``text_key``), ``item_id``, the overlap's first word in the
    text, its number of words and how many of them match. Texts and items without words,
    null ones included, overlap with nothing.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"),
                             normal_words(F.col(item_text_column)).alias("item_tokens"))
    length = F.least(F.size("item_tokens"), F.lit(LONG_ITEM))
    lengths = [row[0] for row in items.select(length).distinct().collect() if row[0] > 0]
    seeds = reduce(DataFrame.union, [
        _hashed(items.where(length == n).withColumnRenamed("item_tokens", "tokens"), n, "item_id")
        .withColumn("unchanged", F.lit(n < LEAST_CHANGEABLE_WORDS))
        for n in lengths or [LONG_ITEM]]) \
        .withColumnRenamed("place", "item_place").distinct().checkpoint()
    texts = docs.select(text_key(F.col(text_column)).alias("text_key"),
                        normal_words(F.col(text_column)).alias("tokens"))
    hashed = reduce(DataFrame.union, [_hashed(texts, n, "text_key") for n in lengths or [LONG_ITEM]])
    # Where no word may change, all hits are equal and the first one will do.
    shift = F.col("place") - F.col("item_place")
    hits = (hashed.join(broadcast_if_small(seeds, MOST_BROADCAST_HASHES), "hash")
            .groupBy("text_key", "item_id", F.when(~F.col("unchanged"), shift).alias("way"))
            .agg(F.min(shift).alias("shift")).drop("way").checkpoint())

    # Only texts with a hit are aligned, once for each way that they meet an item.
    held = hits.select("text_key").distinct()
    own = items.withColumnRenamed("item_id", "own_id").checkpoint()
    aligned = (texts.join(broadcast_if_small(held.checkpoint()), "text_key", "left_semi")
               .dropDuplicates(["text_key"]).join(hits, "text_key")
               .join(broadcast_if_small(own, 10_000),
                     F.col("item_id").eqNullSafe(F.col("own_id"))))
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    first = F.greatest(F.col("shift"), F.lit(0))
    length = F.least(F.size("item_tokens") - skipped, F.size("tokens") - first)
    same = F.zip_with(F.slice("tokens", first + 1, length),
                      F.slice("item_tokens", skipped + 1, length), lambda a, b: a == b)
    aligned = aligned.select("text_key", "item_id", first.alias("first"), same.alias("same"),
                             F.size("item_tokens").alias("item_words"))
    matching = F.size(F.filter("same", lambda s: s))
    start = (F.array_position("same", F.lit(True)) - 1).cast("int")
    end = (F.size("same") + 1 - F.array_position(F.reverse("same"), F.lit(True))).cast("int")

    def overlap(matching: Column, start: Column, end: Column) -> Column:
        return F.struct(matching.alias("matching_words"), (end - start).alias("n_words"),
                        (F.col("first") + start).alias("first_word"))

    run = F.col("run")
    found = F.when(matching >= F.col("item_words") * LEAST_SHARE, overlap(matching, start, end)) \
        .when(run["best_matching"] >= LEAST_MATCHING_WORDS,
              overlap(run["best_matching"], run["best_first"], run["best_end"]))
    return (aligned.withColumn("run", _best_run(F.col("same")))
            .select("text_key", "item_id", found.alias("found")).where(F.col("found").isNotNull())
            .groupBy("text_key", "item_id").agg(F.max("found").alias("found"))
            .select("text_key", "item_id", "found.first_word", "found.n_words",
                    "found.matching_words"))


def text_key(text: Column) -> Column:
    """Identifies a text; copies share it."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that overlap; clean documents have none.

    Repeated rows are reported as often as they occur, and an empty table gives no rows.
    """
    found = contaminated_texts(docs, benchmark, text_column).checkpoint()
    return (docs.select(F.col(id_column), text_key(F.col(text_column)).alias("text_key"))
            .join(broadcast_if_small(found), "text_key").drop("text_key"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame,
                        text_column: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark item, with their columns unchanged."""
    found = contaminated_texts(docs, benchmark, text_column).select(
        F.col("text_key").alias("__contaminated")).distinct().checkpoint()
    return docs.join(broadcast_if_small(found),
                     text_key(docs[text_column]) == found["__contaminated"], "left_anti")
