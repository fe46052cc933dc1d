"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of each source are laid end to end and cut into fixed-length blocks. Every
source contributes as many block draws as its target asks for. The draws of all sources
are dealt out to the slots of the output shards by a pseudorandom permutation, so the
source counts of each shard are a multinomial draw that keeps the totals on target. A
source's draws run through a pseudorandom permutation of its block indices, once for
each pass over the source, and the blocks are then joined by index.

No step gathers a source: positions come from prefix sums over parts of bounded size,
and the draws are generated in chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import (SPACES, broadcast_if_small, packed, unpacked, words)

BLOCK_WORDS = 128
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
DOCUMENTS_PER_PART = 10_000
_DRAWS_PER_CHUNK = 5_000
_ROUNDS = 32


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1 sends ``index``.

    A swap-or-not shuffle: each round pairs the indices by reflection about a random
    point and swaps a pair on the toss of a coin, which is one-to-one for any size.
    """
    def swap(current: Column, turn: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - current, size)
        toss = F.xxhash64(*key, turn, F.greatest(current, mirrored)).bitwiseAND(F.lit(1))
        return F.when(toss == 1, mirrored).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, given one row (source, source_size) for each.

    The sources in order of their names, null last, weigh ``weights``, repeated as often
    as needed, and share ``share`` times all words. A target stops at ``most_repeats``
    times its source's size, and the excess goes to the others by weight.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    numbered = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.element_at(
                    repeated, (F.col("source_no") % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(most_repeats)))
    # Sources reach their limits in this order as the common level of words per weight
    # rises; the level that uses up the budget is the highest that any prefix allows.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    level = ((F.sum("source_size").over(everything) * share
              - (F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0))
                 - F.col("most")))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (numbered.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything)
                                          * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


class Mixture:
    """A plan for mixing one table of documents; its methods return what it takes.

    Null texts have no words, a null source is a source of its own, repeated rows are
    separate documents, and an empty table gives empty results. Reruns agree.
    """

    def __init__(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", shards: int = 40,
                 block_words: int = BLOCK_WORDS, weights: tuple[float, ...] = WEIGHTS,
                 share: float = SHARE, most_repeats: float = MOST_REPEATS) -> None:
        self.text_column, self.shards, self.block_words = text_column, shards, block_words
        parts = docs.count() // DOCUMENTS_PER_PART + 1
        rows = packed(docs, source=F.col(source_column), id=F.col(id_column),
                      size=F.size(words(F.col(text_column))).cast("long"),
                      tie=F.xxhash64(F.col(text_column)),
                      part=F.pmod(F.xxhash64(F.col(id_column)), F.lit(parts)))
        totals = rows.groupBy("source", "part").agg(F.sum("size").alias("size")).checkpoint()
        sources = source_targets(totals.groupBy("source").agg(F.sum("size").alias("source_size")),
                                 weights, share, most_repeats)
        blocks = F.ceil(F.col("source_size") / block_words)
        drawn = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
        before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
        self.sources = (
            sources.withColumn("blocks", blocks)
            .withColumn("draws", F.when(F.col("source_size") > 0, drawn).otherwise(0))
            .withColumn("draws_before", F.coalesce(F.sum("draws").over(before), F.lit(0)))
            .withColumn("all_draws", F.sum("draws").over(Window.partitionBy())).checkpoint())
        earlier = (Window.partitionBy("source").orderBy("part")
                   .rowsBetween(Window.unboundedPreceding, -1))
        starts = (totals.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
                  .withColumnRenamed("source", "name").withColumnRenamed("part", "in_part")
                  .join(broadcast_if_small(self.sources), F.col("name").eqNullSafe(F.col("source")))
                  .select("name", "in_part", "offset", "source_no", "source_size", "target")
                  .checkpoint())
        within = (Window.partitionBy("source", "part").orderBy("id", "size", "tie")
                  .rowsBetween(Window.unboundedPreceding, 0))
        self.rows = (
            rows.withColumn("start", F.sum("size").over(within) - F.col("size"))
            .join(broadcast_if_small(starts), F.col("source").eqNullSafe(F.col("name"))
                  & (F.col("part") == F.col("in_part")))
            .withColumn("start", F.col("start") + F.col("offset"))
            .drop("id", "tie", "part", "in_part", "name", "offset", "source"))

    def draws(self) -> DataFrame:
        """The source and block that fill each slot of each output shard."""
        # A stated number keeps the planner from merging these few rows into one task.
        tasks = int(self.sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = (self.sources.where("draws > 0")
                  .withColumn("first", F.explode(F.expr(
                      f"sequence(0L, draws - 1, {_DRAWS_PER_CHUNK}L)")))
                  .repartition(tasks, "source_no", "first"))
        draw = chunks.withColumn("draw", F.explode(F.sequence(
            F.col("first"), F.least(F.col("draws"), F.col("first") + _DRAWS_PER_CHUNK) - 1)))
        block = permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit("block"),
                         F.col("source_no"), F.floor(F.col("draw") / F.col("blocks")))
        place = permuted(F.col("draws_before") + F.col("draw"), F.col("all_draws"), F.lit("slot"))
        return (draw.withColumn("place", place)
                .select((F.col("place") % self.shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / self.shards).alias("slot"),
                        "source", "source_no", block.alias("block")))

    def _pieces(self) -> DataFrame:
        """Each document cut at the block borders: one row for each block it meets."""
        length = self.block_words
        end = F.col("start") + F.col("size")
        low = F.greatest("start", F.col("block") * length)
        return (self.rows.where("size > 0")
                .withColumn("block", F.explode(F.sequence(
                    F.floor(F.col("start") / length), F.floor((end - 1) / length))))
                .withColumn("from", (low - F.col("start")).cast("int"))
                .withColumn("length", (F.least(end, (F.col("block") + 1) * length) - low)
                            .cast("int")))

    def _drawn_pieces(self) -> DataFrame:
        times = self.draws().groupBy("source_no", "block").agg(F.count("*").alias("times"))
        # The few rows of sources make the planner take the draws for a small table.
        return (self._pieces().select("source_no", "start", "block", "from", "length")
                .join(times.hint("merge"), ["source_no", "block"]))

    def documents(self) -> DataFrame:
        """Every document with ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` counts the words of the document that the mix takes, repeats included.
        """
        taken = (self._drawn_pieces().groupBy("source_no", "start")
                 .agg(F.sum(F.col("length") * F.col("times")).alias("words_taken")))
        return unpacked(
            self.rows.join(taken, ["source_no", "start"], "left")
            .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("words_taken", F.lit(0)))
                        .otherwise(0).cast("long")),
            "size", "source_size", "target", "taken")

    def blocks(self) -> DataFrame:
        """The mixed corpus: shard, slot, source, block and the block's text."""
        piece = F.array_join(F.slice(words(F.col(f"__row.{self.text_column}")),
                                     F.col("from") + 1, F.col("length")), " ")
        texts = (self._pieces().select("source_no", "block", "start", piece.alias("piece"))
                 .groupBy("source_no", "block")
                 .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                     F.struct("start", "piece"))), lambda p: p["piece"]), " ").alias("text")))
        return (self.draws().join(texts.hint("merge"), ["source_no", "block"])
                .select("shard", "slot", "source", "block", "text"))

    def mixed_documents(self) -> DataFrame:
        """The mix as documents: a row for each time that any of a document is taken.

        A row's text holds the parts taken that often, in order and as they were written;
        a document taken whole keeps its text unchanged. Documents without words go.
        """
        pieces = (self._drawn_pieces().groupBy("source_no", "start")
                  .agg(F.sort_array(F.collect_list(F.struct("from", "length", "times")))
                       .alias("pieces"), F.max("times").alias("most")))
        text = F.col(f"__row.{self.text_column}")
        # Each word with the white space that follows it, so that pieces keep their layout.
        spaced = F.split(F.regexp_replace(text, f"^{SPACES}", ""),
                         r"(?<=[ \x09-\x0D])(?=[^ \x09-\x0D])")
        kept = F.filter("pieces", lambda p: p["times"] >= F.col("turn"))
        length = F.aggregate(kept, F.lit(0), lambda n, p: n + p["length"])
        part = F.array_join(F.flatten(F.transform(
            kept, lambda p: F.slice(F.col("spaced"), p["from"] + 1, p["length"]))), "")
        mixed = (self.rows.where("size > 0").join(pieces, ["source_no", "start"])
                 .withColumn("spaced", spaced)
                 .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("most"))))
                 .withColumn(self.text_column, F.when(length == F.col("size"), text)
                             .otherwise(F.regexp_replace(part, f"{SPACES}$", ""))))
        return unpacked(mixed, self.text_column)
