"""Split a corpus into shards of near-equal size by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie side by side. A sample
drawn in proportion to size gives splitters at the quantiles of that order, which cut
it into many more ranges than there are shards. A range that one text overfills, such
as a text copied into a third of all rows, is subdivided by row id. The exact sizes of
the ranges then decide where each shard begins.

Only the splitters and one row of totals for each range are gathered and broadcast;
their number depends on the number of shards, never on the number of rows. So does the
number of texts that can overfill a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import packed, unit_interval, unpacked

ROW_OVERHEAD_BYTES = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 4
_LAST_KEY = (1 << 63) - 1
_BUCKET_BITS = 12


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus a fixed overhead for its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def _splitters(rows: DataFrame, ranges: int) -> DataFrame:
    """Ranges [low, high) of the key, about equal in total size, one row each."""
    wanted = ranges * SAMPLES_PER_RANGE
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total"))
    chance = F.col("size") * wanted / F.col("total")
    sample = (rows.crossJoin(F.broadcast(total))
              .where(unit_interval("splitter", F.col("tie")) < chance)
              .select("key", "total", F.greatest(F.col("size").cast("double"),
                                                 F.col("total") / wanted).alias("weight")))
    before = (F.sum("weight").over(Window.orderBy("key", "weight")) - F.col("weight"))
    lows = (sample.withColumn("quantile", F.floor(before * ranges / F.col("total")))
            .groupBy("quantile").agg(F.min("key").alias("low")).select("low")
            .union(rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("low")))
            .distinct())
    following = F.lead("low", 1, _LAST_KEY).over(Window.orderBy("low"))
    return lows.select("low", following.alias("high"),
                       F.row_number().over(Window.orderBy("low")).alias("range"))


def _bucket(key: Column) -> Column:
    return F.shiftright(key, 63 - _BUCKET_BITS)


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The shards' sizes, as ``text_size`` counts them, differ by little more than one
    document or one 64th of a shard. Equal texts share a shard unless their group is
    larger than that. Null texts count as empty, repeated rows get a slot each, an
    empty table stays empty, and existing columns named ``shard`` or ``slot`` are
    replaced. Reruns give the same shards.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = packed(docs, key=F.shiftrightunsigned(F.xxhash64(text), 1),
                  tie=F.xxhash64(F.col(id_column)), size=text_size(F.col(text_column)))
    ranges = shards * RANGES_PER_SHARD
    splitters = _splitters(rows.select("key", "tie", "size"), ranges).checkpoint()
    # Each bucket of the key space lists the few ranges that meet it.
    lookup = splitters.withColumn("bucket", F.explode(F.sequence(
        _bucket(F.col("low")), _bucket(F.greatest("low", F.col("high") - 1)))))
    inside = ((F.col("key") >= F.col("low"))
              & ((F.col("key") < F.col("high")) | (F.col("high") == _LAST_KEY)))
    ranged = (rows.withColumn("bucket", _bucket(F.col("key")))
              .join(F.broadcast(lookup), "bucket").where(inside)
              .drop("bucket", "low", "high"))

    # A group of equal texts that overfills a range of its own is cut by row id.
    every = Window.partitionBy()
    total = rows.agg(F.sum("size").alias("total"))
    large = (rows.groupBy("key").agg(F.sum("size").alias("bytes"))
             .crossJoin(F.broadcast(total))
             .withColumn("parts", F.ceil(F.col("bytes") * ranges / F.col("total")))
             .where("parts > 1").select(F.col("key").alias("large"), "parts").checkpoint())
    ranged = (ranged.join(F.broadcast(large), F.col("key") == F.col("large"), "left")
              .withColumn("large", F.coalesce("large", F.lit(-1)))
              .withColumn("part", F.floor(unit_interval("part", F.col("tie"))
                                          * F.coalesce("parts", F.lit(1))))
              .drop("parts"))
    cell = ["range", "large", "part"]
    earlier = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*cell)
               .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select(*cell,
                       F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(every).alias("total"))
               .checkpoint())

    within = Window.partitionBy(*cell).orderBy("key", "tie")
    group = Window.partitionBy(*cell, "key")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = (ranged.withColumn("running", running)
              .withColumn("position", F.row_number().over(within))
              .withColumn("middle", (F.min(F.col("running") - F.col("size")).over(group)
                                     + F.max("running").over(group)) / 2)
              .join(F.broadcast(offsets), cell)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  (F.col("bytes_before") + F.col("middle")) * shards / F.col("total"))).cast("int"))
              .withColumn("position", F.col("rows_before") + F.col("position")))
    starts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    slotted = (placed.join(F.broadcast(starts), "shard")
               .withColumn("slot", F.col("position") - F.col("first")))
    return unpacked(slotted, "shard", "slot")
