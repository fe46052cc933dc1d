"""Generic frame operations: first rows, prefix selection, null-safe joins, reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpointed


def first_row_by(df: DataFrame, keys: Sequence[str], order: Column | str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The values of each key group's first row, by an ordering that is unique per row.

    Written as ``min(struct(order, columns...))`` per group: an ordinary aggregate
    with a map-side partial step, so a very busy key sends one partial row per input
    partition through the shuffle instead of all of its rows. Null values on the
    first row stay null. ``order`` must be non-null and unique.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    packed = F.struct(order_col.alias("__order"), *[F.col(f"`{c}`") for c in columns])
    return df.groupBy(*keys).agg(F.min(packed).alias("__first")) \
        .select(*keys, *[F.col("__first").getField(c).alias(c) for c in columns])


def first_row_with_order(df: DataFrame, keys: Sequence[str], order: str, order_alias: str,
                         columns: Sequence[str]) -> DataFrame:
    """``first_row_by`` that also returns the ordering value of the chosen row."""
    keys = list(keys)
    packed = F.struct(F.col(order).alias(order_alias), *[F.col(f"`{c}`") for c in columns])
    return df.groupBy(*keys).agg(F.min(packed).alias("__first")) \
        .select(*keys, *[F.col("__first").getField(c).alias(c)
                         for c in [order_alias, *columns]])


def prefixed_columns(df: DataFrame, prefix: str) -> list[str]:
    """Columns whose names start with ``prefix``, ignoring case, in table order."""
    return [c for c in df.columns if c.lower().startswith(prefix.lower())]


def strip_prefix_names(names: Sequence[str], prefix: str) -> dict[str, str]:
    """Map each name to the name without its leading ``prefix`` (case-insensitive match).

    Raises when two columns would end up with the same name ignoring case, since
    Spark resolves column names case-insensitively by default.
    """
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for name in names:
        new = name[len(prefix):] if name.lower().startswith(prefix.lower()) else name
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {name!r} both become {new!r}")
        seen[new.lower()] = name
        out[name] = new
    return out


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    cond = None
    for lname, rname in pairs:
        term = left[lname].eqNullSafe(right[rname])
        cond = term if cond is None else cond & term
    return cond


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join where a null key matches a null key; key columns come from the left."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = null_safe_condition(left, renamed, [(k, f"__r_{k}") for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def unpivot_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str,
                 value: str) -> DataFrame:
    """Turn ``values`` columns into (name, value) rows, nulls kept."""
    return df.unpivot(list(ids), list(values), name, value)


def numbered_within(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its group from 0, the ``group_size`` and a unique ``row``.

    Rows are sorted in ranges and numbered by the ranges' sizes, so a group of any size
    spreads over many tasks. Group and order columns together must be unique.
    """
    keys = [*group, *order]
    rows = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("row")))
    # One row for each group, and one more where a range ends within it.
    every = Window.partitionBy(*group)
    earlier = every.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__n"),
                                               F.min("row").alias("__first")) \
        .select(*group, "__part", F.sum("__n").over(every).alias("group_size"),
                (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    return rows.join(F.broadcast(parts), [*group, "__part"]) \
        .withColumn("place", F.col("row") + F.col("__shift")).drop("__part", "__shift")
