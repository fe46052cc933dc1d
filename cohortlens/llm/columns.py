"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \x09-\x0D]+"
ROW = "__row"
# Rows written as text, which is longer than what they take in a broadcast table.
MOST_BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """The words of a text: runs of anything but spaces, tabs and line breaks.

    A null text has no words. Every word stays exactly as written.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Put every row into one struct column beside the given working columns.

    Working columns then cannot clash with columns that the caller's table happens
    to have; ``unpacked`` restores them.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in df.columns])
    return df.select(row.alias(ROW), *[value.alias(name) for name, value in columns.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The packed rows' own columns and the named working columns.

    A working column takes the place of an input column of the same name.
    """
    new = {name.lower(): name for name in added}
    own = [F.col(new.pop(name.lower())) if name.lower() in new
           else F.col(ROW).getField(name).alias(name)
           for name in df.schema[ROW].dataType.fieldNames()]
    return df.select(*own, *new.values())


def unit_interval(*parts: Column | str) -> Column:
    """A repeatable pseudorandom number in [0, 1) drawn from the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(*[F.lit(p) if isinstance(p, str) else p
                                             for p in parts]), 11)
    return bits / F.lit(float(1 << 53))


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000,
                       most_bytes: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """Mark a materialised table for broadcast if it has few rows and few bytes.

    A larger one is returned as it is, for the planner to join by shuffling.
    """
    row = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    rows, size = df.limit(most_rows + 1).agg(F.count("*"), F.sum(row)).first()
    return F.broadcast(df) if rows <= most_rows and (size or 0) <= most_bytes else df


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it.

    Inside a lambda an expression is otherwise evaluated anew for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


_RUN = 256


def running_totals(numbers: Column) -> Column:
    """Running totals of an array of numbers, built in runs so that long arrays stay cheap."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    def run(values: Column, number: Column) -> Column:
        return F.slice(values, number * _RUN + 1, F.lit(_RUN))

    def within(values: Column, before: Column) -> Column:
        start = F.struct(before.cast("long").alias("total"),
                         F.array().cast("array<bigint>").alias("totals"))
        return F.aggregate(values, start, lambda a, x: F.struct(
            (a["total"] + x).alias("total"),
            F.concat(a["totals"], F.array(a["total"] + x)).alias("totals")),
            lambda a: a["totals"])

    def all_runs(values: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _RUN).cast("int"))
        return bound(F.transform(runs, lambda r: total(run(values, r))), lambda totals: F.flatten(
            F.transform(runs, lambda r: within(run(values, r),
                                               total(F.slice(totals, F.lit(1), r))))))

    return bound(numbers, lambda values: F.when(F.size(values) > 0, all_runs(values))
                 .otherwise(F.array().cast("array<bigint>")))


def matches(text: Column, pattern: Column, measure=F.char_length) -> Column:
    """All matches of a pattern: an array of (start, end, match), end exclusive.

    ``measure`` gives the length of a piece of text in the unit of the positions.
    """
    # One more piece than matches: the text before each of them, then the rest.
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("before"))
    found = F.filter(found, lambda m: m["match"].isNotNull())
    ends = lambda pairs: running_totals(F.transform(
        pairs, lambda m: (measure(m["before"]) + measure(m["match"])).cast("long")))
    return bound(found, lambda pairs: F.transform(
        F.arrays_zip(pairs.alias("pair"), ends(pairs).alias("end")),
        lambda m: F.struct((m["end"] - measure(m["pair"]["match"])).alias("start"),
                           m["end"].alias("end"), m["pair"]["match"].alias("match"))))
