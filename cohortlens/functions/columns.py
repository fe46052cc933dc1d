"""Column expressions that pin down missing-value and type rules.

Each helper returns a Spark ``Column`` built from built-in functions only, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

INF = float("inf")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; infinities stay."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nonfinite_to_null(c: Column | str) -> Column:
    """NaN, +Infinity and -Infinity become null."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def mean_present(c: Column | str) -> Column:
    """Mean of the values present: nulls and NaN are skipped, none gives null."""
    return F.avg(nan_to_null(F.col(c) if isinstance(c, str) else c))


def share_where(condition: Column) -> Column:
    """Fraction of rows where ``condition`` holds, among rows where it is not null."""
    return F.avg(condition.cast("double"))


def count_distinct_with_null(*cols: Column | str) -> Column:
    """Distinct count that treats null as one more value."""
    return F.count_distinct(F.struct(*[col_of(c) for c in cols]))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def trim_to_null(c: Column | str) -> Column:
    """Strip leading and trailing white space; an empty result becomes null."""
    t = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(t != "", t)


def code_text(c: Column | str) -> Column:
    """A numeric code as text: whole values without a fraction (8.0 gives '8')."""
    c = col_of(c)
    whole = ~F.isnan(c) & (F.abs(c) < F.lit(9.0e15)) & (c == F.floor(c))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(whole, c.cast("long").cast("string")) \
        .otherwise(c.cast("string"))


def value_text(c: Column | str, data_type) -> Column:
    """Any scalar as text, with whole floating values written without a fraction."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return code_text(c)
    if isinstance(data_type, StringType):
        return col_of(c)
    return col_of(c).cast("string")


def is_numeric(data_type) -> bool:
    return isinstance(data_type, NumericType)
