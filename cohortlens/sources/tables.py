"""Readers for the input tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a folder of part files) or as
headed CSV files. Every reader binds the declared schema by column name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from cohortlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them; a missing column is an error."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"input lacks declared column {field.name!r}; has {df.columns}")
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema."""
    schema = schema or SCHEMAS[name]
    return bind_schema(spark.read.parquet(table_path(data_dir, name)), schema)


def _whole_number(text: Column, kind: DataType) -> Column:
    """Text such as ``12``, ``12.0`` or ``1e+05`` as an integer; a fraction gives null."""
    exact = text.try_cast("decimal(38,10)")
    # The decimal would round these to a whole number.
    finer = text.rlike(r"(?i)e-|\.[0-9]{10}[0-9]*[1-9]")
    # Plain digits are by far the most frequent and need none of these checks.
    return F.coalesce(text.try_cast(kind),
                      F.when((exact == F.floor(exact)) & ~finer, exact).try_cast(kind))


def _fraction(text: Column, kind: DataType) -> Column:
    """Text as a floating number; type suffixes and numbers out of range give null."""
    value = text.try_cast(kind)
    return F.when(~(F.lower(F.right(text, F.lit(1))).isin("d", "f") & text.rlike("[0-9.][dDfF]$"))
                  & ~((F.abs(value) == float("inf")) & text.rlike("[0-9]")), value)


def _with_csv_row(raw: DataFrame, name: str) -> DataFrame:
    """Number CSV rows in file order from 1; files are taken in name order.

    Rows of one split of a file carry consecutive ids, so a row's number is its distance
    from the split's first id plus the rows of all earlier splits. One row per split is
    broadcast; the rows themselves stay where they were read.
    """
    located = raw.select("*", F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_id"))
    earlier = Window.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = located.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_rows"),
                                                    F.min("_id").alias("_first")) \
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return located.join(F.broadcast(splits.drop("_rows")), ["_path", "_start"]) \
        .withColumn(name, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("string")) \
        .drop("_path", "_start", "_id", "_first", "_before")


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of some CSV file goes on in the next line.

    Quotes come in pairs, doubled ones included, so a line with an odd number of them
    leaves a field open. Any number of tasks can read a file for this.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_declared(spark: SparkSession, path: str, schema: StructType,
                      null_tokens: tuple[str, ...] = ("NA",), multi_line: bool = False,
                      bad_values: str = "fail") -> DataFrame:
    """Read a headed CSV: every field as text, trimmed, ``NA`` and blanks as null,
    then cast by column name. Text such as ``08`` is kept as written until the cast.

    A declared ``row_id`` that the file lacks is filled with the row's place in file
    order. Fields with line breaks need ``multi_line``, which reads each file in one task;
    without it such a file fails. A value that does not fit its declared type fails too,
    unless ``bad_values`` is ``"null"``, or ``"report"``, which names the row's bad values
    in a further column ``problems`` (null: none).
    """
    raw = spark.read.option("header", True).option("inferSchema", False) \
        .option("mode", "FAILFAST").option("columnPruning", False) \
        .option("escape", '"').option("multiLine", multi_line).csv(path)
    present = {c.lower(): c for c in raw.columns}
    if "row_id" in {f.name for f in schema.fields} and "row_id" not in present:
        raw, present["row_id"] = _with_csv_row(raw, "row_id"), "row_id"
    cols, problems = [], []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"{path} lacks declared column {field.name!r}")
        text = F.btrim(F.col(f"`{source}`"), F.lit(" \t"))
        text = F.when(~text.isin("", *null_tokens), text)
        if isinstance(field.dataType, StringType):
            cols.append(text.alias(field.name))
            continue
        read = _whole_number if isinstance(field.dataType, IntegralType) else _fraction
        value = read(text, field.dataType)
        bad = text.isNotNull() & value.isNull()
        problem = F.concat(F.lit(f"column {field.name} holds "), text)
        problems.append(F.when(bad, problem))
        if bad_values == "fail":
            value = F.when(bad, F.raise_error(problem).cast(field.dataType)).otherwise(value)
        cols.append(value.alias(field.name))
    if bad_values == "report":
        found = F.concat_ws("; ", *problems)
        cols.append(F.when(found != "", found).alias("problems"))
    return raw.select(*cols)


def with_file_row(df: DataFrame, name: str = "file_row") -> DataFrame:
    """Number rows in file order from 1 over the whole input.

    Files are taken in name order and rows in stored order. Row positions come from
    the scan's ``_metadata``, so this must be applied directly to a file read. The
    per-file offsets are a cumulative sum over one small row per file; the rows
    themselves are never gathered or sorted.
    """
    # Files are known by a hash of their path. One hash and one number per file are
    # small enough to broadcast for millions of files, so the rows stay where they were
    # read; the planner's own estimate would shuffle every row by file.
    path = F.col("_metadata.file_path")
    located = df.select("*", F.xxhash64(path).alias("_file"), path.alias("_path"),
                        F.col("_metadata.row_index").alias("_row_index"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"),
                                            F.min("_path").alias("_path"),
                                            F.max("_path").alias("_last_path"))
    order = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(order), F.lit(0))
    offsets = per_file.select("_file", F.when(F.col("_path") == F.col("_last_path"), before)
                              .otherwise(F.raise_error(F.lit("two input paths share a hash")))
                              .alias("_offset"))
    return located.drop("_path").join(F.broadcast(offsets), "_file") \
        .withColumn(name, F.col("_offset") + F.col("_row_index") + F.lit(1)) \
        .drop("_file", "_row_index", "_offset")
