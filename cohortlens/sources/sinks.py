"""Writing tables and reports.

Tables are written as Parquet. Reports meant for people are written as headed CSV
with nulls as empty fields; they are small (one row per statistic or method), so
they are coalesced to one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """A small report as one headed CSV file; nulls become blank fields."""
    df.coalesce(1).write.mode("overwrite").option("header", True) \
        .option("nullValue", "").option("emptyValue", "").csv(path)
    return path
