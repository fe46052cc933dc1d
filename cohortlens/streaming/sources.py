"""Streaming file sources."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB = re.compile(r"[*?\[\]{}]")


def as_stream_path(path: str) -> str:
    """A path usable as a file stream source.

    A folder or a glob is used as given. A single file is wrapped as a one-name glob
    (``dir/{name}``), since the file source expects a folder or a pattern.
    """
    if _GLOB.search(path) or path.endswith("/"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, columns bound by name to ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))
