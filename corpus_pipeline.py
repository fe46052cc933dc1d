"""From raw documents to mixed, sharded training text.

Every stage takes what the one before it kept and returns documents; the last one adds
their shard and slot. ``run`` writes each stage's result as Parquet below the session's
checkpoint folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, line_quality, mixing, queries, sharding, simhash
from cohortlens.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose lines are mostly bad."""
    model = queries.fit_quality_model(spark, data_dir)
    return docs.where(line_quality.quality_score(F.col("text"), model) >= queries.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's texts as often as its target weight asks."""
    mixed = mixing.Mixture(docs).mixed_documents()
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        result = stage(spark, docs, data_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
