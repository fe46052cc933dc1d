"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (decontamination, disclosure, divergence, licenses, line_quality, mixing,
                            passages, sharding, simhash, spelling, toxicity)

SHARDS = 40


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes."""
    # Measures are taken before the shuffle, so that the texts need not travel.
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", sharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixing.Mixture(docs).documents().select(
        "doc_id", "size", "source_size", "target", "taken")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases, labels and a score for the whole text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = licenses.scan_licenses(docs)
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.transform("phrases", lambda p: p["label"])
    every = F.concat(base, F.transform("detections", lambda d: d["label"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.col("license_score").alias("score"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the personal data in the whole text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kinds = disclosure.KINDS
    is_base = lambda s: s["kind"] < kinds.index("term")
    names = F.array(*[F.lit(kind) for kind in kinds])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)]
    return disclosure.find_personal_data(docs).select(
        "doc_id", *counts[:-1],
        F.sha2(listed(F.filter("spans", is_base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), counts[-1])


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the place of each overlap."""
    return decontamination.find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return simhash.near_duplicates(docs)


# Documents whose id falls into this fold are never learnt from.
FOLDS = 5
LEAST_QUALITY = 0.3


def held_out(doc_id: Column, folds: int = FOLDS, fold: int = 0) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> line_quality.LineModel:
    """The line model fitted to the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return line_quality.train(
        docs.select(F.col("doc_id").alias("id"), "text"),
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for the whole text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality_model(spark, data_dir)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        line_quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.when(F.col("kept_text") == "", 0).otherwise(F.size(F.split("kept_text", " ")))
    return passages.remove_repeated_passages(docs).select(
        "doc_id", F.col("n_words").cast("long"), (F.col("n_words") - kept).cast("long")
        .alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with its usual form and root."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return spelling.spelling_variants(docs)


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms typical of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text")
    return divergence.source_divergence(docs)


LEAST_TOXICITY = 0.7


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for the whole text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    unseen = held_out(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs.select(F.col("doc_id").alias("id"), "text"), labels.where(
        ~unseen).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    return (docs.select("doc_id", unseen.alias("held_out"),
                        toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_TOXICITY).cast("int")))
