"""Corpus jobs over a folder of input tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import (
    decontamination,
    filter_audit,
    language_id,
    license_scan,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    shingle_overlap,
    simhash,
    url_filter,
    vector_codes,
)
from reelkit.sources.tables import table


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood-ratio score and verdict of every document."""
    trusted = quality_rules.trusted(table(spark, folder, "labels"))
    judged = quality_rules.judge(table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), trusted)
    return judged.select("doc_id", *quality_rules.MEASURES, "score", "kept")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.groups(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weight."""
    planned = mixing.plan(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in sixteen shards of nearly equal bytes."""
    rows = sharding.layout(table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = url_filter.judge(table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    network = language_id.fit(docs.where(part != 2))
    found = language_id.identify(docs.drop("lang"), network)
    return found.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in passages of 200 bytes or more found elsewhere too."""
    return repeated_text.summarize(table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good and not toxic, by text, by metadata and by both."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").withColumn("quality", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")))
    fitted = quality_classifier.fit(docs, labels)
    return quality_classifier.score(docs, fitted).select("doc_id", "text_score", "meta_score", "score", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document; documents without one have an empty list."""
    return license_scan.scan(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    judged = filter_audit.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit(judged, list("ABCDE"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code and error of every embedding."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def group_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose three-word shingles overlap by 85% or more."""
    return shingle_overlap.groups(table(spark, folder, "documents"))
