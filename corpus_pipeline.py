"""The corpus pipeline: from stored documents to a shard manifest of the training mixture.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` with the documents
that the one before it kept, and returns what it keeps, with the columns of ``documents``; the
last returns where each kept document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inmuebla.llm import decontaminate, mixing, queries, rule_quality, sharding, simhash
from inmuebla.session import table_path, write_through


def _short_batches(spark: SparkSession) -> None:
    """Texts can be long: few rows at a time keep the memory of Python workers small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the rule ensemble takes for good ones."""
    _short_batches(spark)
    return rule_quality.keep_good(docs, queries.quality_model(spark, docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    _short_batches(spark)
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not contaminated with benchmark text."""
    _short_batches(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks, shard by shard."""
    return mixing.mix(docs).select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document of the mixture to an output shard and a slot in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("classify quality", classify_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mix sources", mix_sources),
    ("place in shards", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
