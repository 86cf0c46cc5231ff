"""The operators applied to a folder of stored tables; each function takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla.llm import (decontaminate, inner_passages, log_templates, mixing, ngram_quality, passages, personal_data, piece_encoding,
                          rule_quality, secrets, sharding, simhash)
from inmuebla.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture weighted 1, 2, 3 by source takes of each document."""
    return mixing.mixture_counts(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are never learnt from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> rule_quality.RuleModel:
    """Rules fitted on the labelled documents that are not held out."""
    return rule_quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out()), "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a sparse rule ensemble."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = rule_quality.with_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards of even bytes, equal texts together."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that other documents repeat.

    Whole paragraphs are found if repeated exactly or nearly (``place`` is their line), and passages
    inside other text if repeated word for word (``place`` is null). A copied paragraph can be both.
    """
    docs = _table(spark, data_dir, "documents")
    inner = inner_passages.inner_passages(docs)
    return passages.repeated_passages(docs).unionByName(inner, allowMissingColumns=True)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it resembles good ones that are not held out."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1").where(~held_out())
    return ngram_quality.quality_rules(_table(spark, data_dir, "documents"), trusted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: spans of fixed formats, and those found by shared contexts."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    everything = personal_data.in_order(F.concat("base", "found"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(everything).alias("spans"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose template recurs in ten documents or more, and further copies of exactly repeated lines."""
    return log_templates.recurring_lines(_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and tokens left in documents."""
    return secrets.secrets(_table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text with the 32,000-piece model in the folder ``tokenizers`` (default: $TOKENIZER_DIR), and decode it.

    ``n_bytes`` is where the source of the last piece ends: the length of the text.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = piece_encoding.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return piece_encoding.decode(pieces, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"))
