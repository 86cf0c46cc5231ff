import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_stages_keep_the_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data_dir)
        assert kept.columns == docs.columns, name
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()


def test_run_places_the_whole_mixture(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_stages_take_odd_rows(spark, scratch):
    """Nulls, empty and very long texts, repeated rows, no rows, and columns named like inner ones."""
    rng = random.Random(31)
    good = [prose(rng, 80) + "." for _ in range(60)]
    docs = documents(spark, odd_texts(rng) + good, ["a", None])
    docs = docs.unionByName(docs.where("doc_id > 60")).withColumn("doc_id", F.when(F.col("doc_id") != 40, F.col("doc_id")))
    for name in ("score", "predicted", "fingerprint", "component_id", "copies", "target", "source_size", "contaminated", "document", "id"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id > 12").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, good[0]), (2, None), (3, "")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, scratch)
            found = out.collect()
            assert bool(found) == (rows is docs), name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns, name
                assert all(r.score == "own score" and r.copies == "own copies" and r.document == "own document" for r in found), name
