import random

import pytest
from pyspark.sql import functions as F

from inmuebla.llm import rule_quality
from tests.llm.rows import documents, odd_texts, prose


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    good = [prose(rng, rng.randint(20, 200)) + "." for _ in range(300)]
    bad = [rng.choice([" | ".join(prose(rng, 60).split()), prose(rng, 60).upper() + "!!", "buy now " * 40]) for _ in range(300)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""]).withColumn(
        "label", F.when(F.col("doc_id") < 600, 1 - F.col("doc_id") % 2))
    model = rule_quality.fit(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    scored = rule_quality.with_quality(docs, model)
    assert scored.columns == [*docs.columns, "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if 400 <= r.doc_id < 600]
    assert sum(r.predicted == r.label for r in held) >= 0.95 * len(held)


def test_few_labels(spark):
    docs = documents(spark, odd_texts(random.Random(13)))
    none = rule_quality.fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert {r.score for r in rule_quality.with_quality(docs, none).collect()} == {0.5}
    same = rule_quality.fit(docs, docs.select("doc_id", F.lit(1).alias("label")))
    assert min(r.score for r in rule_quality.with_quality(docs, same).collect()) > 0.9


def test_paths_of_a_printed_tree():
    text = """Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 3 <= 1.0E-4)
      Predict: 0.0
     Else (feature 3 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 1.0"""
    first, fourth = rule_quality.STATISTICS[0], rule_quality.STATISTICS[3]
    assert set(rule_quality.tree_paths(text)) == {
        ((first, True, 2.5),), ((first, False, 2.5),),
        tuple(sorted([(first, True, 2.5), (fourth, True, 1e-4)])), tuple(sorted([(first, True, 2.5), (fourth, False, 1e-4)]))}


@pytest.mark.parametrize("text", [None, b"", b" \n "])
def test_statistics_of_nothing(text):
    assert rule_quality.statistics(text) == (0.0,) * len(rule_quality.STATISTICS)
