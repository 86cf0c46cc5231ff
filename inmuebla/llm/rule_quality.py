"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Short decision trees are grown on labelled documents. Every path from a root becomes a rule, a
conjunction of bounds on statistics. A logistic regression with a lasso penalty then weighs the
rules and leaves most of them out. The remaining rules are compiled into one Spark column
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla.session import write_through

#: Labelled documents that the rules are fitted on at most; a hash of the id picks them.
MAX_TRAINING_ROWS = 20_000

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "marks", "pipes", "distinct_words",
              "top_word", "repeated_next", "repeated_lines", "line_words", "ends_sentence", "symbol_words")

_KINDS = {name: np.array([chr(b) in chars for b in range(256)]) for name, chars in {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#*$%&<>{}[]@=_~^\\/+",
    "marks": "!?", "pipes": "|"}.items()}


def statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text; null counts as empty."""
    text = text or b""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(words), Counter(words)
    chars = sum(map(len, words))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(seen[kind].sum()) / chars for kind in _KINDS.values()]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (math.log(n), chars / n, *shares, len(counts) / n, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), math.log(n / len(lines)),
            float(text.rstrip()[-1:] in b".!?"), sum(not w[-1:].isalnum() and w[-2:-1] == w[-1:] for w in words) / n)


def with_statistics(docs: DataFrame, text: str = "text", out: str = "_stats") -> DataFrame:
    """Add a struct of ``STATISTICS`` over the whole text."""
    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def column(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return docs.withColumn(out, column(F.col(text).cast("binary")))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a tuple of (statistic, upper bound?, threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...] = ()

    def score(self, stats: str = "_stats") -> Column:
        """Probability of a good document as a column expression."""
        total = sum((F.when(_holds(rule, stats), F.lit(weight)).otherwise(0.0) for weight, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[tuple[str, bool, float], ...], stats: str) -> Column:
    both = F.lit(True)
    for name, below, bound in rule:
        value = F.col(f"{stats}.{name}")
        both = both & ((value <= bound) if below else (value > bound))
    return both


def tree_paths(described: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """All root-to-node paths in the printed form of a tree ensemble, each a conjunction of bounds."""
    paths, open_path = set(), []
    for line in described.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.eE]+)\)", line):
            depth = len(m[1])
            open_path = [c for c in open_path if c[0] < depth] + [(depth, (STATISTICS[int(m[2])], m[3] == "<=", float(m[4])))]
            paths.add(tuple(sorted(c for _, c in open_path)))
        elif line.lstrip().startswith("Tree"):
            open_path = []
    return sorted(paths)


def fit(docs: DataFrame, labels: DataFrame, label: str = "label", text: str = "text", id_col: str = "doc_id",
        max_rows: int = MAX_TRAINING_ROWS, trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules on the documents that ``labels`` gives a 0/1 ``label``, ``max_rows`` labels at most.

    With no labelled rows every text scores 0.5; if all labels agree, every text gets nearly that label.
    """
    picked = labels.where(F.col(label).isNotNull()).select(id_col, F.col(label).cast("double").alias("_label"))
    picked = picked.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    known = docs.select(id_col, text).join(F.broadcast(picked), id_col)
    sample = write_through(with_statistics(known, text).select(F.col("_label").alias("label"), "_stats"), "labelled-statistics")
    seen = sample.agg(F.count("label").alias("n"), F.sum("label").alias("good")).first()
    if not seen.n or seen.good in (0, seen.n):
        good = (seen.good or 0) + 0.5
        return RuleModel(math.log(good / ((seen.n or 0) + 1 - good)))
    columns = [f"_stats.{s}" for s in STATISTICS]
    plain = sample.select("label", *[F.col(c).alias(s) for c, s in zip(columns, STATISTICS)])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(plain)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(seen.good / (seen.n - seen.good)))
    names = [f"r{i}" for i in range(len(rules))]
    held = sample.select("label", *[_holds(r, "_stats").cast("double").alias(n) for n, r in zip(names, rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(held))
    kept = tuple((float(w), r) for w, r in zip(lasso.coefficients, rules) if w)
    return RuleModel(float(lasso.intercept), kept)


def with_quality(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document.

    Null and empty texts are scored too, on statistics of zero.
    """
    scored = with_statistics(docs, text).withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("_stats")


def keep_good(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents predicted good, with their own columns, whatever these are called."""
    packed = docs.select(F.struct("*").alias("document"))
    return with_quality(packed, model, f"document.{text}", threshold).where("predicted = 1").select("document.*")
