"""Quality rules from hashed n-grams, in column expressions only.

Words and word pairs are hashed into buckets. Two multinomials over the buckets are estimated, one
from trusted documents and one from the raw corpus. A document's score is the log-likelihood ratio
of its n-grams under the two, divided by their number, and a fixed threshold decides: the same text
always gets the same verdict. Plain text statistics reject very short and very repetitive texts first.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla.llm.order import SENT_IDS
from inmuebla.session import write_through

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def repeated_words(hashes: Column, window: int = 8) -> Column:
    """Words inside windows of ``window`` words that the text holds twice or more, the first included."""
    starts = F.when(F.size(hashes) >= window, F.sequence(F.lit(1), F.size(hashes) - (window - 1))).otherwise(F.array().cast("array<int>"))
    windows = let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, window))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.sort_array(F.filter(F.transform(o, lambda x, i: F.when(
            F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False)), x["i"])),
            lambda i: i.isNotNull())))
        return let(again, lambda a: F.aggregate(F.transform(a, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(a, i + 1) - at, F.lit(window)))),
                                                F.lit(0), lambda total, n: total + n))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))).cast("long")


def _removed(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``_hashes`` of the words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    hashed = docs.withColumn("_hashes", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
    return (hashed.withColumn("n_words", F.size("_hashes").cast("long"))
            .withColumn("word_chars", (F.length(body) - _removed(body, BLANKS)).cast("long"))
            .withColumn("n_symbols", _removed(body, SYMBOLS).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("_hashes"))))


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Bucket numbers of all words and word pairs; the end of the text counts as a last word."""
    pairs = let(hashes, lambda h: F.transform(h, lambda w, i: F.pmod(F.xxhash64(w, F.coalesce(F.get(h, i + 1), F.lit(0))), F.lit(buckets))))
    return F.concat(F.transform(hashes, lambda w: F.pmod(w, F.lit(buckets))), pairs)


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int, id_col: str = "doc_id", text: str = "text",
                   smoothing: float = 1.0) -> list[float]:
    """Each bucket's log ratio of trusted to raw probability.

    ``trusted`` holds the ids of trusted documents. All of their text counts, as all raw text does. Up to
    ``SENT_IDS`` ids go to the documents; beyond that, both sides meet by id, with bucket numbers in place of texts.
    """
    known = write_through(trusted.select(id_col).distinct().withColumn("_trusted", F.lit(1)), "trusted-ids")
    hashes = F.transform(words(F.col(text)), lambda w: F.xxhash64(w))
    grams = docs.select(id_col, hashes.alias("_hashes")).select(id_col, ngram_buckets(F.col("_hashes"), buckets).cast("array<int>").alias("_grams"))
    flagged = grams.join(F.broadcast(known) if known.count() <= SENT_IDS else known, id_col, "left")
    counts = (flagged.select("_trusted", F.explode("_grams").alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("trusted")))
    every = counts.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(write_through(counts, "bucket-counts"), "bucket", "left").fillna(0)
    rows = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "trusted", "raw"))).alias("c"), F.sum("trusted").alias("t"), F.sum("raw").alias("r"))

    def log_share(n: Column, total: str) -> Column:
        return F.log((n + smoothing) / (F.col(total) + smoothing * buckets))

    return rows.select(F.transform("c", lambda x: log_share(x["trusted"], "t") - log_share(x["raw"], "r")).alias("w")).first().w


def quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = -0.08, buckets: int = 10_000, id_col: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: the id, its text statistics, ``base_failed``, ``score`` and ``kept``.

    Texts with under 20 words, or with over 30 % of them in repeated windows, fail at once, null and
    empty ones among them. The others are kept if their score is at least ``min_score``.
    """
    # As text the weights become one constant of the plan.
    weights = F.from_json(F.lit(json.dumps(bucket_weights(docs, trusted, buckets, id_col, text))), "array<double>")
    stats = text_statistics(docs.select(id_col, text), text)
    grams = ngram_buckets(F.col("_hashes"), buckets)
    total = let(weights, lambda w: F.aggregate(grams, F.lit(0.0), lambda a, g: a + w[g.cast("int")]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed)
            .withColumn("score", F.coalesce(F.try_divide(total, 2 * F.col("n_words")), F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"))
