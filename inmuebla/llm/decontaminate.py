"""Benchmark passages inside documents, found through a positional inverted index.

The index holds postings (document, position, term) of benchmark terms. For each window of a
benchmark item the rarest term over all documents is its anchor. Only postings within a window's
reach of an anchor are stored, and only where enough of them stand together for a match. That loses
no occurrence, since every occurrence contains its anchor and has all its words in the vocabulary. Anchor postings, shifted by the anchor's place in the item, give candidate alignments; the
shifted lists of the item's other terms are then intersected with them, which leaves exact phrases
and, below a full match, proximity matches.

Benchmark items are a stated query set. They are taken in blocks whose vocabulary has a bounded
size, one pass over the documents for each block, so what every task receives does not grow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.llm.order import without_ids
from inmuebla.llm.words import alnum_words
from inmuebla.session import write_through

#: Words of benchmark text whose terms are sent to the tasks at once.
BLOCK_WORDS = 2_000_000


def item_terms(items: DataFrame, id_col: str = "item_id", text: str = "text") -> DataFrame:
    """One row per word of each distinct item: ``item`` (row key), ``item_id``, ``place``, ``term``, ``n_item``."""
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode() for w in alnum_words(t)])

    stored = write_through(items.select(F.col(id_col).alias("item_id"), F.col(text).cast("binary").alias("_text")).distinct()
                           .select(F.monotonically_increasing_id().alias("item"), "item_id", words("_text").alias("_words")), "items")
    return stored.select("item", "item_id", F.size("_words").alias("n_item"), F.posexplode("_words").alias("place", "term"))


def _count_terms(terms: frozenset[bytes]):
    """Occurrences of each benchmark term, summed within a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["_text"]:
                found.update(filter(terms.__contains__, alnum_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([t.decode() for t in found], pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    return count


def _dense(places: list[int], need: int, window: int) -> list[int]:
    """The places that lie in some stretch of ``window`` words with at least ``need`` of them."""
    kept, done = [], 0
    for first, last in enumerate(range(need - 1, len(places))):
        if places[last] - places[first] < window:
            kept += places[max(done, first):last + 1]
            done = last + 1
    return kept


def _store_postings(terms: frozenset[bytes], anchors: frozenset[bytes], window: int, need: int):
    """One index row per document: its word count, and the postings that a match near an anchor can use."""
    kind = pa.list_(pa.struct({"position": pa.int32(), "term": pa.string()}))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, postings = [], []
            for text in batch["_text"]:
                words, near, done = alnum_words(text.as_py()), [], 0
                for at in (i for i, w in enumerate(words) if w in anchors):
                    start, end = max(done, at - window + 1), min(len(words), at + window)
                    near += [i for i, w in enumerate(islice(words, start, end), start) if w in terms]
                    done = max(done, end)
                counts.append(len(words))
                postings.append([{"position": i, "term": words[i].decode()} for i in _dense(near, need, window)])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(counts, pa.int64()), pa.array(postings, kind)],
                                             ["row", "id", "n_words", "postings"])

    return store


def _anchors(terms: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window of every item: ``item``, ``place``, ``term``."""
    known = terms.join(counts, "term", "left").withColumn("_rare", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    starts = known.withColumn("_least", F.min("_rare").over(ahead)).where(
        F.col("place") <= F.greatest(F.lit(0), F.col("n_item") - window))
    # An item with a term that no document has in one window cannot match there.
    return starts.where("_least.n > 0").select("item", "_least.place", "_least.term").distinct()


def phrase_matches(index: DataFrame, terms: DataFrame, anchors: DataFrame, window: int, near_words: int) -> DataFrame:
    """Windows of items found in documents: ``row``, ``item``, ``item_id``, ``start``, ``length``, ``exact``.

    ``exact`` windows hold every word at its place; the others hold at least ``near_words`` of them,
    the first word and the anchor among these.
    """
    postings = index.where(F.size("postings") > 0).select("row", F.explode("postings").alias("p")).select("row", "p.position", "p.term")
    shifts = (postings.join(anchors, "term").select("row", "item", (F.col("position") - F.col("place")).alias("shift")).distinct())
    wanted = shifts.join(terms, "item").withColumn("position", F.col("shift") + F.col("place"))
    found = wanted.join(postings, ["row", "position", "term"], "left_semi")
    ahead = Window.partitionBy("row", "item", "shift").orderBy("place").rangeBetween(0, window - 1)
    length = F.least(F.lit(window), "n_item")
    return (found.withColumn("_matched", F.count(F.lit(1)).over(ahead)).withColumn("length", length)
            .where((F.col("place") <= F.col("n_item") - F.col("length")) & (F.col("_matched") >= F.least(F.lit(near_words), "length")))
            .select("row", "item", "item_id", F.col("position").alias("start"), "length",
                    (F.col("_matched") == F.col("length")).alias("exact")))


def search(docs: DataFrame, items: DataFrame, window: int = 13, near_words: int | None = None, id_col: str = "doc_id",
           text: str = "text", block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Index ``docs`` and search every window of ``window`` consecutive words of ``items`` in them.

    Returns the document rows (``row``, ``id``, ``n_words``) and the matches of ``phrase_matches``,
    exact ones only unless ``near_words`` asks for proximity matches too. An item with fewer words
    is one window; an item or document without words matches nothing.
    """
    terms = write_through(item_terms(items), "item-terms")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).cast("binary").alias("_text"))
    blocks = max(1, -(-terms.count() // block_words))
    if blocks > 1:  # every pass must see the same row keys
        source = write_through(source, "numbered-documents")
    kind, rows, matches = dict(source.dtypes)["id"], None, None
    for block in range(blocks):
        own = terms.where(F.pmod("item", F.lit(blocks)) == block)
        # At most block_words terms and the words of one item: a query set of bounded size.
        vocabulary = frozenset(r.term.encode() for r in own.select("term").distinct().collect())
        counts = source.select("_text").mapInArrow(_count_terms(vocabulary), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        anchors = write_through(_anchors(own, counts, window), "anchors")
        rare = frozenset(r.term.encode() for r in anchors.select("term").distinct().collect())
        # No match has fewer terms than this: an exact one has all words of its window.
        need = min(near_words or window, own.agg(F.min("n_item")).first()[0] or window)
        index = write_through(source.mapInArrow(
            _store_postings(vocabulary, rare, window, need),
            f"row long, id {kind}, n_words long, postings array<struct<position int, term string>>"), "postings")
        found = write_through(phrase_matches(index, own, anchors, window, near_words or window), "matches")
        rows = rows or index.drop("postings")
        matches = matches.union(found) if matches else found
    return rows, matches


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, id_col: str = "doc_id",
                  text: str = "text", **options) -> DataFrame:
    """One row per document: how many of its words lie inside a benchmark window, and whose.

    Columns: the id, ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as strings, sorted) and
    ``contaminated``: at least ``min_percent`` percent of the words are hit. Null and empty texts have no words
    and are never contaminated; repeated document rows each get their row.
    """
    rows, matches = search(docs, items, window, id_col=id_col, text=text, **options)
    matches = matches.where("exact")
    spans = matches.select("row", "start", "length").distinct()
    hit = (spans.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
           .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (matches.select("row", F.col("item_id").cast("string").alias("item_id")).distinct()
             .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.join(hit, "row", "left").join(named, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
                    items_found.alias("items"), ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that are not contaminated, all columns kept; rows without an id stay."""
    dirty = contamination(docs, items, id_col=id_col, **options).where("contaminated").select(id_col)
    return without_ids(docs, write_through(dirty, "contaminated"), id_col)
