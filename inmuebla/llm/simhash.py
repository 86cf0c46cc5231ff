"""Near-duplicate texts by 64-bit fingerprints of their word shingles.

Fingerprints at most ``max_bits`` apart agree in at least ``8 - max_bits`` of their eight bytes.
An inverted index over single bytes would have lists of a 256th of the corpus, so its terms are
small sets of byte positions with their values, chosen so that every pair that agrees often
enough shares a term. For each pair that meets, the shared positional bytes are counted, pairs
under the guaranteed number are dropped, and the rest are verified bit by bit. Only distinct
fingerprints enter the index, so exact copies never meet each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from inmuebla.llm.order import meeting_blocks, without_ids
from inmuebla.llm.words import spaced_words
from inmuebla.operators.components import connected_components
from inmuebla.session import write_through

SEED = 42
#: Distinct fingerprints under one index term from which the term is compared in blocks.
HOT_TERM = 2_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    Fewer words than a shingle has form one shingle; no words give zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a long; a null text counts as empty."""
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, column(F.col(text).cast("binary")))


def index_terms(max_bits: int) -> list[int]:
    """Byte masks of which every pair at most ``max_bits`` apart agrees on at least one."""
    agree = 8 - max_bits
    if agree < 1:
        raise ValueError("max_bits must be below 8, or no byte is sure to agree")
    open_sets = {frozenset(c) for c in combinations(range(8), agree)}
    chosen = []
    while open_sets:
        best = max(combinations(range(8), min(3, agree)), key=lambda c: sum(s.issuperset(c) for s in open_sets))
        open_sets = {s for s in open_sets if not s.issuperset(best)}
        mask = sum(0xFF << 8 * p for p in best)
        chosen.append(mask - 2**64 if mask >= 2**63 else mask)
    return chosen


def _linked(a: Column, b: Column, term: Column, masks: list[int], max_bits: int) -> Column:
    """True for a pair close enough, under the first of its shared terms only."""
    differ = a.bitwiseXOR(b)
    shared = sum((F.when(differ.bitwiseAND(F.lit(0xFF << 8 * p if p < 7 else -(1 << 56))) == 0, 1).otherwise(0)
                  for p in range(8)), F.lit(0))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return (a < b) & (shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits) & (term == first)


def _forest(max_bits: int):
    """Links that connect what is close within one group, at most one for each fingerprint."""
    def connect(group: pd.DataFrame) -> pd.DataFrame:
        found = np.unique(group["fingerprint"].to_numpy()).view(np.uint64)
        left, a, b = np.ones(len(found), bool), [], []
        for start in range(len(found)):
            queue = [start] if left[start] else []
            left[start] = False
            while queue:
                at = queue.pop()
                near = np.flatnonzero(left)
                near = near[np.bitwise_count(found[near] ^ found[at]) <= max_bits]
                left[near] = False
                a += [at] * len(near)
                b += near.tolist()
                queue += near.tolist()
        return pd.DataFrame({"a": found[a].view(np.int64), "b": found[b].view(np.int64)})

    return connect


def fingerprint_links(prints: DataFrame, max_bits: int = 4, hot_term: int = HOT_TERM) -> DataFrame:
    """Pairs ``(a, b)`` of distinct ``fingerprint`` values that connect all at most ``max_bits`` apart.

    Under ordinary index terms every close pair is returned once. Terms with more than ``hot_term``
    fingerprints return a spanning forest of their close pairs instead, found block by block.
    """
    masks = index_terms(max_bits)
    postings = write_through(prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("term"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(masks)])).alias("p")).select("p.term", "p.bytes", "fingerprint"), "postings")
    keys = ["term", "bytes"]
    hot = write_through(postings.groupBy(*keys).count().where(F.col("count") > hot_term).drop("count"), "hot-terms")
    a, b = postings.alias("a"), postings.alias("b")
    if hot.isEmpty():
        hot = None
    else:
        a = postings.join(hot, keys, "left_anti").alias("a")
    links = a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.bytes") == F.col("b.bytes"))
                   & _linked(F.col("a.fingerprint"), F.col("b.fingerprint"), F.col("a.term"), masks, max_bits)
                   ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    if hot is None:
        return links
    # A pair whose first shared term is hot is found there; under a later, ordinary term it is skipped.
    groups = meeting_blocks(postings.join(hot, keys), keys, "fingerprint", 10 * hot_term)
    forest = groups.groupBy(*keys, "_low", "_high").applyInPandas(_forest(max_bits), "a long, b long")
    return links.union(forest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    Fingerprints at most ``max_bits`` bits apart are linked; ``component_id`` is the smallest id
    reachable over links, the document's own included. Null and empty texts have fingerprint zero
    and are linked like any other; repeated rows stay repeated; an empty table gives an empty one.
    """
    prints = write_through(with_fingerprint(docs.select(id_col, text), text, shingle_words).select(id_col, "fingerprint"), "fingerprints")
    groups = write_through(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "distinct-fingerprints")
    links = fingerprint_links(groups, max_bits)
    # Each link's smaller fingerprint serves as the key that both of its ends share.
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("key")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("key")))).alias("e")).select("e.*")
    labels = connected_components(ends, "node", "key").withColumnRenamed("node", "fingerprint")
    linked = labels.join(groups, "fingerprint")
    least = linked.groupBy("group_id").agg(F.min("_first").alias("_least"))
    moved = linked.join(least, "group_id").select("fingerprint", "_least")
    named = write_through(groups.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("_least", "_first").alias("component_id")), "named-fingerprints")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents whose id is the smallest of their group, all columns kept.

    Rows that repeat a kept id stay, and so do rows without an id, which no group can name.
    """
    copies = near_duplicates(docs, id_col, text, **options).where(F.col(id_col) != F.col("component_id"))
    return without_ids(docs, write_through(copies.select(id_col), "copies"), id_col)
