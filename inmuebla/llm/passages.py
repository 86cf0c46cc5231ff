"""Paragraphs that documents repeat, exactly or with small changes.

Paragraphs are lines of at least ``min_words`` words, and groups of shorter ones that follow each other.
The words at the start of the lines tell where a group begins, so that the same lines are grouped alike in
another text. Each distinct one gets a MinHash signature over
its five-word shingles, cut into bands so short that a pair at the wanted similarity shares one
almost surely. Paragraphs that collide in a band form clusters of candidates. Inside a cluster the
exact Jaccard similarity of shingle sets decides on links, and the components of these links are the
groups of which one paragraph stays. Exact copies are counted once before any of this, and large
clusters are compared block by block, so no task ever holds a whole one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest, xxh128_digest

from inmuebla.llm.inner_passages import window_hashes
from inmuebla.llm.order import meeting_blocks
from inmuebla.llm.words import spaced_words
from inmuebla.operators.components import connected_components
from inmuebla.session import write_through

#: Pairs at similarity 0.8 share at least one of 14 bands of 4 values with probability 0.9994.
BANDS, BAND_ROWS = 14, 4

#: Distinct paragraphs compared with each other at once.
CLUSTER_ROWS = 2_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**63, (BANDS * BAND_ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, (BANDS * BAND_ROWS, 1), np.uint64)


def shingles(words: list[bytes], size: int = 5) -> np.ndarray:
    """Hashes of all word shingles, repeats included; fewer words form one shingle."""
    return window_hashes(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), min(size, len(words)))


def bands(hashes: np.ndarray) -> list[int]:
    """One signed key for each band of the MinHash signature."""
    least = (hashes * _FACTORS + _OFFSETS).min(1).reshape(BANDS, BAND_ROWS)
    return [xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63 for i, band in enumerate(least)]


def paragraphs(text: str, min_words: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """Number of the first line, start and end in code points, and words of each paragraph."""
    def joined(run: list) -> Iterator[tuple[int, int, int, list[bytes]]]:
        keys, group, size = [xxh3_64_intdigest(b" ".join(line[3][:3])) for line in run], [], 0
        for i, line in enumerate(run):
            begins = keys[i] < min(keys[max(0, i - 1):i] + keys[i + 1:i + 2], default=0)
            if begins and size >= min_words:
                yield group[0][0], group[0][1], group[-1][2], [w for part in group for w in part[3]]
                group, size = [], 0
            group.append(line)
            size += len(line[3])
        if size >= min_words:
            yield group[0][0], group[0][1], group[-1][2], [w for part in group for w in part[3]]

    at, run = 0, []
    for place, line in enumerate(text.split("\n")):
        words = spaced_words(line.encode())
        if 0 < len(words) < min_words:
            run.append((place, at, at + len(line), words))
        else:
            yield from joined(run)
            run = []
            if words:
                yield place, at, at + len(line), words
        at += len(line) + 1
    yield from joined(run)


def _split(min_words: int, id_type: pa.DataType):
    """The long paragraphs of each document with their place, span in code points, digest and bands."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                for place, start, end, words in paragraphs(text, min_words):
                    rows.append((id_, place, start, end, xxh128_digest(b" ".join(words)), bands(shingles(words)), text[start:end]))
            types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.string()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["id", "place", "start", "end", "digest", "bands", "line"])

    return split


def _similar(similarity: float):
    """Links that connect all paragraphs of one group with exactly verified similarity."""
    def connect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        nodes = group["node"].to_numpy()
        sets = [np.unique(shingles(spaced_words(line.encode()))) for line in group["line"]]
        sizes, holders = np.array([len(s) for s in sets]), defaultdict(list)
        for i, own in enumerate(sets):
            for h in own.tolist():
                holders[h].append(i)
        holders = {h: np.array(rows) for h, rows in holders.items()}
        left, a, b = np.ones(len(nodes), bool), [], []
        for start in range(len(nodes)):
            queue = [start] if left[start] else []
            left[start] = False
            while queue:
                at = queue.pop()
                shared = np.bincount(np.concatenate([holders[h] for h in sets[at].tolist()]), minlength=len(nodes))
                near = np.flatnonzero(left & (shared >= similarity * (sizes + sizes[at] - shared)))
                left[near] = False
                a += [nodes[at]] * len(near)
                b += nodes[near].tolist()
                queue += near.tolist()
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return connect


def _groups(links: DataFrame) -> DataFrame:
    """Components of pairs ``(a, b)`` as ``node``, ``group_id``."""
    both = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("key")), F.struct(F.col("b").alias("node"), F.col("a").alias("key"))))
    return connected_components(links.select(both.alias("e")).select("e.*"), "node", "key")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per paragraph that at least two documents hold, exactly or nearly.

    Columns: the id, ``place`` (number of its first line, from 0), ``start`` and ``end`` in code points,
    ``passage_id``, ``n_documents`` and ``removed``: false only for the first copy, by id and place.
    Null and empty texts have no paragraphs; documents that share an id count as one.
    """
    kind = docs.schema[id_col].dataType
    rows = write_through(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _split(min_words, to_arrow_type(kind)),
        f"id {kind.simpleString()}, place int, start long, end long, digest binary, bands array<long>, line string"), "paragraphs", "zstd")
    distinct = write_through(rows.groupBy("digest").agg(F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()),
                             "distinct-paragraphs")
    keys = distinct.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low < _high").select("key")
    clusters = connected_components(keys.join(shared, "key"), "node", "key").withColumnRenamed("group_id", "cluster")
    members = write_through(clusters.join(distinct.select("node", "digest"), "node"), "candidates")
    lines = rows.select("digest", "line").join(members, "digest").groupBy("node", "cluster").agg(F.first("line").alias("line"))
    compared = meeting_blocks(write_through(lines, "candidate-lines"), ["cluster"], "node", CLUSTER_ROWS)
    links = write_through(compared.groupBy("cluster", "_low", "_high").applyInPandas(_similar(similarity), "a long, b long"), "similar")
    passage = F.coalesce("group_id", "node")
    named = distinct.select("digest", "node").join(_groups(links), "node", "left").select("digest", passage.alias("passage_id"))
    placed = write_through(rows.select("id", "place", "start", "end", "digest").join(named, "digest").drop("digest"), "passages")
    counts = (placed.select("passage_id", "id").distinct().groupBy("passage_id").agg(F.count(F.lit(1)).alias("n_documents")).where("n_documents > 1"))
    first = placed.groupBy("passage_id").agg(F.min(F.struct("id", "place")).alias("_first"))
    return (placed.join(counts.join(first, "passage_id"), "passage_id")
            .select(F.col("id").alias(id_col), "place", "start", "end", "passage_id", "n_documents",
                    (~F.struct("id", "place").eqNullSafe(F.col("_first"))).alias("removed")))
