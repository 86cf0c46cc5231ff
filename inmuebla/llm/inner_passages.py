"""Passages that documents share in the middle of text that otherwise differs.

A paragraph that holds a copied passage among its own words resembles no other paragraph. So text is
compared here in windows that its content picks: among all windows of half a passage that lie within
``min_words`` consecutive words, the one with the least hash. Wherever the same ``min_words`` words
stand, the same window is picked, so every shared passage of that length has a window in common. Windows
that several documents hold, with enough of the words around them, are then joined to stretches. Only hashes and places are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from inmuebla.llm.order import SENT_IDS
from inmuebla.llm.words import spaced_words
from inmuebla.session import write_through

#: An odd factor and its inverse modulo 2^64, for sums that slide over word hashes.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """From the hashes of words, a hash of every ``size`` consecutive ones that depends on these only."""
    n = len(words)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(FACTOR, n))])
    mixed = (sums[size:] - sums[:-size]) * _powers(INVERSE, n - size + 1)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(FACTOR)


def surroundings(words: np.ndarray, at: np.ndarray, min_words: int) -> np.ndarray:
    """Short hashes of the longer windows around each picked one, one column for each shift; 0 beyond the text.

    Any ``min_words`` words around a picked window hold one of its longer windows, which have nine
    tenths of that length.
    """
    step = max(1, min_words // 10)
    longer = (window_hashes(words, min_words - step) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    starts = at[:, None] - np.arange(0, min_words - min_words // 2, step)
    return np.where((starts >= 0) & (starts < len(longer)), longer[np.clip(starts, 0, len(longer) - 1)], 0)


def picked_windows(text: bytes | None, min_words: int = 50) -> tuple[np.ndarray, ...]:
    """The picked windows: number of the first word, start and end in code points, signed hash, surroundings.

    A window that the text repeats is picked at each place, with the surroundings it has there. Where
    a few words are repeated on and on, places a quarter of a passage apart are enough.
    """
    split, size = spaced_words(text), min_words // 2
    if len(split) < min_words:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros((0, 0), np.int32))
    words = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    hashes = window_hashes(words, size)
    reach = np.lib.stride_tricks.sliding_window_view(hashes, min_words - size + 1)
    at = np.unique(reach.argmin(1) + np.arange(len(reach)))
    again = np.diff(hashes[at], prepend=hashes[at[:1]] ^ np.uint64(1)) == 0
    part = (at - np.maximum.accumulate(np.where(again, 0, at))) // (size // 2)
    at = at[~again | (np.diff(part, prepend=0) != 0)]
    chars = np.frombuffer(text, np.uint8)
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    places = np.concatenate([np.zeros(1, np.int64), np.cumsum((chars & 0xC0) != 0x80)])[edges]
    return at, places[2 * at], places[2 * (at + size) - 1], hashes[at].view(np.int64), surroundings(words, at, min_words)


def _scan(min_words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [picked_windows(text.as_py(), min_words) for text in batch["text"]]
            if any(len(f[0]) for f in found):
                document = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                *columns, around = zip(*found)
                around = np.concatenate([a for a in around if len(a)])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(around) + 1) * around.shape[1], pa.int32()), pa.array(around.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(document), batch["id"].take(document), *[pa.array(np.concatenate(c)) for c in columns], lists],
                    ["row", "id", "at", "start", "end", "hash", "around"])

    return scan


def inner_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per stretch of a document that other documents hold word for word, letter case aside.

    Columns: the id, ``start`` and ``end`` in code points, ``passage_id`` (one for each set of documents
    that share text), ``n_documents`` and ``removed``: false only in the document with the smallest id.
    Every shared passage of ``min_words`` words or more is found, less up to half of ``min_words`` at
    either end; none under nine tenths of that length is. Null, empty and short texts have
    none; documents that share an id count as one.
    """
    kind = docs.schema[id_col].dataType
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"))
    windows = write_through(source.mapInArrow(_scan(min_words), f"row long, id {kind.simpleString()}, at long, start long, end long, hash long, around array<int>")
                            .withColumn("holder", F.xxhash64("id")), "picked-windows", "zstd")
    recurring = write_through(windows.groupBy("hash").agg(F.min("holder").alias("_low"), F.max("holder").alias("_high"))
                              .where("_low < _high").select("hash"), "recurring-windows")
    # Up to a stated size the hashes go to the windows; beyond it both sides are shuffled.
    sent = F.broadcast(recurring) if recurring.count() <= SENT_IDS else recurring
    shared = write_through(windows.join(sent, "hash", "left_semi"), "shared-windows")
    # A shared window counts if more than it is shared: one of the longer windows around it.
    longer = shared.select("row", "at", "hash", "holder", F.posexplode("around").alias("shift", "longer")).where("longer != 0")
    keys = ["hash", "shift", "longer"]
    confirmed = longer.groupBy(*keys).agg(F.min("holder").alias("_low"), F.max("holder").alias("_high")).where("_low < _high").select(*keys)
    shared = write_through(shared.drop("around").join(longer.join(confirmed, keys, "left_semi").select("row", "at").distinct(), ["row", "at"]),
                           "confirmed-windows")
    holders = (shared.groupBy("hash", "holder").agg(F.min("id").alias("id")).groupBy("hash")
               .agg(F.bit_xor("holder").alias("passage_id"), F.count(F.lit(1)).alias("n_documents"), F.min("id").alias("first")))
    ahead = Window.partitionBy("row").orderBy("at")
    goes_on = (F.lag("passage_id").over(ahead) == F.col("passage_id")) & (F.col("at") - F.lag("at").over(ahead) <= min_words - min_words // 2 + 1)
    stretches = (shared.join(holders, "hash").withColumn("_new", F.when(goes_on, 0).otherwise(1))
                 .withColumn("stretch", F.sum("_new").over(ahead))
                 .groupBy("row", "stretch", "id", "passage_id", "n_documents", "first").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return stretches.select(F.col("id").alias(id_col), "start", "end", "passage_id", "n_documents",
                            (~F.col("id").eqNullSafe(F.col("first"))).alias("removed"))
