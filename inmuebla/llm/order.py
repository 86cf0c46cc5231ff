"""Positions and running totals in a hashed order, and bounded groups, without one large task.

A window over a whole source, shard or bucket would put a hot one into a single task. Here rows
are ordered by a 63-bit hash whose leading bits name a block: totals per block are summed first
(one small row each), and windows only run inside blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000


def hashed(*cols: Column | str) -> Column:
    """A hash from 0 to 2^63 - 1 that orders rows at random but alike in every run."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(2**63 - 1))


def block_bits(rows: int, block_rows: int = BLOCK_ROWS) -> int:
    """Leading hash bits that cut ``rows`` rows into blocks of about ``block_rows``."""
    return max(0, math.ceil(math.log2(max(1, rows) / block_rows)))


def running_total(df: DataFrame, groups: Sequence[str], place: str, value: Column, out: str,
                  ties: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group, by ``place``.

    ``df`` must be a stored table, since it is read three times; ``place`` comes from ``hashed``.
    Group columns must not be null. Rows tied on ``place`` and ``ties`` follow in no set order.
    """
    bits = block_bits(df.count())
    rows = df.withColumn("_block", F.shiftright(place, 63 - bits) if bits else F.lit(0).cast("long")).withColumn("_value", value)
    keys = [*groups, "_block"]
    sums = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    ahead = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(sums, keys).withColumn(out, F.col("_earlier") + F.col("_inside"))
            .drop("_block", "_value", "_earlier", "_inside"))


def meeting_blocks(df: DataFrame, keys: Sequence[str], row: str, block_rows: int) -> DataFrame:
    """Copy rows so that any two of one key meet in a group (keys, ``_low``, ``_high``) of bounded size.

    A key with at most ``block_rows`` rows keeps one group. A larger one is dealt into blocks by
    the hash of ``row``, with a group for each pair of blocks, so no group exceeds about twice
    ``block_rows`` rows however hot its key is.
    """
    counts = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int")
    return (df.join(counts, list(keys)).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


#: Ids sent to every task at most; as longs in a hash table, about 100 MB.
SENT_IDS = 2_000_000


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in the stored table ``ids``; rows without an id stay.

    Up to ``SENT_IDS`` ids go to the documents, so no text is shuffled; beyond that both sides are.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, id_col, "left_anti")
