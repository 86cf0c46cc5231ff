"""Follow "next" links from their first items, by pointer doubling.

After n rounds every chain is known up to its first 2^n items, and every item knows the one that
lies 2^n steps ahead. A round joins the known parts with those jumps, which doubles them, so rounds
grow with the logarithm of the longest chain. Rows hold one item each, not a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmuebla.session import write_through


def ordered_chains(links: DataFrame, item: str, following: str) -> DataFrame:
    """One row per chain and item: ``start``, ``place`` (from 1) and the item.

    ``links`` has one row per item with the item that follows, or null. Chains start at the items that
    follow no other one. A chain ends where the next item is null, has no row, or is already in the
    chain. Items of a loop that nothing leads to are in no chain.
    """
    links = write_through(links.select(F.col(item).alias("at"), F.col(following).alias("to")), "links")
    starts = links.join(links.select(F.col("to").alias("at")), "at", "left_anti")
    known = write_through(starts.select(F.col("at").alias("start"), F.lit(1).cast("long").alias("place"), "at"), "chains")
    jumps = write_through(links.where(F.col("to").isNotNull()).join(links.select(F.col("at").alias("to")), "to", "left_semi").select("at", "to"), "jumps")
    length, n = 1, known.count()
    while True:
        ahead = known.join(jumps, "at").select("start", (F.col("place") + length).alias("place"), F.col("to").alias("at"))
        # An item that a loop reaches again keeps its first place.
        known = write_through(known.unionByName(ahead).groupBy("start", "at").agg(F.min("place").alias("place")), "chains")
        grown = known.count()
        if grown == n:
            return known.select("start", "place", F.col("at").alias(item))
        n, length = grown, 2 * length
        jumps = write_through(jumps.join(jumps.select(F.col("at").alias("to"), F.col("to").alias("_to")), "to").select("at", F.col("_to").alias("to")), "jumps")
