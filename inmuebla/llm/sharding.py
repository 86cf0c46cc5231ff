"""Output shards of even size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Labels start at random. In each round a group looks for the
shard with most of its bytes among those with room left, and its documents elsewhere move there as
far as the room goes: where more want in than fit, a hash decides. Since all members of a group are
linked to each other, counts per (group, shard) carry everything a round needs, and a group with a
third of all rows costs 24 rows. Small documents without links move last and even out the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.llm.order import BLOCK_ROWS, hashed, running_total
from inmuebla.session import write_through


def _loads(rows: DataFrame, shards: int, capacity: float) -> list[float]:
    """Free bytes of every shard."""
    used = {r.shard: r.bytes for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [max(0.0, capacity - used.get(s, 0)) for s in range(shards)]


def _by_shard(values: list[float], shard: Column | str) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])[F.col(shard) if isinstance(shard, str) else shard]


def _apart(copy: Column, id_col: str) -> Column:
    """A hashed place for each copy of a row: the first three bits differ between eight copies in turn."""
    place = hashed(F.lit("shard"), id_col, F.shiftright(copy, 3))
    for bit in range(3):
        place = place.bitwiseXOR(F.shiftleft(F.shiftright(copy, bit).bitwiseAND(F.lit(1).cast("long")), 62 - bit))
    return place


def propagate(linked: DataFrame, shards: int, capacity: float, rounds: int) -> DataFrame:
    """Move rows (``group``, ``size``, ``place``, ``rank``, ``shard``) towards their groups' shards."""
    for turn in range(rounds):
        free = _loads(linked, shards, capacity)
        cells = linked.groupBy("group", "shard").agg(F.sum("size").alias("bytes"))
        room = _by_shard(free, "shard") > capacity / 100
        best = F.max(F.when(room, F.struct("bytes", F.col("shard").alias("to")))).over(Window.partitionBy("group"))
        moves = (cells.withColumn("_best", best).where(F.col("_best").isNotNull() & (F.col("shard") != F.col("_best.to"))
                                                      & (F.col("bytes") <= F.col("_best.bytes")))
                 .select("group", "shard", F.col("_best.to").alias("to"), "bytes"))
        moves = write_through(moves, "moves")
        asked = {r.to: r.bytes for r in moves.groupBy("to").agg(F.sum("bytes").alias("bytes")).collect()}
        if not asked:
            break
        accepted = _by_shard([min(1.0, free[s] / asked[s]) if s in asked else 0.0 for s in range(shards)], "to")
        linked = write_through(
            linked.join(moves.drop("bytes"), ["group", "shard"], "left")
            .withColumn("shard", F.when(F.col("to").isNotNull() & (hashed("rank", F.lit(turn)) / F.lit(2.0**63) < accepted), F.col("to"))
                        .otherwise(F.col("shard"))).drop("to"), "labels")
    return linked


def assign_shards(docs: DataFrame, shards: int = 24, rounds: int = 8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot``.

    Shards differ in bytes by about one document. ``slot`` counts from 0 without gaps in each
    shard. Null texts are linked to each other and have no bytes of text; repeated rows are linked
    documents, and up to eight copies of a row lie at least about an eighth of the shard apart, so
    that training doesn't meet them in a row; an empty table gives an empty one.
    """
    body = F.col(text)
    facts = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(body), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(body), F.lit(0)).alias("text_crc32"), F.xxhash64(F.coalesce(body, F.lit("")), body.isNull()).alias("group"))
    copies = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n")).select(*facts.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("copy"))
    rows = write_through(copies.withColumn("place", _apart(F.col("copy"), "id")).drop("copy"), "sharded-documents")
    every = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.coalesce(F.avg("size"), F.lit(0)).alias("mean")).first()
    capacity = every.bytes / shards
    groups = write_through(rows.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "groups")
    start = F.pmod("place", F.lit(shards)).cast("int")
    # Small groups are ranked, and so moved, as a whole; large ones document by document. Ranks of
    # linked documents lie in the lower half, so that these keep their places first.
    rank = F.when(F.col("members") > BLOCK_ROWS // 10, F.col("place")).otherwise(hashed("group"))
    linked = rows.join(groups, "group").withColumn("rank", F.shiftright(rank, 1)).drop("members").withColumn("shard", start)
    single = rows.join(groups, "group", "left_anti").withColumn("rank", F.shiftright("place", 1) + F.lit(2**62))
    # Unlinked documents above twice the mean size stay where they start; the small ones even out the rest.
    large = single.where(F.col("size") > 2 * every.mean).withColumn("shard", start)
    room = capacity - (large.agg(F.sum("size")).first()[0] or 0) / shards
    linked = propagate(write_through(linked, "labels"), shards, room, rounds).unionByName(large)
    # What a shard holds beyond its capacity joins the unlinked documents, which fill what is free.
    held = write_through(running_total(write_through(linked, "placed-first"), ["shard"], "rank", F.col("size"), "_ahead", ["place"]), "held")
    fits = F.col("_ahead") + F.col("size") / 2 <= capacity
    kept = held.where(fits).drop("_ahead")
    free = _loads(kept, shards, capacity)
    edges = [sum(free[: s + 1]) for s in range(shards - 1)]
    small = single.where(F.col("size") <= 2 * every.mean)
    pool = write_through(held.where(~fits).drop("_ahead", "shard").unionByName(small).withColumn("_all", F.lit(0)), "pool")
    middle = F.col("_ahead") + F.col("size") / 2
    filled = (running_total(pool, ["_all"], "rank", F.col("size"), "_ahead", ["place"])
              .withColumn("shard", sum((F.when(middle >= e, 1).otherwise(0) for e in edges), F.lit(0))).drop("_all", "_ahead"))
    placed = write_through(kept.unionByName(filled), "placed")
    return (running_total(placed, ["shard"], "place", F.lit(1), "slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))
