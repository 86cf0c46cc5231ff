"""Mixing sources to target weights.

Every source gets a target number of words. Whole passes over the source serve the full part of
``target / size``; the rest comes from the first documents in a hashed order, up to a hash bound
that is found from per-bucket sums, so deciding on a document needs only its own row and a table
with one row per source.

To place the mixture, each pass over a source is cut into blocks of about equal size. A splitting
tree deals the blocks to output shards: at each node the blocks of all sources are permuted and
cut in proportion to the shards on either side, so what a side gets of each source is a
multivariate hypergeometric draw from exact quotas. Each shard then holds disjoint permuted
blocks and orders its rows by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.llm.order import hashed
from inmuebla.session import write_through

#: White-space separated words.
WORD = r"[^\x20\x09-\x0D]+"

#: A hashed order is summed in 2^16 buckets before the bucket with the bound is read row by row.
BUCKET_BITS = 16


def word_count(text: Column | str) -> Column:
    """Words of a whole text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0,
                   max_repeat: float = 3.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target`` in words.

    Sources in code-point order, null last, take ``weights`` in turn. Targets are proportional to
    them and add up to ``share`` of all words, but stop at ``max_repeat`` times the source's size;
    what that leaves over is shared again by weight until no target is above its limit.
    ``sizes`` has ``source`` and ``size``.
    """
    alphabetical = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(alphabetical) - 1, F.lit(len(weights)))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
              .withColumn("_limit", F.lit(float(max_repeat)) * F.col("source_size")))
    # Sources reach their limits in this order. The level is the target per unit of weight if all
    # before a source stop at their limits; it is largest where the first source stays below.
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - stopped) / open_weight
    return (totals.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", "weight", F.least("_limit", F.col("weight") * F.col("_level")).alias("target")))


def _partial_pass(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, ``bound``: documents placed up to it make up the part of a pass that the target needs."""
    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    quota = F.col("target") - F.floor(F.col("target") / F.greatest("source_size", F.lit(1))) * F.col("source_size")
    wanted = targets.select(F.col("source").alias("_source"), quota.alias("_quota"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    ahead = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_sum"))
    edge = (sums.withColumn("_before", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).join(wanted, same)
            .where((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_sum") >= F.col("_quota")))
            .select("_source", "_bucket", "_before", "_quota"))
    inside = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sizes.join(edge, same & (bucket == F.col("_bucket")))
            .withColumn("_upto", F.col("_before") + F.sum("size").over(inside))
            # A document counts if more than half of it lies below the quota.
            .where(F.col("_upto") - F.col("size") / 2 <= F.col("_quota"))
            .groupBy("source").agg(F.max("place").alias("_last")))
    bounds = edge.join(last, F.col("_source").eqNullSafe(F.col("source")), "left")
    return bounds.select("_source", F.coalesce("_last", F.shiftleft("_bucket", 63 - BUCKET_BITS) - 1).alias("bound"))


def _whole_passes() -> Column:
    return F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")


def _block(place: Column, blocks: Column) -> Column:
    """The block of a pass, from 0, that holds a place in the hashed order."""
    return F.least(F.floor(place / F.lit(2.0**63) * blocks).cast("int"), blocks - 1)


def shard_blocks(sources: DataFrame, shards: int, blocks: int, seed: int = 11) -> DataFrame:
    """Deal each source's blocks to ``shards``: ``source``, ``blocks`` per pass, ``dealt`` (shard of each block).

    ``sources`` has ``source``, ``source_size``, ``target`` and the ``bound`` of the last, partial pass
    (-1 without one), of which only the blocks up to the bound are dealt. All passes have about
    ``blocks`` blocks together, whatever the data size, so the tree works on a small table.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_pass = F.greatest(F.lit(1), F.round(blocks * F.col("source_size") / F.greatest(F.lit(1), F.sum("target").over(everything)))).cast("int")
    last_pass = F.when(F.col("bound") < 0, 0).otherwise(_block(F.col("bound"), F.col("blocks")) + 1)
    deck = (sources.select("source", per_pass.alias("blocks"), _whole_passes().alias("_passes"), "bound")
            .withColumn("_used", F.greatest(F.lit(1), F.col("blocks") * F.col("_passes") + last_pass))
            .select("source", "blocks", F.explode(F.sequence(F.lit(0), F.col("_used") - 1)).alias("block"))
            .withColumn("_low", F.lit(0)).withColumn("_high", F.lit(shards)))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("_low", "_high")
        rank = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), "source", "block"))
        middle = F.floor((F.col("_low") + F.col("_high")) / 2)
        quota = F.count(F.lit(1)).over(node) * (middle - F.col("_low")) / (F.col("_high") - F.col("_low"))
        left = (F.col("_high") - F.col("_low") > 1) & (rank <= F.round(quota))
        deck = (deck.withColumn("_left", left).withColumn("_middle", middle)
                .withColumn("_next", F.when(F.col("_high") - F.col("_low") == 1, F.struct("_low", "_high"))
                            .when(F.col("_left"), F.struct("_low", F.col("_middle").cast("int").alias("_high")))
                            .otherwise(F.struct(F.col("_middle").cast("int").alias("_low"), "_high")))
                .select("source", "blocks", "block", "_next._low", "_next._high"))
    return (deck.groupBy("source", "blocks").agg(F.array_sort(F.collect_list(F.struct("block", "_low"))).alias("_dealt"))
            .select("source", "blocks", F.col("_dealt._low").alias("dealt")))


def mixture_plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_repeat: float = 3.0,
                 shards: int = 16, blocks: int = 16_384, id_col: str = "doc_id", text: str = "text",
                 source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sizes table (``id``, ``source``, ``size``, ``place``) and one plan row per source.

    The plan holds ``source_size``, ``target``, whole ``passes``, the hash ``bound`` of the last,
    partial pass, and the shards that the blocks of each pass go to.
    """
    sizes = write_through(docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                                      hashed(id_col).alias("place")), "document-sizes")
    targets = write_through(source_targets(sizes, weights, share, max_repeat), "source-targets")
    bounded = (targets.join(_partial_pass(sizes, targets), F.col("source").eqNullSafe(F.col("_source")), "left")
               .select(*targets.columns, F.coalesce("bound", F.lit(-1)).alias("bound")))
    bounded = write_through(bounded, "source-bounds")
    dealt = shard_blocks(bounded, shards, blocks).withColumnRenamed("source", "_dealt_source")
    plan = (bounded.join(dealt, F.col("source").eqNullSafe(F.col("_dealt_source")))
            .select(F.col("source").alias("_source"), "source_size", "target", _whole_passes().alias("_passes"),
                    F.col("bound").alias("_bound"), F.col("blocks").alias("_blocks"), F.col("dealt").alias("_dealt")))
    return sizes, write_through(plan, "mixture-plan")


def _with_copies(rows: DataFrame, plan: DataFrame, source: Column, size: Column, place: Column) -> DataFrame:
    """Join the plan and add ``copies``: the output shard of each time the mixture takes the row."""
    extra = F.when(place <= F.col("_bound"), 1).otherwise(0)
    times = F.when(size > 0, F.col("_passes") + extra).otherwise(0)
    block = _block(place, F.col("_blocks"))
    every = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), lambda i: F.col("_dealt")[i * F.col("_blocks") + block]))
    return (rows.join(plan, source.eqNullSafe(F.col("_source"))).withColumn("copies", F.coalesce(every, F.array().cast("array<int>")))
            .drop("_source", "_passes", "_bound", "_blocks", "_dealt"))


def mixture_counts(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``id``, ``size``, its source's ``source_size`` and ``target``, ``taken`` words, ``copies``.

    Null texts and texts without words have size 0 and are not taken; rows without a source form
    the last source; rows that share an id are taken or left together.
    """
    sizes, plan = mixture_plan(docs, **options)
    out = _with_copies(sizes, plan, F.col("source"), F.col("size"), F.col("place"))
    return out.select("id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", pieces: int = 256, **options) -> DataFrame:
    """The mixture itself: each document as often as it is taken, with its columns and ``mix_shard``.

    A hash deals each shard's rows into ``pieces``, so that no task holds a whole shard, and orders
    them within each. A column that is already called ``mix_shard`` is replaced.
    """
    _, plan = mixture_plan(docs, id_col=id_col, text=text, source=source, **options)
    packed = docs.drop("mix_shard").select(F.struct("*").alias("document"))
    body, place = F.col(f"document.{text}"), hashed(f"document.{id_col}")
    taken = _with_copies(packed, plan, F.col(f"document.{source}"), word_count(body), place)
    copies = taken.select("document", F.posexplode("copies").alias("copy", "mix_shard"))
    order = hashed(F.lit("order"), "copy", f"document.{id_col}")
    dealt = copies.repartition("mix_shard", F.pmod(order, F.lit(pieces)))
    return dealt.sortWithinPartitions("mix_shard", order).select("document.*", "mix_shard")
