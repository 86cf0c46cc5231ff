"""A Merkle manifest: one hash that fixes a whole dataset, and a short proof for each of its rows.

Each row becomes a leaf, the SHA-256 of its fields. Within a group (say a source) the leaves follow
by id, and every 16 consecutive nodes of a level, or fewer at its end, are hashed to one of the next
level until a single node, the subroot, remains. The subroots give the root in the same way.

Hashes have a fixed width, so a level is kept as one string of concatenated hashes: the parent of a
run is the hash of a substring, and the siblings in a proof are the substrings beside a node. No
task holds a whole level. Aligned blocks of 256 nodes climb two levels at once, and the tops of the
blocks are the nodes of the next pass. Proofs are put together on the way back. Texts are hashed
where they are read and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla.operators.ranking import with_positions
from inmuebla.session import write_through

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Nodes under one parent, nodes in a block (two levels), and hexadecimal digits of a hash.
RUN, BLOCK, WIDTH = 16, 256, 64


def leaf_hash(*fields: Column | str) -> Column:
    """Hash of a row: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` for null."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level: the hash of every run of the concatenated ``level``."""
    runs = F.ceil(F.length(level) / (RUN * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1),
                                    lambda i: F.sha2(F.substring(level, i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after ``node`` (from 0) in its run of the concatenated ``level``."""
    own = F.pmod(node, F.lit(RUN))
    return F.struct(F.substring(level, (node - own) * WIDTH + 1, own * WIDTH).alias("left"),
                    F.substring(level, (node + 1) * WIDTH + 1, (RUN - 1 - own) * WIDTH).alias("right"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of every pass, until each group has one; its ``top`` is then the group's root.

    ``nodes`` has ``group``, ``pos`` (from 1), ``n`` (nodes of the group), ``hash`` and ``row``.
    """
    passes = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("pos", "hash", "row")))
        low, middle = F.col("low"), F.col("middle")
        blocks = (nodes.groupBy("group", "n", F.floor((F.col("pos") - 1) / BLOCK).alias("block")).agg(members.alias("members"))
                  .withColumn("low", F.array_join("members.hash", ""))
                  .withColumn("middle", F.when(F.col("n") > 1, _parents(low)).otherwise(low))
                  .withColumn("top", F.when(F.col("n") > RUN, _parents(middle)).otherwise(middle)))
        passes.append(write_through(blocks, "merkle-blocks"))
        if not passes[-1].agg(F.max("block")).first()[0]:
            return passes
        nodes = passes[-1].select("group", (F.col("block") + 1).alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                  F.col("top").alias("hash"), F.lit(None).cast("int").alias("row"))


def _descend(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf's ``hash``, ``row`` and ``proof``, and what ``roots`` says of its group.

    ``roots`` has ``group``, ``proof`` (from the group's root upwards) and further columns.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for turn, blocks in enumerate(reversed(passes)):
        node = (F.col("member.pos") - 1) % BLOCK
        # Levels that the group does not have leave no trace in the proof.
        own = F.when(F.col("n") > RUN, F.array(_siblings(F.col("low"), node), _siblings(F.col("middle"), F.floor(node / RUN))))
        own = own.when(F.col("n") > 1, F.array(_siblings(F.col("low"), node))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        members = blocks.join(above, ["group", "block"]).withColumn("member", F.explode("members"))
        members = members.withColumn("proof", F.concat(own, "proof")).withColumn("block", F.col("member.pos") - 1)
        above = members.select(*above.columns, *(["member.hash", "member.row"] if turn == len(passes) - 1 else []))
    return above.drop("block")


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group: str = "source",
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: the id, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``proof`` lists the siblings on the way from the leaf to the root, lowest level first, as the
    concatenated hashes ``left`` and ``right`` of the node; a level in which the node is alone has two
    empty strings. Groups follow in the order of their UTF-8 bytes, the null group first. Null ids come
    first; rows with one id follow by their hashes, so equal rows are leaves of their own that can
    stand for each other. Texts of any length count whole. An empty table has no manifest rows.
    """
    # A null group is the empty string here, and every other name starts with a sign.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("group"), F.col(id_col).alias("id"), leaf_hash(*fields).alias("hash"),
                         F.struct(F.col(id_col), *keep).alias("row"))
    passes = _climb(with_positions(leaves, ["id", "hash"], ["group"], total_col="n", few_groups=False))
    subroots = passes[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("hash"))
    subroots = with_positions(subroots, ["name"], ["group"], total_col="n").withColumn("row", F.col("name"))
    upper = _climb(subroots)
    root = upper[-1].select("group", F.array().cast("array<struct<left:string,right:string>>").alias("proof"), F.col("top").alias("root"))
    groups = _descend(upper, root).select(F.col("row").alias("group"), "proof", F.col("hash").alias("subroot"), "root")
    return _descend(passes, groups).select("row.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root only if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_hash(proof: Column | str = "proof") -> Column:
    """Hash of all siblings of a proof, from left to right and from the lowest level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
