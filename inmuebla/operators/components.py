"""Connected components of rows linked through shared keys, by iterated min-label joins.

The graph is bipartite: a row links to each of its keys, so two rows sharing a key are
neighbours. Each round gives every key the least label of its rows (a partially aggregated
``groupBy``, safe for a hot key), then every row the least label of its keys (a join and a
``groupBy``), and finally lets every row follow its label to that label's own label (pointer
jumping; both are nodes of the same component). Labels start as the row ids and only
decrease, so the loop ends when a round changes nothing; the final label is the least row id
of the component. Rounds grow with the component diameter at most, never with the data. Each
round's labels are written to the cluster's checkpoint folder and read back, which cuts the
lineage, keeps size estimates true to the data, and lets a lost executor restart from the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmuebla.session import write_through


def connected_components(links: DataFrame, node: str, key: str) -> DataFrame:
    """Return ``(node, group_id)`` for every node of ``links(node, key)``.

    ``group_id`` is the least node id of the component. Nodes with a single unshared key
    form components of one; the caller filters by size as it needs.
    """
    edges = write_through(links.select(F.col(node).alias("_node"), F.col(key).alias("_key")).distinct())
    labels = write_through(edges.select("_node").distinct().withColumn("_label", F.col("_node")))
    # A key of a single node links nothing; without such keys the rounds only touch linked nodes.
    several = edges.groupBy("_key").agg(F.min("_node").alias("_a"), F.max("_node").alias("_b")).where("_a < _b").select("_key")
    edges = write_through(edges.join(several, "_key", "left_semi"))
    alone = labels.join(edges, "_node", "left_anti")
    labels = write_through(labels.join(edges, "_node", "left_semi"))
    while True:
        key_min = (edges.join(labels, "_node").groupBy("_key").agg(F.min("_label").alias("_kl")))
        new = (edges.join(key_min, "_key").groupBy("_node").agg(F.min("_kl").alias("_new")))
        hop = labels.join(new, "_node").select("_node", "_label", F.least("_label", "_new").alias("_hop"))
        # Pointer jumping: a node's label is a node of the same component, so its label's label
        # may be smaller still; following it halves the remaining distance each round.
        ahead = hop.select(F.col("_node").alias("_via"), F.col("_hop").alias("_far"))
        step = (hop.join(ahead, hop["_hop"] == ahead["_via"], "left")
                .select("_node", F.least("_hop", F.coalesce("_far", "_hop")).alias("_new"), "_label")
                .select("_node", F.col("_new").alias("_label"), (F.col("_new") < F.col("_label")).alias("_changed")))
        step = write_through(step)
        changed = step.where(F.col("_changed")).limit(1).count()
        labels = step.drop("_changed")
        if changed == 0:
            break
    return labels.unionByName(alone).select(F.col("_node").alias(node), F.col("_label").alias("group_id"))
