"""Connected components of large graphs by randomised contraction.

Each round every node picks, among itself and its neighbours, the node with the
smallest hash; the hash changes from round to round.  The picked nodes form a
smaller graph that is connected exactly where the old one was, so the rounds
grow with the logarithm of the number of nodes, whatever the length of the
longest chain, and the total work stays in proportion to the links.  There is
no limit on rounds: the loop ends when no link is left.

A node with very many links is reduced by partial aggregation before each
shuffle.  Each round is checkpointed to the shared checkpoint folder, which
cuts the lineage: after a lost executor, work resumes from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.session import checkpoint_root


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that a link joins to another node.

    ``component`` is the smallest node of the group.  Links from a node to
    itself and links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)
    one_way = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(F.col("a") != F.col("b"))
    edges = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    rounds: list[DataFrame] = []
    while True:
        edges = edges.checkpoint()
        if rounds and edges.isEmpty():
            break
        seed = F.lit(len(rounds))
        picked = (
            edges.groupBy("a")
            .agg(F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("node"))).alias("near"))
            .select(
                F.col("a").alias("node"),
                F.least("near", F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("node")))["node"].alias("pick"),
            )
            .checkpoint()
        )
        rounds.append(picked)
        edges = (
            edges.join(picked.toDF("a", "pick_a"), "a")
            .join(picked.toDF("b", "pick_b"), "b")
            .where(F.col("pick_a") != F.col("pick_b"))
            .select(F.col("pick_a").alias("a"), F.col("pick_b").alias("b"))
            .distinct()
        )
    # Follow the picks back from the smallest graph to the first one.
    labels = rounds.pop()
    while rounds:
        deeper = labels.toDF("pick", "deeper")
        labels = rounds.pop().join(deeper, "pick", "left").select("node", F.coalesce("deeper", "pick").alias("pick"))
    smallest = labels.groupBy("pick").agg(F.min("node").alias("component"))
    return labels.join(smallest, "pick").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component`` for nodes linked through shared keys.

    ``component`` is the smallest node of the group.  ``nodes`` has column
    ``node``; ``edges`` has ``node`` and ``key``.  Nodes without a key are
    their own component.  Each key links its nodes to its smallest node, so a
    key shared by a third of all nodes costs one link per node.
    """
    held = edges.select(node, key).where(F.col(key).isNotNull()).distinct()
    first = held.groupBy(key).agg(F.min(node).alias("_first"))
    labels = link_components(held.join(first, key), node, "_first").toDF(node, "_component")
    return (
        nodes.select(node)
        .distinct()
        .join(labels, node, "left")
        .select(node, F.coalesce("_component", node).alias("component"))
    )
