"""Clusters that keep apart what must not be together.

Links say which nodes may share a cluster and rejected pairs which must not.
Clusters grow from single nodes along links, as long as no rejected pair gets
inside.  In each round a hash deals clusters to heads and tails; a tail joins a
head that it is linked to, and of tails that reject each other only the first
joins.  About a quarter of the links go with every round, also where one node
has most of them.  A pair of clusters with a rejected pair between them never
gets rid of it, so once no other links are left, no merge was missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.operators.graph import connected_components
from catalink.session import cut_lineage


def _between(pairs: DataFrame) -> DataFrame:
    """Pairs of different clusters, the smaller one first."""
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    return pairs.withColumns({"src": low, "dst": high}).where("src <> dst")


def _merges(pairs: DataFrame) -> DataFrame | None:
    """Who joined whom (``tail, head``) until no link is left to follow.

    ``pairs`` has ``src, dst, confirmed, rejected``; a pair of clusters is
    rejected as soon as one pair between them is.
    """
    moves, turn = None, 0
    while True:
        pairs = cut_lineage(_between(pairs).groupBy("src", "dst").agg(
            F.bool_or("rejected").alias("rejected"), F.bool_or("confirmed").alias("confirmed")
        ))
        links = pairs.where("not rejected")
        left = links.agg(F.count(F.lit(1)), F.count_if("confirmed")).first()
        if not left[0]:
            return moves
        if left[1]:
            links = links.where("confirmed")

        def is_head(cluster: str, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), cluster) % 2 == 0

        both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        asked = both.where(~is_head("src") & is_head("dst")).groupBy(F.col("src").alias("tail")).agg(F.min("dst").alias("head"))
        # Of two tails that reject each other the later one waits.
        waits = pairs.where("rejected").join(asked.withColumnRenamed("tail", "src"), "src").join(asked.withColumnRenamed("tail", "dst"), ["dst", "head"])
        joined = cut_lineage(asked.join(waits.select(F.col("dst").alias("tail")), "tail", "left_anti"))
        for end in ("src", "dst"):
            pairs = pairs.join(joined.withColumnRenamed("tail", end), end, "left").withColumn(end, F.coalesce("head", end)).drop("head")
        moves = joined if moves is None else moves.unionByName(joined)
        turn += 1


def clusters_without_conflicts(links: DataFrame, rejected: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links``; nodes of equal label share a cluster.

    ``links`` has ``src, dst, confirmed``, ``rejected`` has ``src, dst``.
    Clusters are connected by links, hold no rejected pair, and no two of them
    could be merged along a link.  Confirmed links are followed first, so nodes
    that these connect stay together unless a rejected pair is among them.
    A component of links without rejected pairs is one cluster.
    """
    links = cut_lineage(links.select("src", "dst", "confirmed"))
    components = cut_lineage(connected_components(links))

    def within(pairs: DataFrame) -> DataFrame:
        """Pairs inside one component, with its label."""
        ends = [components.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")]
        found = pairs.join(ends[0], "src").join(ends[1], "dst").where("src_label = dst_label")
        return found.withColumnRenamed("src_label", "label").drop("dst_label")

    inner = cut_lineage(within(rejected.select("src", "dst").distinct()))
    torn = inner.select("label").distinct()
    torn_links = within(links).join(torn, "label", "left_semi").withColumn("rejected", F.lit(False))
    moves = _merges(torn_links.unionByName(inner.withColumns({"rejected": F.lit(True), "confirmed": F.lit(False)})).drop("label"))
    whole = components.join(torn, "label", "left_anti").select("node", "label")
    parts = components.join(torn, "label", "left_semi").select("node")
    if moves is None:
        return whole.unionByName(parts.withColumn("label", F.col("node")))
    joined = connected_components(moves.select(F.col("tail").alias("src"), F.col("head").alias("dst")))
    return whole.unionByName(parts.join(joined, "node", "left").select("node", F.coalesce("label", "node").alias("label")))
