"""Connected components and greedy one-to-one assignment over edge lists.

Both run as a loop of DataFrame rounds.  Each round is a few aggregations and
equi-joins on node ids whose result is written to the shared folder, so
lineage stays short and a lost executor only repeats the current round.  Both
loops run until nothing is left to do; there is no limit on rounds.

Components alternate large-star and small-star steps (Kiveris et al., SoCC
2014): every node links its larger neighbours, then its smaller ones, to the
smallest node it knows.  Each component ends as a star around its smallest
node, after a number of rounds that grows with the logarithm of the longest
chain whatever the order of the ids.

Greedy assignment takes, in each round, every edge that is the best remaining
edge of both its endpoints.  Equal scores are common, and a block of m left
and m right nodes linked by one score would need m such rounds.  A block that
is complete and closed (no endpoint has an equal or better edge out of it) is
therefore paired off at once, smallest ids first, which is what the
sequential rule does there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.session import cut_lineage, scratch_path


def _large_star(edges: DataFrame, g: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*g, F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy(*g, "src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, [*g, "src"])
        .select(*g, F.col("dst").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame, g: list[str]) -> DataFrame:
    down = edges.select(*g, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy(*g, "src").agg(F.min("dst").alias("m"))
    linked = down.join(least, [*g, "src"]).where(F.col("dst") != F.col("m"))
    return linked.select(*g, F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        least.select(*g, "src", F.col("m").alias("dst"))
    )


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Component label per node of an undirected graph.

    ``edges`` has ``src, dst`` (BIGINT node ids) plus ``group_cols``; each
    group is a separate graph.  Returns ``*group_cols, node, label`` where
    ``label`` is the smallest node id of the node's component.
    """
    g = list(group_cols)
    given = cut_lineage(
        edges.select(*g, "src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    )
    stars = given.where(F.col("src") != F.col("dst"))
    before = None
    while True:
        stars = cut_lineage(_small_star(_large_star(stars, g), g).distinct())
        # The edge set is stable once two rounds agree in size and hash sum.
        now = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*g, "src", "dst").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    members = stars.select(*g, F.col("src").alias("node"), F.col("dst").alias("label"))
    nodes = given.select(*g, F.col("src").alias("node")).unionByName(given.select(*g, F.col("dst").alias("node")))
    alone = nodes.select(*g, "node", F.col("node").alias("label"))
    return members.unionByName(alone).groupBy(*g, "node").agg(F.min("label").alias("label"))


def _equal_blocks(top: DataFrame, left: str, right: str, g: list[str]) -> DataFrame:
    """Edges pairing off the complete, closed blocks of ``top``: the edges
    that hold the best score of their left node (``_lb``) and right node
    (``_rb``), at the same time or only on one side."""
    # A node's neighbours at its best score, as a count and two hash sums.
    def side(node: str, other: str, best: str, name: str) -> DataFrame:
        wide = F.xxhash64(other).cast("decimal(38,0)")
        second = F.xxhash64(F.lit(1), F.col(other)).cast("decimal(38,0)")
        return top.where(F.col("_score") == F.col(best)).groupBy(*g, node).agg(
            F.count(F.lit(1)).alias(f"_{name}n"), F.struct(F.sum(wide), F.sum(second)).alias(f"_{name}set")
        )

    tight = (
        top.where((F.col("_score") == F.col("_lb")) & (F.col("_score") == F.col("_rb")))
        .join(side(left, right, "_lb", "l"), [*g, left])
        .join(side(right, left, "_rb", "r"), [*g, right])
    )
    block = [*g, "_score", "_lset", "_rset"]
    whole = (
        tight.groupBy(*block, "_ln", "_rn").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == F.col("_ln") * F.col("_rn"))
        .select(*block)
    )
    tight = tight.join(whole, block, "left_semi")

    def ranked(node: str) -> DataFrame:
        order = Window.partitionBy(*block).orderBy(node)
        return tight.select(*block, node).distinct().withColumn("_at", F.row_number().over(order))

    return ranked(left).join(ranked(right), [*block, "_at"]).select(*g, left, right)


def greedy_assignment(
    edges: DataFrame, left: str, right: str, score: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """One-to-one edges chosen best-first within each group.

    ``edges`` holds at most one row per (group, left, right), without NULLs
    in these columns or in ``score``.  Higher scores come first, equal scores
    in the order of (left, right).  Returns the accepted rows of ``edges``.
    """
    g = list(group_cols)
    spark = edges.sparkSession
    key = F.struct(-F.col(score), F.col(left), F.col(right))
    remaining = cut_lineage(edges.withColumn("_score", F.col(score)).withColumn("_key", key))
    accepted = scratch_path(spark, "assigned")
    remaining.limit(0).select(*edges.columns).write.parquet(accepted)
    while remaining.limit(1).count():
        best_left = remaining.groupBy(*g, left).agg(F.min("_key").alias("_bl"), F.max("_score").alias("_lb"))
        best_right = remaining.groupBy(*g, right).agg(F.min("_key").alias("_br"), F.max("_score").alias("_rb"))
        top = cut_lineage(
            remaining.join(best_left, [*g, left])
            .join(best_right, [*g, right])
            .where((F.col("_score") == F.col("_lb")) | (F.col("_score") == F.col("_rb")))
        )
        mutual = top.where((F.col("_key") == F.col("_bl")) & (F.col("_key") == F.col("_br"))).select(*g, left, right)
        chosen = cut_lineage(mutual.unionByName(_equal_blocks(top, left, right, g)).distinct())
        remaining.join(chosen, [*g, left, right], "left_semi").select(*edges.columns).write.mode("append").parquet(
            accepted
        )
        remaining = cut_lineage(
            remaining.join(chosen.select(*g, left), [*g, left], "left_anti")
            .join(chosen.select(*g, right), [*g, right], "left_anti")
        )
    return spark.read.schema(edges.schema).parquet(accepted)
