"""Weighted fusion of matcher runs into one ensemble score per pair.

The ensemble score of a pair is ``sum(w * s) / sum(w)`` over only the
members that found it, so the fused pairs are the union of the members'
pairs and every fused score lies between its members' scores.  Members are
reduced to one best score per pair first (partial aggregation), then all
members are fused in a single grouped aggregation on the pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.operators.matches import passes


def fuse_runs(
    runs: DataFrame, weights: Mapping[str, float], threshold: float = 0.8
) -> DataFrame:
    """Fuse stored runs of the weighted models.

    ``runs`` has ``model, product_a_id, product_b_id, match_score``.  Rows
    with a NULL id or score are ignored.  Returns ``product_a_id,
    product_b_id, score, n_models`` for pairs whose score, rounded to 9
    places, is at least ``threshold``.
    """
    for model, weight in weights.items():
        if weight is None or weight <= 0:
            raise ValueError(f"model {model!r} needs a positive ensemble weight")
    w = F.create_map(*[x for m, wt in weights.items() for x in (F.lit(m), F.lit(float(wt)))])
    members = (
        runs.where(
            F.col("model").isin(*weights)
            & F.col("product_a_id").isNotNull()
            & F.col("product_b_id").isNotNull()
            & F.col("match_score").isNotNull()
        )
        .groupBy("model", "product_a_id", "product_b_id")
        .agg(F.max("match_score").alias("s"))
        .withColumn("w", w[F.col("model")])
    )
    fused = members.groupBy("product_a_id", "product_b_id").agg(
        (F.sum(F.col("w") * F.col("s")) / F.sum("w")).alias("score"),
        F.count(F.lit(1)).cast("int").alias("n_models"),
    )
    return fused.where(passes(F.col("score"), threshold, ">="))
