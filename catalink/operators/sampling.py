"""Weighted samples that come out alike whatever the order of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.operators.labels import PAIR


def review_sample(runs: DataFrame, reviews: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Per model the next ``n`` pairs to review, low scores more often.

    Draws without replacement with chances in proportion to ``1.01 - score``
    (Efraimidis and Spirakis, 2006): a pair's random number comes from a hash of
    the seed and the pair, and the smallest ``-ln(u) / weight`` win.  Each task
    keeps its ``n`` best pairs of a model, so a large model needs no large task.
    Pairs with a verdict and rows without a score are left out.
    """
    decided = reviews.where(F.col("is_match").isNotNull()).select(*PAIR).distinct()
    pairs = runs.select("model", F.col("product_a_id").alias(PAIR[0]), F.col("product_b_id").alias(PAIR[1]), "match_score")
    pairs = pairs.where(F.col("match_score").isNotNull()).groupBy("model", *PAIR).agg(F.max("match_score").alias("match_score"))
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "model", *PAIR))
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weight = F.greatest(F.lit(1.01) - F.col("match_score"), F.lit(0.01))
    order = Window.partitionBy("model").orderBy("draw_key", *PAIR)
    drawn = pairs.join(decided, list(PAIR), "left_anti").withColumn("draw_key", -F.log(u) / weight)
    return drawn.withColumn("draw_rank", F.row_number().over(order)).where(F.col("draw_rank") <= n).select(
        "model", "draw_rank", F.col(PAIR[0]).alias("product_a_id"), F.col(PAIR[1]).alias("product_b_id"), "match_score", "draw_key"
    )
