"""Approximate aggregates with bounded memory: distinct counts, quantiles,
heavy hitters.

Each uses a mergeable sketch that Spark builds per task and merges after
the shuffle (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles), so memory per group is
fixed whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.urls import url_domain


def approx_distinct_names(seller: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trimmed, lower-cased names per main category.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    error under 5% with wide margin.
    """
    name = F.lower(F.regexp_replace("product_name", r"(?U)^\s+|\s+$", ""))
    usable = F.when(name != "", name)
    return seller.groupBy("main_category").agg(
        F.approx_count_distinct(usable, rsd).cast("double").alias("approx_names")
    )


def approx_score_quantiles(
    runs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per model, approximate score quantiles (rank error about 1/accuracy)."""
    q = F.percentile_approx("match_score", list(quantiles), accuracy)
    scored = runs.where(F.col("match_score").isNotNull() & ~F.isnan("match_score"))
    out = scored.groupBy("model").agg(q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("model", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_seller_domains(seller: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Seller domains holding at least ``min_share`` of all listings.

    Counts come from a grouped count with map-side combine: a domain held
    by a third of all rows is reduced to one partial count per task, and the
    counts are exact, well inside the allowed error.
    """
    total = float(seller.count())
    domains = seller.select(url_domain("seller_website").alias("domain"))
    counts = domains.where(F.col("domain") != "").groupBy("domain").agg(
        F.count(F.lit(1)).alias("c")
    )
    return counts.where(F.col("c") >= F.lit(min_share * total)).select(
        "domain",
        F.col("c").cast("double").alias("approx_rows"),
        (F.col("c") / F.lit(total)).alias("share"),
    )
