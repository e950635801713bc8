"""One list of categories for the records of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.missing import clean
from catalink.operators.evaluate import category_crosswalk


def unified_categories(tech: DataFrame, seller: DataFrame, runs: DataFrame) -> DataFrame:
    """``source, record_id, category, basis``: every record's category from the list of source B.

    A listing keeps its own.  A product takes the counterpart that stored matches
    show most often for its category.  Records without either take what most of
    the records matched with them have, ties to the smaller name.
    """
    listings = seller.groupBy(F.col("listing_id").alias("record_id")).agg(F.min(clean("main_category")).alias("category"))
    counterpart = category_crosswalk(runs).where("is_top").select(F.col("a_category").alias("own"), F.col("b_category").alias("category"))
    products = tech.select(F.col("product_id").alias("record_id"), clean("category").alias("own")).join(counterpart, "own", "left")
    first = products.select(F.lit("a").alias("source"), "record_id", "category").unionByName(
        listings.select(F.lit("b").alias("source"), "record_id", "category")
    )
    links = runs.select(F.col("product_a_id").alias("a"), F.col("product_b_id").alias("b")).dropna().distinct()
    sides = links.select(F.lit("a").alias("source"), F.col("a").alias("record_id"), F.lit("b").alias("_other"), F.col("b").alias("_id")).unionByName(
        links.select(F.lit("b").alias("source"), F.col("b").alias("record_id"), F.lit("a").alias("_other"), F.col("a").alias("_id"))
    )
    given = first.where(F.col("category").isNotNull()).select(F.col("source").alias("_other"), F.col("record_id").alias("_id"), F.col("category").alias("matched"))
    votes = sides.join(given, ["_other", "_id"]).groupBy("source", "record_id", "matched").agg(F.count(F.lit(1)).alias("n"))
    matched = votes.groupBy("source", "record_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "matched")).alias("_top"))
    basis = (
        F.when(F.col("category").isNotNull(), F.when(F.col("source") == "b", "own").otherwise("translated"))
        .when(F.col("_top").isNotNull(), "matched").otherwise("none")
    )
    return first.join(matched, ["source", "record_id"], "left").select(
        "source", "record_id", F.coalesce("category", "_top.matched").alias("category"), basis.alias("basis")
    )
