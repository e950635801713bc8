"""Match lists and match tables.

A match list is ``product_a_id, product_b_id, score``; a match table adds both
sides' name, description and category and the score rounded to two places.
Matchers score distinct texts; :func:`expand_text_pairs` turns scored text
pairs back into one row per (A record, B record), which keeps repeated B rows
as repeated output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.keys import among
from catalink.functions.missing import clean_strings
from catalink.session import cut_lineage

MATCH_TABLE_COLUMNS = (
    "product_a_id",
    "product_b_id",
    "product_a_name",
    "product_b_name",
    "product_a_description",
    "product_b_description",
    "product_a_category",
    "product_b_category",
    "score",
    "match_score",
)


def match_score(score: F.Column) -> F.Column:
    """The score rounded to 2 places, after rounding to 9 places.

    Rounding to 9 places first removes summation noise, so a score that is
    a two-place tie (such as 0.975) rounds the same way whatever engine or
    summation order produced it.
    """
    return F.round(F.round(score, 9), 2)


def passes(score: F.Column, threshold: float, comparison: str) -> F.Column:
    """Threshold rule on the score rounded to 9 places (``>=`` or ``>``)."""
    r = F.round(score, 9)
    if comparison == ">=":
        return r >= F.lit(threshold)
    if comparison == ">":
        return r > F.lit(threshold)
    raise ValueError(f"unknown comparison {comparison!r}")


def expand_text_pairs(
    pairs: DataFrame, a_records: DataFrame, b_records: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Turn ``a1, a2, b1, b2, score`` into a detailed match table.

    ``a_records`` / ``b_records`` carry ``record_id, name, description,
    category, tk1, tk2``.  Every A record and every B record carrying the
    texts of a pair gives a row.  Record columns named by ``keep`` are added
    as ``product_a_<column>`` and ``product_b_<column>``.

    The pairs are stored first, so that only records with a match are shuffled.
    """
    pairs = cut_lineage(pairs, "text_pairs")
    a = among(a_records, "tk1", pairs, "a1").select(
        F.col("tk1").alias("a1"),
        F.col("tk2").alias("a2"),
        F.col("record_id").alias("product_a_id"),
        F.col("name").alias("product_a_name"),
        F.col("description").alias("product_a_description"),
        F.col("category").alias("product_a_category"),
        *[F.col(c).alias(f"product_a_{c}") for c in keep],
    )
    b = among(b_records, "tk1", pairs, "b1").select(
        F.col("tk1").alias("b1"),
        F.col("tk2").alias("b2"),
        F.col("record_id").alias("product_b_id"),
        F.col("name").alias("product_b_name"),
        F.col("description").alias("product_b_description"),
        F.col("category").alias("product_b_category"),
        *[F.col(c).alias(f"product_b_{c}") for c in keep],
    )
    joined = pairs.join(a, ["a1", "a2"]).join(b, ["b1", "b2"])
    return joined.select(
        *MATCH_TABLE_COLUMNS[:-2],
        "score",
        match_score(F.col("score")).alias("match_score"),
        *[f"product_{side}_{c}" for c in keep for side in "ab"],
    )


def match_details(runs: DataFrame, tech: DataFrame, seller: DataFrame) -> DataFrame:
    """Attach both sides' details to stored matches by record id.

    Every B row with the matched ``listing_id`` gives a row (repeated B rows
    repeat); matches whose ids are not found on both sides give none.
    """
    a = clean_strings(tech).select(
        F.col("product_id").alias("product_a_id"),
        F.col("name").alias("product_a_name"),
        F.col("description").alias("product_a_description"),
        F.col("category").alias("product_a_category"),
    )
    b = clean_strings(seller).select(
        F.col("listing_id").alias("product_b_id"),
        F.col("product_name").alias("product_b_name"),
        F.col("description").alias("product_b_description"),
        F.col("main_category").alias("product_b_category"),
    )
    m = runs.select("model", "product_a_id", "product_b_id", "match_score")
    return m.join(a, "product_a_id").join(b, "product_b_id").select(
        "model",
        "product_a_id",
        "product_b_id",
        "product_a_name",
        "product_b_name",
        "product_a_description",
        "product_b_description",
        "product_a_category",
        "product_b_category",
        F.round("match_score", 2).alias("match_score"),
    )


def ranked_matches(runs: DataFrame) -> DataFrame:
    """Rank each model's matches by score descending (NULL last), then ids.

    Uses :func:`catalink.operators.ranking.rank_within`, so a model holding
    most rows is still ranked by many tasks.
    """
    from catalink.operators.ranking import rank_within

    ranked = rank_within(
        runs.select("model", "product_a_id", "product_b_id", "match_score"),
        ["model"],
        [F.desc_nulls_last("match_score"), F.asc("product_a_id"), F.asc("product_b_id")],
    )
    return ranked.select("model", "rank", "product_a_id", "product_b_id", "match_score")


def first_by_name(seller: DataFrame, value_col: str = "seller_website") -> DataFrame:
    """Per exact ``product_name`` (NULL one group), ``value_col`` of the
    smallest-``listing_id`` row.  Partial aggregation keeps hot names cheap.
    """
    return seller.groupBy("product_name").agg(
        F.min_by(F.col(value_col), F.col("listing_id")).alias(value_col)
    )


def attach_seller_url(runs: DataFrame, seller: DataFrame) -> DataFrame:
    """Add the seller website of the first B listing named ``product_b_name``."""
    firsts = first_by_name(seller).withColumnRenamed("product_name", "_name")
    joined = runs.join(firsts, runs["product_b_name"].eqNullSafe(firsts["_name"]), "left")
    return joined.select(
        "model",
        "product_a_id",
        "product_b_id",
        "product_b_name",
        "product_b_description",
        "match_score",
        "seller_website",
    )
