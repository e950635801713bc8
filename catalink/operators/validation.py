"""Validation of stored match rows: quarantine bad rows with a reason.

Rules are checked in a fixed order and the first that applies is the
reason.  Exact repeats are counted with a grouped count over all columns
(a partial aggregate), and each group of ``k`` identical clean rows yields
one good row and ``k - 1`` quarantined copies, so even a row repeated a
million times never lands in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.sources.schemas import MATCH_RUNS, MODELS


def first_failed_rule(models: Sequence[str] = MODELS) -> F.Column:
    """Reason for a row-local rule, or NULL when every such rule passes."""
    score = F.col("match_score")
    return (
        F.when(~F.coalesce(F.col("model").isin(*models), F.lit(False)), F.lit("unknown_model"))
        .when(F.col("product_a_id").isNull() | F.col("product_b_id").isNull(), F.lit("missing_id"))
        .when(score.isNull(), F.lit("missing_score"))
        .when(F.isnan(score) | (score < 0) | (score > 1), F.lit("score_out_of_range"))
    )


def split_match_rows(runs: DataFrame, models: Sequence[str] = MODELS) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: good rows as stored; bad rows with a ``reason`` column.

    good plus bad always equals the input row count.
    """
    cols = [f.name for f in MATCH_RUNS.fields]
    tagged = runs.select(*cols, first_failed_rule(models).alias("reason"))
    rule_bad = tagged.where(F.col("reason").isNotNull())
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    groups = passing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    good = groups.select(*cols)
    repeats = groups.where(F.col("_n") > 1).select(
        *cols,
        F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"),
    )
    bad = rule_bad.unionByName(
        repeats.select(*cols, F.lit("repeated_row").alias("reason"))
    )
    return good, bad


def reference_check(runs: DataFrame, tech: DataFrame, seller: DataFrame) -> DataFrame:
    """Stored matches whose ids or names no longer agree with the sources.

    Reasons, first applying: ``unknown_a``, ``unknown_b``, ``a_name_differs``,
    ``b_name_differs``.  The sources are reduced to one row per id (A) and
    per (id, name) (B) before joining, so a match row never multiplies.
    """
    a = tech.groupBy("product_id").agg(F.first("name").alias("_a_name")).select(
        F.col("product_id").alias("product_a_id"), "_a_name", F.lit(True).alias("_a_found")
    )
    b_ids = seller.select(F.col("listing_id").alias("product_b_id")).distinct().withColumn(
        "_b_found", F.lit(True)
    )
    b_names = seller.select(
        F.col("listing_id").alias("_bn_id"), F.col("product_name").alias("_bn_name")
    ).distinct()
    m = runs.select("model", "product_a_id", "product_b_id", "product_a_name", "product_b_name")
    joined = (
        m.join(a, "product_a_id", "left")
        .join(b_ids, "product_b_id", "left")
        .join(
            b_names.withColumn("_b_name_ok", F.lit(True)),
            (F.col("product_b_id") == F.col("_bn_id")) & F.col("product_b_name").eqNullSafe(F.col("_bn_name")),
            "left",
        )
    )
    reason = (
        F.when(F.col("_a_found").isNull(), F.lit("unknown_a"))
        .when(F.col("_b_found").isNull(), F.lit("unknown_b"))
        .when(~F.col("_a_name").eqNullSafe(F.col("product_a_name")), F.lit("a_name_differs"))
        .when(F.col("_b_name_ok").isNull(), F.lit("b_name_differs"))
    )
    return joined.select("model", "product_a_id", "product_b_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
