"""Reviewed pair labels: resolution, conflicts, precision/recall, calibration.

Reviewers label (product, listing) pairs; a pair may be reviewed several
times with different verdicts.  Labels are resolved by majority, and the
resolved labels are the ground truth for measuring the matchers.  Every
step is a grouped aggregation or an equi-join on the pair, so work is spread
over pairs; the only fixed-size inputs are the model list and the 21
candidate thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.sources.schemas import MODELS

PAIR = ["product_id", "listing_id"]

# Candidate thresholds 0.80, 0.81, ..., 1.00 for calibration.
CALIBRATION_THRESHOLDS = tuple(round(0.80 + i / 100, 2) for i in range(21))


def resolved_pair_labels(labels: DataFrame) -> DataFrame:
    """One majority label per pair with vote counts and the last review time."""
    agg = labels.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("is_match") == F.lit(True)).alias("n_true"),
        F.count_if(F.col("is_match") == F.lit(False)).alias("n_false"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    label = F.when(F.col("n_true") > F.col("n_false"), F.lit(True)).when(
        F.col("n_false") > F.col("n_true"), F.lit(False)
    )
    return agg.select(
        *PAIR,
        F.col("n_labels").cast("bigint"),
        F.col("n_true").cast("bigint"),
        F.col("n_false").cast("bigint"),
        label.alias("label"),
        "last_reviewed_at",
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs with at least one true and one false verdict, with reviewers."""
    decided = labels.where(F.col("is_match").isNotNull())
    agg = decided.groupBy(*PAIR).agg(
        F.count_if(F.col("is_match")).alias("n_true"),
        F.count_if(~F.col("is_match")).alias("n_false"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
    )
    return agg.where((F.col("n_true") > 0) & (F.col("n_false") > 0)).select(
        *PAIR,
        F.col("n_true").cast("bigint"),
        F.col("n_false").cast("bigint"),
        "reviewers",
    )


def truth(labels: DataFrame) -> DataFrame:
    """Resolved pairs with a decided label: ``product_id, listing_id, label``."""
    return resolved_pair_labels(labels).where(F.col("label").isNotNull()).select(*PAIR, "label")


def _models(spark, models: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in models], "model string")


def precision_recall_by_model(
    runs: DataFrame, labels: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Per model: tp, fp, fn, unlabelled predicted pairs, precision, recall."""
    spark = runs.sparkSession
    predicted = (
        runs.where(F.col("product_a_id").isNotNull() & F.col("product_b_id").isNotNull())
        .select("model", F.col("product_a_id").alias("product_id"), F.col("product_b_id").alias("listing_id"))
        .distinct()
    )
    t = truth(labels)
    scored = predicted.join(t, PAIR, "left").groupBy("model").agg(
        F.count_if(F.col("label") == F.lit(True)).alias("tp"),
        F.count_if(F.col("label") == F.lit(False)).alias("fp"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )
    n_true = t.where(F.col("label")).count()
    out = (
        _models(spark, models)
        .join(scored, "model", "left")
        .withColumn("n_true", F.lit(n_true))
        .na.fill(0, ["tp", "fp", "unlabelled"])
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_true") - tp
    return out.select(
        "model",
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        F.col("unlabelled").cast("bigint").alias("unlabelled"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def threshold_calibration(
    runs: DataFrame,
    labels: DataFrame,
    models: Sequence[str] = MODELS,
    thresholds: Sequence[float] = CALIBRATION_THRESHOLDS,
) -> DataFrame:
    """Per model, the threshold of largest F1 (ties to the smaller one)."""
    spark = runs.sparkSession
    t = truth(labels)
    best_scores = (
        runs.where(
            F.col("product_a_id").isNotNull()
            & F.col("product_b_id").isNotNull()
            & F.col("match_score").isNotNull()
        )
        .groupBy("model", F.col("product_a_id").alias("product_id"), F.col("product_b_id").alias("listing_id"))
        .agg(F.max("match_score").alias("score"))
    )
    # Every labelled pair once per model, with that model's score or NULL.
    grid = t.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    labelled = grid.join(best_scores, ["model", *PAIR], "left")
    with_t = labelled.withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(x)) for x in thresholds]))
    )
    predicted = F.round(F.col("score"), 9) >= F.col("threshold")
    counts = with_t.groupBy("model", "threshold").agg(
        F.count_if(predicted & F.col("label")).alias("tp"),
        F.count_if(predicted & ~F.col("label")).alias("fp"),
        F.count_if(~F.coalesce(predicted, F.lit(False)) & F.col("label")).alias("fn"),
    )
    # A model list with no labelled pairs still gets one row per threshold.
    full = (
        _models(spark, models)
        .withColumn("threshold", F.explode(F.array(*[F.lit(float(x)) for x in thresholds])))
        .join(counts, ["model", "threshold"], "left")
        .na.fill(0, ["tp", "fp", "fn"])
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = full.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)))
    w = Window.partitionBy("model").orderBy(F.desc("f1"), F.asc("threshold"))
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        "model",
        "threshold",
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        F.col("fn").cast("bigint"),
        "f1",
    )
