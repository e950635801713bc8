"""A learned pair matcher: logistic regression on pair features.

Candidate pairs are every (product, listing) pair a stored matcher found,
plus every reviewed pair.  Each pair gets features computed with built-in
Spark expressions (name edit distance, name word overlap, domain equality,
each matcher's best score), the resolved review labels train a
distributed ``pyspark.ml`` logistic regression, and the fitted model scores
all candidates.  Feature joins go through one row per record id, so a
popular product never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.missing import clean
from catalink.functions.text import normalized_name, words
from catalink.functions.urls import url_domain
from catalink.operators.labels import truth
from catalink.session import cut_lineage
from catalink.sources.schemas import MODELS

PAIR = ["product_id", "listing_id"]


def _score_cols(models: Sequence[str]) -> list[str]:
    return [f"score_{m}" for m in models]


def pair_features(
    pairs: DataFrame, runs: DataFrame, tech: DataFrame, seller: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """``product_id, listing_id`` plus numeric features per pair."""
    best = (
        runs.where(F.col("match_score").isNotNull() & ~F.isnan("match_score"))
        .groupBy(F.col("product_a_id").alias("product_id"), F.col("product_b_id").alias("listing_id"))
        .pivot("model", list(models))
        .agg(F.max("match_score"))
    )
    a = tech.select(
        "product_id",
        normalized_name(clean("name")).alias("a_name"),
        url_domain(clean("url")).alias("a_domain"),
    )
    b = (
        seller.groupBy("listing_id")
        .agg(F.min(F.struct("product_name", "seller_website")).alias("r"))
        .select(
            "listing_id",
            normalized_name(clean(F.col("r.product_name"))).alias("b_name"),
            url_domain(clean(F.col("r.seller_website"))).alias("b_domain"),
        )
    )
    joined = pairs.join(best, PAIR, "left").join(a, "product_id", "left").join(b, "listing_id", "left")
    an = F.coalesce(F.col("a_name"), F.lit(""))
    bn = F.coalesce(F.col("b_name"), F.lit(""))
    longest = F.greatest(F.length(an), F.length(bn), F.lit(1))
    aw = F.array_distinct(words(an))
    bw = F.array_distinct(words(bn))
    union = F.size(F.array_union(aw, bw))
    feats = {
        "name_similarity": 1.0 - F.levenshtein(an, bn) / longest,
        "name_word_jaccard": F.when(union > 0, F.size(F.array_intersect(aw, bw)) / union).otherwise(0.0),
        "same_name": (an == bn).cast("double"),
        "same_domain": ((F.col("a_domain") == F.col("b_domain")) & (F.col("a_domain") != "")).cast("double"),
    }
    for m in models:
        feats[f"score_{m}"] = F.coalesce(F.col(m), F.lit(0.0))
    n_found = sum((F.col(m).isNotNull().cast("double") for m in models), F.lit(0.0))
    feats["n_models"] = n_found
    return joined.select(*PAIR, *[F.coalesce(v, F.lit(0.0)).cast("double").alias(k) for k, v in feats.items()])


FEATURES = ["name_similarity", "name_word_jaccard", "same_name", "same_domain", "n_models"]


def candidate_pairs(runs: DataFrame, labels: DataFrame) -> DataFrame:
    found = runs.where(F.col("product_a_id").isNotNull() & F.col("product_b_id").isNotNull()).select(
        F.col("product_a_id").alias("product_id"), F.col("product_b_id").alias("listing_id")
    )
    return found.unionByName(labels.select(*PAIR)).distinct()


def train(features: DataFrame, labelled: DataFrame, models: Sequence[str] = MODELS) -> PipelineModel:
    """Fit the logistic regression on features joined to decided labels."""
    data = features.join(labelled, PAIR).select("*", F.col("label").cast("double").alias("y"))
    cols = FEATURES + _score_cols(models)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(data)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``product_id, listing_id, probability, is_match`` for every pair."""
    out = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*PAIR, p.alias("probability"), (p >= 0.5).alias("is_match"))


def learned_matches(
    runs: DataFrame, labels: DataFrame, tech: DataFrame, seller: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Train on all decided labels and score every candidate pair."""
    feats = pair_features(candidate_pairs(runs, labels), runs, tech, seller, models)
    model = train(feats, truth(labels), models)
    return score(model, feats)


def held_out_predictions(
    runs: DataFrame, labels: DataFrame, tech: DataFrame, seller: DataFrame, held_out: Column
) -> tuple[DataFrame, dict[bool, int]]:
    """Train on the decided pairs outside ``held_out`` and predict those inside.

    Returns ``product_id, listing_id, label, predicted`` for every held-out
    pair, and how many pairs of each label were trained on.  Without training
    pairs of both labels the prediction is the one label seen, or false.
    """
    decided = cut_lineage(truth(labels).withColumn("_test", F.coalesce(held_out, F.lit(False))), "decided_pairs")
    train_pairs, test_pairs = decided.where(~F.col("_test")), decided.where("_test")
    trained = {r["label"]: r["count"] for r in train_pairs.groupBy("label").count().collect()}
    if len(trained) < 2:
        return test_pairs.select(*PAIR, "label", F.lit(True in trained).alias("predicted")), trained
    features = cut_lineage(pair_features(decided.select(*PAIR), runs, tech, seller), "pair_features")
    model = train(features, train_pairs.select(*PAIR, "label"))
    scored = score(model, features).select(*[F.col(c).alias(f"_{c}") for c in PAIR], "is_match")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR]
    return test_pairs.join(scored, same).select(*PAIR, "label", F.col("is_match").alias("predicted")), trained


def accuracy(predictions: DataFrame, trained: dict[bool, int]) -> DataFrame:
    """One row of counts and accuracy, beside always guessing the commoner training label."""
    label, predicted = F.col("label"), F.col("predicted")
    guess = trained.get(True, 0) > trained.get(False, 0)
    counts = predictions.agg(
        F.lit(sum(trained.values())).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(predicted & label).alias("tp"),
        F.count_if(predicted & ~label).alias("fp"),
        F.count_if(~predicted & label).alias("fn"),
        F.count_if(~predicted & ~label).alias("tn"),
        F.count_if(label == guess).alias("_guessed"),
    )
    return counts.select(
        "n_train", "n_test", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), "n_test").alias("accuracy"),
        F.try_divide("_guessed", "n_test").alias("baseline_accuracy"),
    )
