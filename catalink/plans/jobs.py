"""Jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
files and returns a DataFrame.  Jobs that persist a table take an optional
``output`` folder; without one they write below the session's shared
working folder (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import consolidate, evaluate, inference, matches
from catalink.operators.profile import block_key
from catalink.plans.output import write_table
from catalink.plans.tfidf_matching import tfidf_master, tfidf_match_table
from catalink.session import cut_lineage, scratch_path
from catalink.sources import tables
from catalink.sources.schemas import MODELS


# ---------------------------------------------------------------- TF-IDF


def tfidf_match_run(
    spark: SparkSession, base_dir: str, output: str | None = None, stop_words: Sequence[str] = ()
) -> DataFrame:
    """TF-IDF matches of A against B (vocabulary fitted on A), written out."""
    s = tables.setting(spark, base_dir, "tfidf")
    table = tfidf_match_table(
        tables.tech_products(spark, base_dir),
        tables.seller_products(spark, base_dir),
        threshold=s["threshold"],
        max_terms=s["max_terms"] or 5000,
        stop_words=stop_words,
        comparison=s["comparison"] or ">=",
    )
    return write_table(table, output, "tfidf_match_run")


def blocked_tfidf_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """TF-IDF matches whose two names begin with the same word, and their share of all matches.

    Tells what matching only within blocks of equal first words would lose:
    ``recall`` divides these matches by all.  Writes the matches and a report
    of one row (``exact_rows, blocked_rows, recall``) below ``output``.
    """
    root = output or scratch_path(spark, "blocked_tfidf_match_run")
    s = tables.setting(spark, base_dir, "tfidf")
    exact = cut_lineage(
        tfidf_match_table(
            tables.tech_products(spark, base_dir).withColumn("block", block_key("name")),
            tables.seller_products(spark, base_dir).withColumn("block", block_key("product_name")),
            threshold=s["threshold"], max_terms=s["max_terms"] or 5000, comparison=s["comparison"] or ">=",
            keep=["block"],
        ),
        "exact_matches",
    )
    same = F.col("product_a_block") == F.col("product_b_block")
    figures = exact.agg(F.count(F.lit(1)).alias("exact_rows"), F.count_if(same).alias("blocked_rows"))
    report = write_table(
        figures.withColumn("recall", F.try_divide("blocked_rows", "exact_rows")), f"{root}/report", "report"
    )
    blocked = exact.where(same).select(
        *matches.MATCH_TABLE_COLUMNS, F.col("product_a_block").alias("block_key"),
        F.lit(report.first()["recall"]).cast("double").alias("recall"),
    )
    return write_table(blocked, f"{root}/matches", "matches")


def tfidf_master_catalogue(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Master catalogue built from TF-IDF matches (the flagship job)."""
    s = tables.setting(spark, base_dir, "tfidf")
    master = tfidf_master(
        tables.tech_products(spark, base_dir),
        tables.seller_products(spark, base_dir),
        threshold=s["threshold"],
        max_terms=s["max_terms"] or 5000,
        comparison=s["comparison"] or ">=",
    )
    return write_table(master, output, "tfidf_master_catalogue")


# ---------------------------------------------------------- stored runs


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.match_runs(spark, base_dir)


def match_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.match_statistics(_runs(spark, base_dir))


def distinct_name_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.name_pairs(_runs(spark, base_dir))


def pairwise_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.pairwise_agreement(_runs(spark, base_dir))


def all_model_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.all_model_consensus(_runs(spark, base_dir))


def category_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.category_agreement(_runs(spark, base_dir))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.model_comparison(_runs(spark, base_dir))


def agreement_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.agreement_matrix(_runs(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.score_histogram(_runs(spark, base_dir))


def model_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.model_disagreements(_runs(spark, base_dir))


def category_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.category_crosswalk(_runs(spark, base_dir))


def evaluate_match_runs(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Evaluation report over the stored runs.

    Writes the model comparison table, the agreement matrix and the
    consensus figures as three tables below ``output``, then the combined
    report built from those small tables, and returns the report.  The
    columns the figures need are materialised once and read by all three.
    """
    root = output or scratch_path(spark, "evaluate_match_runs")
    runs = cut_lineage(
        _runs(spark, base_dir).select("model", "product_a_name", "product_b_name", "match_score"), "runs"
    )
    comparison = write_table(evaluate.model_comparison(runs), f"{root}/model_comparison", "model_comparison")
    matrix = write_table(evaluate.agreement_matrix(runs), f"{root}/agreement_matrix", "agreement_matrix")
    consensus = write_table(evaluate.all_model_consensus(runs), f"{root}/all_model_consensus", "consensus")
    return write_table(evaluate.report(comparison, matrix, consensus), f"{root}/report", "report")


def match_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.match_details(
        _runs(spark, base_dir), tables.tech_products(spark, base_dir), tables.seller_products(spark, base_dir)
    )


def attach_seller_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.attach_seller_url(_runs(spark, base_dir), tables.seller_products(spark, base_dir))


# --------------------------------------------------------- consolidation


def _sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.tech_products(spark, base_dir),
        tables.seller_products(spark, base_dir),
        _runs(spark, base_dir),
    )


def unmatched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    a, b, runs = _sources(spark, base_dir)
    return consolidate.unmatched_records(a, b, runs, MODELS)


def unique_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    a, b, runs = _sources(spark, base_dir)
    return consolidate.unmatched_names(a, b, runs, MODELS).select("model", "name", "origin", "description", "url")


def master_catalogue_by_model(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One master catalogue per stored run, one output folder per model.

    Dynamic partition overwrite replaces each model's folder, so a rerun
    after a stop neither loses nor duplicates a model's rows.
    """
    a, b, runs = _sources(spark, base_dir)
    master = consolidate.master_catalogue(a, b, runs, MODELS)
    return write_table(master, output, "master_catalogue_by_model", partition_by=["model"])


def master_catalogue_distinct(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    a, b, runs = _sources(spark, base_dir)
    master = consolidate.master_catalogue(a, b, runs, MODELS, distinct_matched=True)
    return write_table(master, output, "master_catalogue_distinct", partition_by=["model"])


def consolidation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    a, b, runs = _sources(spark, base_dir)
    return consolidate.consolidation_counts(a, b, runs, MODELS)


def master_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    a, b, runs = _sources(spark, base_dir)
    return consolidate.master_name_collisions(consolidate.master_catalogue(a, b, runs, MODELS))


def ranked_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.ranked_matches(_runs(spark, base_dir))


# ----------------------------------------------------------- dense matchers


def _sentence_sides(spark: SparkSession, base_dir: str):
    from catalink.plans.dense_matching import SideVectors

    return SideVectors(tables.tech_products(spark, base_dir), tables.seller_products(spark, base_dir))


def _pooled_sides(spark: SparkSession, base_dir: str):
    from catalink.functions.vectors import with_pooled_vector
    from catalink.plans.dense_matching import SideVectors

    return SideVectors(
        tables.tech_products(spark, base_dir), tables.seller_products(spark, base_dir), with_pooled_vector
    )


def topk_cosine_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Top-k sentence-vector matches per A row (settings row ``faiss``)."""
    from catalink.plans.dense_matching import topk_match_table

    s = tables.setting(spark, base_dir, "faiss")
    table = topk_match_table(
        _sentence_sides(spark, base_dir), k=s["top_k"] or 10, threshold=s["threshold"],
        comparison=s["comparison"] or ">=",
    )
    return write_table(table, output, "topk_cosine_match_run")


def threshold_cosine_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """All sentence-vector pairs past the threshold (settings row ``semantic``)."""
    from catalink.plans.dense_matching import threshold_match_table

    s = tables.setting(spark, base_dir, "semantic")
    table = threshold_match_table(
        _sentence_sides(spark, base_dir), threshold=s["threshold"], comparison=s["comparison"] or ">"
    )
    return write_table(table, output, "threshold_cosine_match_run")


def pooled_encoder_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Pooled token-vector pairs past the threshold, written by score descending."""
    from catalink.plans.dense_matching import threshold_match_table

    s = tables.setting(spark, base_dir, "bert")
    table = threshold_match_table(
        _pooled_sides(spark, base_dir), threshold=s["threshold"], comparison=s["comparison"] or ">"
    )
    return write_table(
        table, output, "pooled_encoder_match_run",
        order_by=[F.desc("score"), F.asc("product_a_id"), F.asc("product_b_id")],
    )


def pretrained_encoder_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Pairs past the threshold by the encoder whose files are in ``encoder_files``."""
    from catalink.plans.dense_matching import SideVectors, threshold_match_table

    files = tables.read_table(spark, base_dir, "encoder_files")
    # The two files of one encoder.
    found = {r["file_name"]: bytes(r["content"]) for r in files.where(F.col("file_name").isin("tokenizer.json", "model.onnx")).collect()}
    factory = inference.onnx_token_encoder(found["tokenizer.json"], found["model.onnx"])
    sides = SideVectors(
        tables.tech_products(spark, base_dir), tables.seller_products(spark, base_dir),
        encoder=lambda texts, text, out: inference.encode_pooled(texts.withColumnRenamed(text, "text"), factory).withColumnRenamed("vector", out),
    )
    s = tables.setting(spark, base_dir, "bert")
    return write_table(threshold_match_table(sides, s["threshold"], s["comparison"] or ">"), output, "pretrained_encoder_match_run")


def ensemble_match_run(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Weighted ensemble of the top-k, threshold and pooled-encoder matchers."""
    from catalink.plans.dense_matching import (
        ensemble_match_table,
        scored_pairs,
        threshold_match_table,
        topk_match_table,
    )

    settings = tables.all_settings(spark, base_dir)
    sentence = _sentence_sides(spark, base_dir)
    pooled = _pooled_sides(spark, base_dir)
    f, s, b = settings["faiss"], settings["semantic"], settings["bert"]
    # The two sentence-vector members share one tiled join.
    shared = scored_pairs(sentence, min(f["threshold"], s["threshold"]))
    members = {
        "faiss": topk_match_table(
            sentence, k=f["top_k"] or 10, threshold=f["threshold"], comparison=f["comparison"], pairs=shared
        ),
        "semantic": threshold_match_table(
            sentence, threshold=s["threshold"], comparison=s["comparison"], pairs=shared
        ),
        "bert": threshold_match_table(pooled, threshold=b["threshold"], comparison=b["comparison"]),
    }
    weights = {name: settings[name]["ensemble_weight"] for name in members}
    table = ensemble_match_table(
        members, weights, tables.seller_products(spark, base_dir), tables.tech_products(spark, base_dir),
        threshold=settings["ensemble"]["threshold"],
    )
    return write_table(
        table, output, "ensemble_match_run",
        order_by=[F.desc("score"), F.asc("product_a_id"), F.asc("product_b_id")],
    )
