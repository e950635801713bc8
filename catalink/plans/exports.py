"""Jobs that start from or end in CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import consolidate, evaluate
from catalink.plans import duckdb_statements as sql
from catalink.plans.duckdb_statements_more import CLEAN_RUNS, CLEAN_SELLER, CLEAN_TECH
from catalink.plans.jobs import master_catalogue_by_model
from catalink.plans.output import write_table
from catalink.session import cut_lineage, scratch_path
from catalink.sources import csv, tables
from catalink.sources.schemas import MODELS


def master_catalogue_csv_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write every matcher's master catalogue as CSV, a folder each, and read them back."""
    root = output or scratch_path(spark, "master_csv")
    csv.write_master_by_model(master_catalogue_by_model(spark, base_dir), root, MODELS)
    return csv.read_master_by_model(spark, root, MODELS)


def run_report(tech: DataFrame, seller: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model: matches, mean score, agreement of categories and catalogue sizes."""
    sizes = consolidate.consolidation_counts(tech, seller, runs, MODELS)
    return (
        evaluate.model_comparison(runs)
        .join(evaluate.category_agreement(runs), "model")
        .join(sizes, "model")
        .select(
            "model", "total_matches", "avg_score", F.col("rate").alias("category_match_rate"), "unmatched_a",
            "unmatched_b", F.col("unique_rows").alias("unique_items"), F.col("master").alias("master_items"),
        )
    )


def run_report_from_csv_exports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Export both sources and each matcher's results as CSV, load the exports and report on them.

    The exports stay below ``output``.  Each is read once and kept as Parquet,
    because a CSV file with line breaks in its values is read by one task.
    """
    root = output or scratch_path(spark, "exports")
    csv.write_csv(tables.tech_products(spark, base_dir), f"{root}/tech_products")
    csv.write_csv(tables.seller_products(spark, base_dir), f"{root}/seller_products")
    runs = tables.match_runs(spark, base_dir)
    paths = {model: f"{root}/match_runs/{model}" for model in MODELS}
    for model, path in paths.items():
        csv.write_csv(runs.where(F.col("model") == model).drop("model"), path)
    tech, seller = csv.load_sources(spark, f"{root}/tech_products", f"{root}/seller_products")
    loaded = cut_lineage(csv.load_match_runs(spark, paths), "loaded_runs")
    report = run_report(cut_lineage(tech, "loaded_tech"), cut_lineage(seller, "loaded_seller"), loaded)
    return write_table(report, f"{root}/report", "report")


#: DuckDB SQL for what the jobs above return.
MASTER_CATALOGUE_CSV_EXPORT = f"SELECT model, name, description, url FROM ({sql.MASTER_CATALOGUE_BY_MODEL})"

RUN_REPORT = f"""WITH tech_products AS ({CLEAN_TECH}), seller_products AS ({CLEAN_SELLER}), match_runs AS ({CLEAN_RUNS}),
sizes AS ({sql.CONSOLIDATION_COUNTS}), comparison AS ({sql.MODEL_COMPARISON}), categories AS ({sql.CATEGORY_AGREEMENT})
SELECT model, total_matches, avg_score, rate AS category_match_rate, unmatched_a, unmatched_b,
  unique_rows AS unique_items, master AS master_items
FROM comparison JOIN categories USING (model) JOIN sizes USING (model)"""
