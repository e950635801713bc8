"""Jobs that load and prepare the two sources.

Each job takes the SparkSession and the folder holding ``<table>.parquet``
inputs.  Jobs that persist a table take an optional ``output`` folder; by
default they write below the session's shared working folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.functions.missing import clean_strings, is_missing
from catalink.functions.text import full_text as full_text_expr
from catalink.functions.text import match_text as match_text_expr
from catalink.functions.text import prompt
from catalink.functions.urls import url_domain as url_domain_expr
from catalink.operators import inference, prepare
from catalink.plans.output import write_table
from catalink.session import scratch_path
from catalink.sources import csv, tables
from catalink.sources.schemas import TECH_PRODUCTS


def ingest_tech_products(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Source A with missing tokens as NULL, missing flags and URL domain.

    Fails when ``product_id`` is NULL or repeated.
    """
    tech = tables.tech_products(spark, base_dir)
    prepare.require_unique_key(tech, "product_id")
    return write_table(prepare.enrich_tech(tech), output, "tech_products_enriched")


def ingest_seller_products(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Source B with missing tokens as NULL, three flags and the seller domain."""
    seller = tables.seller_products(spark, base_dir)
    return write_table(prepare.enrich_seller(seller), output, "seller_products_enriched")


def fill_missing_descriptions(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    generator: Callable | None = None,
) -> DataFrame:
    """Source A with ``filled_description``: present descriptions kept,
    missing ones generated from name and category.

    ``generator`` is a generator factory (see :mod:`catalink.operators.inference`);
    the default is the deterministic keyword stand-in.
    """
    tech = clean_strings(tables.tech_products(spark, base_dir))
    filled = inference.fill_descriptions(tech, generator or inference.keyword_generator)
    return write_table(filled, output, "tech_products_filled")


def csv_round_trip(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write source A as headed CSV and read every written file back."""
    target = output or scratch_path(spark, "tech_products_csv")
    csv.write_csv(tables.tech_products(spark, base_dir), target)
    return csv.read_csv(spark, target, TECH_PRODUCTS)


def _ids_and(spark: SparkSession, base_dir: str, a_cols: dict[str, str], b_cols: dict[str, str]) -> DataFrame:
    """Both sources as ``source, record_id`` plus the renamed columns."""
    a = tables.tech_products(spark, base_dir).select(
        F.lit("a").alias("source"),
        F.col("product_id").alias("record_id"),
        *[F.col(old).alias(new) for new, old in a_cols.items()],
    )
    b = tables.seller_products(spark, base_dir).select(
        F.lit("b").alias("source"),
        F.col("listing_id").alias("record_id"),
        *[F.col(old).alias(new) for new, old in b_cols.items()],
    )
    return a.unionByName(b)


def url_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain of every source A url and source B seller website."""
    urls = _ids_and(spark, base_dir, {"url": "url"}, {"url": "seller_website"})
    return urls.select("source", "record_id", "url", url_domain_expr("url").alias("domain"))


def _first_rows(df: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows per source by record id (``WindowGroupLimit`` keeps at
    most ``n`` rows per task and source before the shuffle)."""
    w = Window.partitionBy("source").orderBy("record_id")
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


def domain_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five rows with a url per source, with the derived domain."""
    urls = _ids_and(spark, base_dir, {"url": "url"}, {"url": "seller_website"})
    present = urls.where(~is_missing("url"))
    return _first_rows(present, 5).select(
        "source", "position", "record_id", "url", url_domain_expr("url").alias("domain")
    )


def source_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three records of each source with name, description and url."""
    rows = _ids_and(
        spark,
        base_dir,
        {"name": "name", "description": "description", "url": "url"},
        {"name": "product_name", "description": "description", "url": "seller_website"},
    )
    return _first_rows(rows, 3).select("source", "position", "record_id", "name", "description", "url")


def canonical_tech_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source A as ``record_id, name, features`` canonical records."""
    return prepare.canonical_records(clean_strings(tables.tech_products(spark, base_dir)), "tech")


def canonical_seller_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source B as ``record_id, name, features`` canonical records."""
    return prepare.canonical_records(clean_strings(tables.seller_products(spark, base_dir)), "seller")


def match_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text each matcher compares, for every record of both sources."""
    rows = _ids_and(
        spark,
        base_dir,
        {"name": "name", "description": "description", "category": "category"},
        {"name": "product_name", "description": "description", "category": "main_category"},
    )
    return rows.select("source", "record_id", match_text_expr("name", "description", "category").alias("match_text"))


def full_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each canonical record flattened into one 'name field: value ...' line."""
    a = canonical_tech_records(spark, base_dir)
    b = canonical_seller_records(spark, base_dir)
    out = []
    for source, recs, fields in (("a", a, prepare.TECH_FEATURES), ("b", b, prepare.SELLER_FEATURES)):
        out.append(
            recs.select(
                F.lit(source).alias("source"),
                "record_id",
                full_text_expr("name", "features", fields).alias("full_text"),
            )
        )
    return out[0].unionByName(out[1])


def description_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation prompt for every source A row whose description is missing."""
    tech = tables.tech_products(spark, base_dir)
    return tech.where(is_missing("description")).select("product_id", prompt("name", "category").alias("prompt"))
