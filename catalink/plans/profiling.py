"""Jobs that profile the sources and size the keys used for linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import approx, profile
from catalink.sources import tables


def _sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.tech_products(spark, base_dir), tables.seller_products(spark, base_dir)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of both sources: type, rows, non-NULL and missing counts."""
    a, b = _sources(spark, base_dir)
    return profile.table_profile({"tech_products": a, "seller_products": b})


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier row, over all columns and without the id."""
    a, b = _sources(spark, base_dir)
    return profile.duplicate_counts("tech_products", a).unionByName(
        profile.duplicate_counts("seller_products", b)
    )


def top_repeated_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most repeated names per source."""
    return profile.top_repeated_names(*_sources(spark, base_dir))


def seller_domain_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty largest seller domains with shares and cumulative shares."""
    return profile.seller_domain_concentration(tables.seller_products(spark, base_dir))


def exact_name_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names found in both sources with rows and pairs."""
    return profile.exact_name_overlap(*_sources(spark, base_dir))


def blocking_candidate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-word blocks found in both sources with candidate pair counts."""
    return profile.blocking_candidate_counts(*_sources(spark, base_dir))


def shared_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL domains found in both sources with rows per side."""
    return profile.shared_domain_counts(*_sources(spark, base_dir))


def approx_distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct names per source B main category."""
    return approx.approx_distinct_names(tables.seller_products(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per model."""
    return approx.approx_score_quantiles(tables.match_runs(spark, base_dir))


def approx_heavy_seller_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller domains with at least one percent of all listings."""
    return approx.heavy_seller_domains(tables.seller_products(spark, base_dir))
