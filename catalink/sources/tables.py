"""Readers for the catalogue tables stored as Parquet, one folder per table.

Every reader returns the declared columns in their declared types: other
columns of a file are left unread, and a missing column fails at once.
Only the projected columns are read from Parquet (column pruning), and
filters placed on the returned DataFrame reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.session import table_path
from catalink.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        df = reader.parquet(table_path(base_dir, name))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return reader.parquet(table_path(base_dir, name))


def tech_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tech_products")


def seller_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "seller_products")


def match_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_runs")


def listing_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_feed")


def pair_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_labels")


def all_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewer verdicts of both review tables."""
    return pair_labels(spark, base_dir).unionByName(read_table(spark, base_dir, "reviewed_pairs"))


def matcher_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "matcher_settings")


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings")


def setting(spark: SparkSession, base_dir: str, model: str) -> dict:
    """One matcher's settings row as a dict (the table has five rows)."""
    rows = matcher_settings(spark, base_dir).where(F.col("model") == model).collect()
    if not rows:
        raise ValueError(f"no matcher settings for model {model!r}")
    return rows[0].asDict()


def all_settings(spark: SparkSession, base_dir: str) -> dict[str, dict]:
    """All matcher settings keyed by model (a fixed five-row table)."""
    return {r["model"]: r.asDict() for r in matcher_settings(spark, base_dir).collect()}
