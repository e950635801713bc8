"""Preparing the two sources: cleaning, flags, domains, canonical records.

Source A (``tech_products``) and source B (``seller_products``) arrive with
missing values spelled as CSV tokens.  These operators turn them into NULL,
add the ``<col>_missing`` flags and URL domains, and reshape rows into the
canonical ``record_id, name, features`` form the matchers consume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.missing import clean_strings
from catalink.functions.text import match_text
from catalink.functions.urls import url_domain

TECH_FLAG_COLUMNS = ("description", "url")
SELLER_FLAG_COLUMNS = ("seller_website", "categories", "headquarters")

TECH_FEATURES = ("slug", "url", "category", "parent_category", "domain", "filled_description")
SELLER_FEATURES = ("description", "seller_website", "main_category", "overview", "categories")


def missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<col>_missing`` (true when NULL) for each of ``columns``."""
    return df.withColumns({f"{c}_missing": F.col(c).isNull() for c in columns})


def with_domain(df: DataFrame, url_col: str, out: str = "domain") -> DataFrame:
    """Add the URL domain of ``url_col`` ('' when NULL or without '//')."""
    return df.withColumn(out, url_domain(F.col(url_col)))


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise if ``key`` is NULL or repeated anywhere in ``df``.

    One aggregation pass; only two numbers reach the driver.
    """
    row = df.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("extra"),
    ).first()
    nulls = row["nulls"]
    extra = row["extra"] - nulls + (1 if nulls else 0)
    if nulls:
        raise ValueError(f"{key} is NULL in {nulls} rows")
    if extra:
        raise ValueError(f"{key} repeats in {extra} rows")


def enrich_tech(tech: DataFrame) -> DataFrame:
    """Source A with missing tokens as NULL, two flags and ``domain``."""
    cleaned = clean_strings(tech)
    return with_domain(missing_flags(cleaned, TECH_FLAG_COLUMNS), "url")


def enrich_seller(seller: DataFrame) -> DataFrame:
    """Source B with missing tokens as NULL, three flags and ``domain``."""
    cleaned = clean_strings(seller)
    return with_domain(missing_flags(cleaned, SELLER_FLAG_COLUMNS), "seller_website")


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def select_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Project through a ``{new: old}`` map, skipping absent old columns."""
    present = set(df.columns)
    return df.select(*[F.col(old).alias(new) for new, old in column_map.items() if old in present])


def _struct_of(df: DataFrame, fields: Sequence[str]) -> F.Column:
    present = set(df.columns)
    return F.struct(
        *[
            (F.col(f) if f in present else F.lit(None).cast(T.StringType())).alias(f)
            for f in fields
        ]
    )


def canonical_records(df: DataFrame, mode: str) -> DataFrame:
    """Nest a cleaned source into ``record_id, name, features``.

    ``mode`` is ``"tech"`` (source A) or ``"seller"`` (source B).  A feature
    column absent from ``df`` becomes NULL.  For source A the
    ``filled_description`` feature falls back to ``description`` and
    ``domain`` is derived from ``url`` when not present.
    """
    if mode == "tech":
        if "domain" not in df.columns and "url" in df.columns:
            df = with_domain(df, "url")
        if "filled_description" not in df.columns and "description" in df.columns:
            df = df.withColumn("filled_description", F.col("description"))
        return df.select(
            F.col("product_id").alias("record_id"),
            F.col("name"),
            _struct_of(df, TECH_FEATURES).alias("features"),
        )
    if mode == "seller":
        return df.select(
            F.col("listing_id").alias("record_id"),
            F.col("product_name").alias("name"),
            _struct_of(df, SELLER_FEATURES).alias("features"),
        )
    raise ValueError(f"unknown mode {mode!r}; expected 'tech' or 'seller'")


def _cleaned(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return clean_strings(df, [c for c in df.columns if c not in keep])


def tech_match_records(tech: DataFrame, description_col: str = "description", keep: Sequence[str] = ()) -> DataFrame:
    """Source A rows as ``record_id, name, description, category, text``.

    ``text`` is the match text of name, description (or another description
    column such as ``filled_description``) and category.  Values are
    cleaned of missing tokens.  Columns named by ``keep`` follow unchanged.
    """
    t = _cleaned(tech, keep)
    return t.select(
        F.col("product_id").alias("record_id"),
        "name",
        F.col(description_col).alias("description"),
        "category",
        match_text("name", description_col, "category").alias("text"),
        *keep,
    )


def seller_match_records(
    seller: DataFrame, category_col: str | None = "main_category", keep: Sequence[str] = ()
) -> DataFrame:
    """Source B rows as ``record_id, name, description, category, text``.

    ``category_col=None`` leaves the category out of the text and details.
    Columns named by ``keep`` follow unchanged.
    """
    s = _cleaned(seller, keep)
    cat = F.col(category_col) if category_col else F.lit(None).cast("string")
    parts = ["product_name", "description"] + ([category_col] if category_col else [])
    return s.select(
        F.col("listing_id").alias("record_id"),
        F.col("product_name").alias("name"),
        "description",
        cat.alias("category"),
        match_text(*parts).alias("text"),
        *keep,
    )
