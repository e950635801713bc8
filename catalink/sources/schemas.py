"""Declared schemas of the input tables (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TECH_PRODUCTS = _schema(
    ("product_id", L),
    ("name", S),
    ("slug", S),
    ("url", S),
    ("category", S),
    ("parent_category", S),
    ("description", S),
)

SELLER_PRODUCTS = _schema(
    ("listing_id", L),
    ("product_name", S),
    ("description", S),
    ("seller_website", S),
    ("main_category", S),
    ("overview", S),
    ("categories", S),
    ("headquarters", S),
)

MATCH_RUNS = _schema(
    ("model", S),
    ("product_a_id", L),
    ("product_b_id", L),
    ("product_a_name", S),
    ("product_b_name", S),
    ("product_a_description", S),
    ("product_b_description", S),
    ("product_a_category", S),
    ("product_b_category", S),
    ("match_score", D),
)

LISTING_FEED = _schema(
    ("change_id", L),
    ("listing_id", L),
    ("op", S),
    ("product_name", S),
    ("description", S),
    ("seller_website", S),
    ("main_category", S),
    ("event_time", TS),
    ("ingest_time", TS),
)

PAIR_LABELS = _schema(
    ("label_id", L),
    ("product_id", L),
    ("listing_id", L),
    ("is_match", T.BooleanType()),
    ("reviewer", S),
    ("reviewed_at", TS),
)

MATCHER_SETTINGS = _schema(
    ("model", S),
    ("threshold", D),
    ("comparison", S),
    ("top_k", T.IntegerType()),
    ("ensemble_weight", D),
    ("max_terms", T.IntegerType()),
)

EMBEDDINGS = _schema(
    ("vec_id", L),
    ("embedding", T.ArrayType(T.FloatType())),
    ("label", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "tech_products": TECH_PRODUCTS,
    "seller_products": SELLER_PRODUCTS,
    "match_runs": MATCH_RUNS,
    "listing_feed": LISTING_FEED,
    "pair_labels": PAIR_LABELS,
    "reviewed_pairs": PAIR_LABELS,
    "matcher_settings": MATCHER_SETTINGS,
    "embeddings": EMBEDDINGS,
}

MODELS: tuple[str, ...] = ("faiss", "semantic", "tfidf", "bert", "ensemble")
