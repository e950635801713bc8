"""Plan checks: no cartesian products or row-at-a-time Python in the
matchers, and scans read only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalink.functions.keys import among
from catalink.operators import tfidf
from catalink.operators.matches import expand_text_pairs
from catalink.operators.prepare import seller_match_records, tech_match_records
from catalink.plans import features, preparation
from catalink.sources import tables
from conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tfidf_join_has_no_cartesian_product(spark):
    base = scale_dir("sf0.001")
    a = tfidf.with_text_key(tech_match_records(tables.tech_products(spark, base)))
    b = tfidf.with_text_key(seller_match_records(tables.seller_products(spark, base)))
    at, bt = tfidf.distinct_texts(a), tfidf.distinct_texts(b)
    ac, bc = tfidf.term_counts(at), tfidf.term_counts(bt)
    vocab = tfidf.fit_vocabulary(at, ac, n_docs=60)
    plan = _plan(tfidf.cosine_join(tfidf.transform(ac, vocab), tfidf.transform(bc, vocab), vocab, 0.8))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(preparation.url_domain(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,url:string>" in plan
    assert "ReadSchema: struct<listing_id:bigint,seller_website:string>" in plan


def test_terms_are_never_shuffled(spark):
    """Terms take several times the room of their text."""
    base = scale_dir("sf0.001")
    assert "Exchange" not in _plan(features.tfidf_terms(spark, base))
    texts = tfidf.distinct_texts(tfidf.with_text_key(tech_match_records(tables.tech_products(spark, base))))
    per_text = tfidf.term_counts(texts).groupBy("tk1", "tk2").count()
    assert _plan(per_text).count("Exchange") == _plan(texts).count("Exchange")


def test_vocabulary_reads_its_texts_once(spark):
    texts = tfidf.distinct_texts(tfidf.with_text_key(tech_match_records(tables.tech_products(spark, scale_dir("sf0.001")))))
    plan = _plan(tfidf.fit_vocabulary(texts, tfidf.term_counts(texts), n_docs=60))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_dense_vectors_are_never_shuffled(spark):
    plan = _plan(features.pooled_encoder_embeddings(spark, scale_dir("sf0.001")))
    assert "Join" not in plan and plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_texts_are_shuffled_once(spark):
    records = tfidf.with_text_key(tech_match_records(tables.tech_products(spark, scale_dir("sf0.001"))))
    assert _plan(tfidf.distinct_texts(records)).count("Exchange") == 1


def test_only_matched_records_are_shuffled(spark):
    """Details of records without a match never leave their task."""
    records = spark.range(2000).select(
        F.col("id").alias("tk1"), F.lit(0).cast("long").alias("tk2"), F.col("id").alias("record_id"),
        *[F.lit("x").alias(c) for c in ("name", "description", "category")],
    )
    pairs = spark.createDataFrame([(5, 0, 7, 0, 0.9), (5, 0, 5, 0, 1.0)], "a1 long, a2 long, b1 long, b2 long, score double")
    found = expand_text_pairs(pairs, records, records)
    assert _plan(found).count("LeftSemi") == 2
    assert {(r.product_a_id, r.product_b_id) for r in found.collect()} == {(5, 7), (5, 5)}
    assert among(records, "tk1", pairs, "b1").count() < 10
