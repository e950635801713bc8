"""Checks of jobs whose results have bounds rather than one exact answer,
and of jobs compared with brute force computed here in Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from catalink.functions.urls import url_domain
from catalink.plans import jobs, profiling
from conftest import scale_dir


def _pdf(base: str, table: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{base}/{table}.parquet')").df()


def test_approx_distinct_names_within_five_percent(spark):
    base = scale_dir("sf0.01")
    seller = _pdf(base, "seller_products")
    names = seller["product_name"].str.strip().str.lower()
    exact = {}
    for cat, name in zip(seller["main_category"], names):
        if name is None or name == "" or (isinstance(name, float) and math.isnan(name)):
            continue
        key = None if cat is None or (isinstance(cat, float) and math.isnan(cat)) else cat
        exact.setdefault(key, set()).add(name)
    got = {r.main_category: r.approx_names for r in profiling.approx_distinct_names(spark, base).collect()}
    for cat, values in exact.items():
        assert abs(got[cat] - len(values)) <= 0.05 * len(values)


def test_approx_quantiles_within_rank_error(spark):
    base = scale_dir("sf0.01")
    runs = _pdf(base, "match_runs")
    got = profiling.approx_score_quantiles(spark, base).collect()
    for r in got:
        vals = sorted(v for v in runs[runs["model"] == r.model]["match_score"] if not math.isnan(v))
        n = len(vals)
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in ok)
        assert r.p50 <= r.p90 <= r.p99


def test_heavy_domains_bounds(spark):
    base = scale_dir("sf0.01")
    got = {r.domain: r.approx_rows for r in profiling.approx_heavy_seller_domains(spark, base).collect()}
    exact = Counter(
        r.domain for r in spark.read.parquet(f"{base}/seller_products.parquet")
        .select(url_domain("seller_website").alias("domain")).collect()
        if r.domain != ""
    )
    n = spark.read.parquet(f"{base}/seller_products.parquet").count()
    for d, c in exact.items():
        if c >= 0.011 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, c in got.items():
        assert abs(c - exact[d]) <= 0.001 * n


def _norm(name):
    if name is None or (isinstance(name, float) and math.isnan(name)):
        return None
    n = " ".join(unicodedata.normalize("NFKC", name).lower().split())
    return n or None


def test_exact_name_overlap_matches_python(spark):
    base = scale_dir("sf0.01")
    a = Counter(n for n in map(_norm, _pdf(base, "tech_products")["name"]) if n)
    b = Counter(n for n in map(_norm, _pdf(base, "seller_products")["product_name"]) if n)
    want = {k: (a[k], b[k], a[k] * b[k]) for k in a if k in b}
    got = {r.norm_name: (r.a_rows, r.b_rows, r.pairs) for r in profiling.exact_name_overlap(spark, base).collect()}
    assert got == want
    blocks = profiling.blocking_candidate_counts(spark, base)
    total = blocks.agg(F.sum("candidate_pairs")).first()[0]
    assert total >= sum(v[2] for v in want.values())


def test_ensemble_run_is_union_of_members(spark):
    base = scale_dir("sf0.01")
    members = {
        "faiss": jobs.topk_cosine_match_run(spark, base),
        "semantic": jobs.threshold_cosine_match_run(spark, base),
        "bert": jobs.pooled_encoder_match_run(spark, base),
    }
    scores = {}
    for m, df in members.items():
        for r in df.select("product_a_id", "product_b_id", "score").collect():
            scores.setdefault((r[0], r[1]), {})[m] = r[2]
    ens = {(r[0], r[1]): r[2] for r in jobs.ensemble_match_run(spark, base)
           .select("product_a_id", "product_b_id", "score").collect()}
    assert set(ens) == set(scores)
    weights = {"faiss": 0.45, "semantic": 0.5, "bert": 0.05}
    for pair, s in ens.items():
        found = scores[pair]
        want = sum(weights[m] * v for m, v in found.items()) / sum(weights[m] for m in found)
        assert s == pytest.approx(want, abs=1e-9)
        assert min(found.values()) - 1e-9 <= s <= max(found.values()) + 1e-9


def test_full_text_matches_python(spark):
    from catalink.plans import preparation

    base = scale_dir("sf0.01")
    recs = {("a", r.record_id): r for r in preparation.canonical_tech_records(spark, base).collect()}
    recs.update({("b", r.record_id): r for r in preparation.canonical_seller_records(spark, base).collect()})
    got = [(r.source, r.record_id, r.full_text) for r in preparation.full_text(spark, base).collect()]
    assert len(got) == 2100
    for source, rid, text in got:
        r = recs[(source, rid)]
        parts = [r.name or ""] + [f"{k}: {v}" for k, v in r.features.asDict().items() if v is not None]
        assert text == " ".join(parts).strip()
