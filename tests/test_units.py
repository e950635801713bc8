"""Hand-worked cases and brute-force checks on small frames built here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalink.functions.text import match_text, normalized_name, terms
from catalink.functions.urls import url_domain
from catalink.operators import  graph, tfidf, tiles
from catalink.operators.ensemble import fuse_runs


def test_url_domain_examples(spark):
    cases = {
        "https://WWW.Example.com/a?b": "example.com",
        "//cdn.example.com/x": "cdn.example.com",
        "http://www.example.com:8080/": "example.com:8080",
        "https://awww.example.com": "aexample.com",
        "example.com/a": "",
        "  https://x.org#frag": "x.org",
        "ht\ttps://tab.example.com/": "tab.example.com",
        "   ": "",
        None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r["u"]: r["d"] for r in df.select("u", url_domain("u").alias("d")).collect()}
    assert got == cases


def test_match_text_skips_missing_parts(spark):
    df = spark.createDataFrame(
        [("Alpha", None, "CMS"), ("", "N/A", "x"), (" ", "nan", None), (None, None, None)],
        "a string, b string, c string",
    )
    got = [r[0] for r in df.select(match_text("a", "b", "c")).collect()]
    assert got == ["Alpha CMS", "x", " ", ""]


def test_terms_words_and_pairs(spark):
    df = spark.createDataFrame([("Red-Widget a RED widget_2 É",)], "t string")
    got = df.select(terms("t")).first()[0]
    assert got == ["red", "widget", "red", "widget_2", "red widget", "widget red", "red widget_2"]


def _vocab_frames(spark, a_texts, b_texts):
    a = spark.createDataFrame([(i, t) for i, t in enumerate(a_texts)], "record_id long, text string")
    b = spark.createDataFrame([(i, t) for i, t in enumerate(b_texts)], "record_id long, text string")
    a_t = tfidf.distinct_texts(tfidf.with_text_key(a))
    b_t = tfidf.distinct_texts(tfidf.with_text_key(b))
    a_c, b_c = tfidf.term_counts(a_t), tfidf.term_counts(b_t)
    vocab = tfidf.fit_vocabulary(a_t, a_c, n_docs=len(a_texts))
    return a_t, b_t, vocab, tfidf.transform(a_c, vocab), tfidf.transform(b_c, vocab)


def test_tfidf_hand_check(spark):
    a_t, b_t, vocab, va, vb = _vocab_frames(spark, ["red widget", "blue widget"], ["the red widget deluxe", "widget"])
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["widget"] == pytest.approx(1.0)
    assert idf["red"] == pytest.approx(1.405465, abs=1e-6)
    assert idf["red widget"] == pytest.approx(1.405465, abs=1e-6)
    pairs = tfidf.cosine_join(va, vb, vocab, 0.4)
    texts = {(r["tk1"], r["tk2"]): r["text"] for r in a_t.unionByName(b_t).collect()}
    scores = {(texts[(r.a1, r.a2)], texts[(r.b1, r.b2)]): r.score for r in pairs.collect()}
    assert scores[("red widget", "the red widget deluxe")] == pytest.approx(1.0)
    assert scores[("red widget", "widget")] == pytest.approx(0.449436, abs=1e-6)
    assert scores[("blue widget", "widget")] == pytest.approx(0.449436, abs=1e-6)


def test_prefix_filter_loses_no_pair(spark):
    """The pruned join equals a brute-force cosine over all text pairs."""
    rng = random.Random(3)
    vocab_words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]
    a_texts = [" ".join(rng.choices(vocab_words, k=rng.randint(1, 5))) for _ in range(40)]
    b_texts = [" ".join(rng.choices(vocab_words, k=rng.randint(1, 5))) for _ in range(60)]
    a_t, b_t, vocab, va, vb = _vocab_frames(spark, a_texts, b_texts)
    for t in (0.3, 0.6, 0.9):
        got = {(r.a1, r.a2, r.b1, r.b2) for r in tfidf.cosine_join(va, vb, vocab, t).where(F.col("score") >= t).collect()}
        wa = {}
        for r in va.collect():
            wa.setdefault((r.tk1, r.tk2), {})[r.term] = r.weight
        wb = {}
        for r in vb.collect():
            wb.setdefault((r.tk1, r.tk2), {})[r.term] = r.weight
        want = set()
        for ka, x in wa.items():
            for kb, y in wb.items():
                s = sum(v * y.get(term, 0.0) for term, v in x.items())
                if s >= t:
                    want.add((*ka, *kb))
        assert got == want


def test_texts_that_share_common_words_only_are_not_compared(spark):
    """Common words alone make no candidates, however many texts have them."""
    texts = [f"common words everywhere thing{i} item{i} part{i} kind{i} sort{i}" for i in range(150)]
    _, _, vocab, va, _ = _vocab_frames(spark, texts, texts[:1])
    order = vocab.select("term", F.col("rank").alias("ord"))
    rows = tfidf._by_text(va, order)
    assert rows.count() == 150
    assert tfidf.close_texts(rows, rows, 0.8).count() < 150 * 150 / 20
    assert tfidf.close_texts(rows, None, 0.8).count() < 150 * 150 / 20


def test_copies_dealt_to_tiles_grow_no_faster_than_the_input():
    def copies(a: int, b: int) -> int:
        rows = tiles.tile_size(a, b, 128, 12)
        return a * math.ceil(b / rows) + b * math.ceil(a / rows)

    assert copies(600_000, 1_500_000) <= 11 * copies(60_000, 150_000)


def test_ensemble_hand_check(spark):
    runs = spark.createDataFrame(
        [("faiss", 1, 2, 0.90), ("semantic", 1, 2, 0.90), ("bert", 1, 2, 0.84), ("bert", 1, 2, 0.80),
         ("faiss", 3, 4, None), ("bert", 5, 6, 0.85)],
        "model string, product_a_id long, product_b_id long, match_score double",
    )
    got = {(r.product_a_id, r.product_b_id): (round(r.score, 6), r.n_models)
           for r in fuse_runs(runs, {"faiss": 0.45, "semantic": 0.5, "bert": 0.05}).collect()}
    assert got == {(1, 2): (0.897, 3), (5, 6): (0.85, 1)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(50)]
    chain = [(100 + i, 101 + i) for i in range(40)]
    all_edges = edges + chain
    df = spark.createDataFrame(all_edges, "src long, dst long")
    got = {r.node: r.label for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in all_edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    want = {}
    for u, v in all_edges:
        for x in (u, v):
            want[x] = min(n for n in parent if find(n) == find(x))
    assert got == want


def test_greedy_assignment_matches_sequential(spark):
    rng = random.Random(2)
    pairs = {(rng.randint(0, 15), rng.randint(0, 15)): round(rng.random(), 2) for _ in range(80)}
    rows = [("m", a, b, s) for (a, b), s in pairs.items()]
    df = spark.createDataFrame(rows, "model string, a long, b long, s double")
    got = {(r.a, r.b) for r in graph.greedy_assignment(df, "a", "b", "s", ["model"]).collect()}
    used_a, used_b, want = set(), set(), set()
    for (a, b), s in sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1])):
        if a not in used_a and b not in used_b:
            want.add((a, b))
            used_a.add(a)
            used_b.add(b)
    assert got == want


def test_components_of_a_long_shuffled_chain(spark, monkeypatch):
    """Rounds grow with the logarithm of a chain's length in any id order,
    and ids above 2**53 survive."""
    ids = list(range(2**60, 2**60 + 1000))
    random.Random(4).shuffle(ids)
    rounds = []
    step = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda *a: rounds.append(1) or step(*a))
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = graph.connected_components(df).collect()
    assert len(got) == 1000 and {r.label for r in got} == {2**60}
    assert len(rounds) < 20


def test_greedy_assignment_of_a_block_of_equal_scores(spark, monkeypatch):
    m = 60
    df = spark.range(m).selectExpr("id as a").crossJoin(spark.range(m).selectExpr("id + 100 as b"))
    df = df.selectExpr("a", "b", "0.9D as s")
    rounds = []
    step = graph._equal_blocks
    monkeypatch.setattr(graph, "_equal_blocks", lambda *a: rounds.append(1) or step(*a))
    got = {(r.a, r.b) for r in graph.greedy_assignment(df, "a", "b", "s").collect()}
    assert got == {(i, i + 100) for i in range(m)} and len(rounds) == 1


def test_normalized_name(spark):
    df = spark.createDataFrame([("  Ｆｏｏ　 Bar\t",), ("   ",), (None,)], "n string")
    assert [r[0] for r in df.select(normalized_name("n")).collect()] == ["foo bar", None, None]


def test_csv_exports_round_trip(spark):
    import tempfile

    from catalink.sources import csv

    from catalink.sources.schemas import MATCH_RUNS

    # Made-up rows with the characters CSV exports get wrong.
    rows = [
        (1, 2, 'a, "quoted"\nline', " lead", None, "d", "x\ty", "c", 0.85),
        (2, 3, None, "N/A", "", "e", "ünï", None, None),
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MATCH_RUNS.fields if f.name != "model")
    df = spark.createDataFrame(rows, schema)
    folder = tempfile.mkdtemp(prefix="csv-")
    csv.write_csv(df, f"{folder}/faiss")
    csv.write_csv(df.where("product_a_id = 1"), f"{folder}/tfidf")
    runs = csv.load_match_runs(spark, {"faiss": f"{folder}/faiss", "tfidf": f"{folder}/tfidf"})
    got = sorted(tuple(r) for r in runs.collect())
    assert got == [
        ("faiss", 1, 2, 'a, "quoted"\nline', " lead", None, "d", "x\ty", "c", 0.85),
        ("faiss", 2, 3, None, None, None, "e", "ünï", None, None),
        ("tfidf", 1, 2, 'a, "quoted"\nline', " lead", None, "d", "x\ty", "c", 0.85),
    ]


def test_stop_words_are_removed_before_pairs(spark):
    from catalink.functions.text import english_stop_words

    stop = english_stop_words()
    assert "the" in stop and "widget" not in stop
    df = spark.createDataFrame([("The red and the blue widget",)], "t string")
    assert df.select(terms("t", stop)).first()[0] == ["red", "blue", "widget", "red blue", "blue widget"]
