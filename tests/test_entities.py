"""Entities, blocked matching and held-out accuracy against plain Python."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from catalink.functions.missing import MISSING_TOKENS
from catalink.operators import entities
from catalink.plans import jobs
from conftest import scale_dir


def _entities(tech, seller, links):
    """Entity records by merging sets one link at a time."""
    records = defaultdict(list)
    for r in tech:
        records["a", r["product_id"]].append((r["name"], r["description"], r["url"]))
    for r in seller:
        records["b", r["listing_id"]].append((r["product_name"], r["description"], r["seller_website"]))
    group = {key: {key} for key in records}
    for a, b in links:
        one, other = group.get(("a", a)), group.get(("b", b))
        if one and other and one is not other:
            one |= other
            for key in other:
                group[key] = one
    found = set()
    for members in {id(g): g for g in group.values()}.values():
        fields = []
        for i in range(3):
            first = None
            for key in sorted(members, key=lambda k: (k[0] == "a", k[1])):
                values = [r[i] for r in records[key] if r[i] is not None and r[i] not in MISSING_TOKENS]
                if values:
                    first = min(values)
                    break
            fields.append(first)
        side, least = min(members)
        count = sum(k[0] == "a" for k in members)
        found.add((f"{side}{least}", count, len(members) - count, *fields))
    return found


def test_reviews_overrule_links(spark):
    links = spark.createDataFrame([(1, 1), (2, 1), (None, 3)], "product_id long, listing_id long")
    labels = spark.createDataFrame(
        [(2, 1, False), (3, 4, True), (5, 5, True), (5, 5, False)], "product_id long, listing_id long, is_match boolean"
    ).selectExpr("*", "timestamp_seconds(0) AS reviewed_at")
    assert {tuple(r) for r in entities.reviewed_links(links, labels).collect()} == {(1, 1), (3, 4)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blocked_matches(spark, scale):
    base = scale_dir(scale)

    def block(name):
        return " ".join(unicodedata.normalize("NFKC", name or "").lower().split()).partition(" ")[0]

    exact = jobs.tfidf_match_run(spark, base)
    pairs = ["product_a_id", "product_b_id", "product_a_name", "product_b_name", "score"]
    named = exact.where("product_a_name IS NOT NULL AND product_b_name IS NOT NULL").select(*pairs).collect()
    want = sorted(tuple(r) for r in named if block(r["product_a_name"]) == block(r["product_b_name"]))
    rows = jobs.blocked_tfidf_match_run(spark, base).collect()
    got = sorted(tuple(r[c] for c in pairs) for r in rows if r["product_a_name"] and r["product_b_name"])
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert {r["recall"] for r in rows} == {len(rows) / exact.count()}
