"""Entities without rejected pairs: the laws they keep, on random graphs and on the tables."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from catalink.operators import conflicts, entities
from catalink.sources import tables
from conftest import rows_of_spark, scale_dir


def components(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        label[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def keeps_the_laws(cluster, links, confirmed, rejected):
    """``cluster`` maps nodes to clusters."""
    assert all(cluster[a] != cluster[b] for a, b in rejected)
    inside = components(cluster, [(a, b) for a, b in links if cluster[a] == cluster[b]])
    assert all(len({inside[n] for n in cluster if cluster[n] == c}) == 1 for c in set(cluster.values()))
    apart = {frozenset((cluster[a], cluster[b])) for a, b in rejected}
    assert all(cluster[a] == cluster[b] or frozenset((cluster[a], cluster[b])) in apart for a, b in links)
    for given in (confirmed, links):
        own = defaultdict(set)
        for node, label in components(cluster, given).items():
            own[label].add(node)
        for group in own.values():
            if not any(a in group and b in group for a, b in rejected):
                assert len({cluster[n] for n in group}) == 1


def test_random_graphs_keep_the_laws(spark):
    rng = random.Random(4)
    links = {(2 * rng.randrange(30), 2 * rng.randrange(30) + 1) for _ in range(50)}
    links |= {(1000, 2 * i + 2001) for i in range(16)}  # one product with many listings
    nodes = {n for link in links for n in link}
    pairs = {(2 * rng.randrange(30), 2 * rng.randrange(30) + 1) for _ in range(40)} | {(1000, 2005), (1000, 2011)}
    pairs |= {(2 * i + 2001, 2 * i + 2003) for i in range(6, 14)}  # listings of it that reject each other
    rejected = {p for p in pairs if set(p) <= nodes and p not in links}
    confirmed = {link for link in links if rng.random() < 0.4}
    rows = [(a, b, (a, b) in confirmed) for a, b in links]
    table = spark.createDataFrame(rows, "src long, dst long, confirmed boolean")
    found = conflicts.clusters_without_conflicts(table, spark.createDataFrame(list(rejected), "src long, dst long"))
    cluster = {r.node: r.label for r in found.collect()}
    assert set(cluster) == nodes
    keeps_the_laws(cluster, links, confirmed, rejected)


def test_a_rejected_pair_splits_a_chain(spark):
    tech = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    seller = spark.createDataFrame([(1,), (2,), (2,), (7,)], "listing_id long")
    links = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 99)], "product_id long, listing_id long")
    reviews = spark.createDataFrame(
        [(1, 1, 2, False, "reviewer", None)], "label_id long, product_id long, listing_id long, is_match boolean, reviewer string, reviewed_at timestamp"
    )
    runs = [rows_of_spark(entities.conflict_free_entities(tech, seller, rows, reviews)) for rows in (links, links.orderBy(F.desc("listing_id")))]
    assert runs[0] == runs[1]
    got = {r[:2]: r[2:] for r in runs[0]}
    assert len(got) == 6 and got["a", 3] == ("a3", 1) and got["b", 7] == ("b7", 1)
    assert len({got[k] for k in (("a", 1), ("a", 2), ("b", 1), ("b", 2))}) == 2 and got["a", 1] != got["b", 2]
