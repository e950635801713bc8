"""Vector compression and exact search against plain loops over made-up vectors."""

import hashlib
from collections import defaultdict
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalink.llm import top_scores, vector_codes

RNG = np.random.default_rng(5)


def vector_table(spark, rows):
    """Vectors with columns that clash with names used inside the operators."""
    return spark.createDataFrame(
        [(i, v, label, 0, 1) for i, v, label in rows],
        "vec_id long, embedding array<float>, label int, error int, segment int",
    ).repartition(3)


def made_up_vectors(n, size=8):
    centres = RNG.normal(size=(6, size))
    rows = [[float(np.float32(x)) for x in centres[i % 6] + RNG.normal(size=size) * 0.2] for i in range(n)]
    return [(i * 3, v, i % 4 or None) for i, v in enumerate(rows)]


def odd_rows(size=8):
    return [(1, None, 1), (4, [nan] * size, 1), (7, [inf] * size, None), (10, [None] + [0.5] * (size - 1), 2)]


def whole(rows):
    return [(i, [floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and isfinite(x) for x in v)]


def plain_codes(rows, parts, entries, rounds):
    rows = whole(rows)
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v, _ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for pieces in cut.values():
                own[nearest(pieces[p], book)[1]].append(pieces[p])
            books[p] = [[sum(x) // len(own[e]) for x in zip(*own[e])] if own[e] else entry for e, entry in enumerate(book)]
    out, by_label = [], defaultdict(int)
    for i, _, label in rows:
        found = [nearest(piece, book) for piece, book in zip(cut[i], books)]
        error = sum(f[0] for f in found)
        by_label[label] += error
        out.append((i, "".join(f"{f[1]:02x}" for f in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("entries, copies", [(40, 1), (64, 3), (256, 1)])
def test_codes_equal_plain_loops(spark, entries, copies):
    base = made_up_vectors(120)
    rows = [(i * copies + c, v, label) for i, v, label in base for c in range(copies)]  # copies tie
    got = vector_codes.compress_vectors(vector_table(spark, rows), parts=4, entries=entries)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows, 4, entries, 4)


def test_vectors_that_are_not_finite_are_left_out(spark):
    rows = made_up_vectors(30) + odd_rows()
    assert sorted(map(tuple, vector_codes.compress_vectors(vector_table(spark, rows)).collect())) == plain_codes(rows, 4, 256, 4)
    assert vector_codes.compress_vectors(vector_table(spark, [])).collect() == []
    assert top_scores.top_scores(vector_table(spark, []), F.lit(True)).collect() == []


def test_the_tree_rules_out_most_entries_and_none_that_is_nearest(monkeypatch):
    entries = np.floor(np.concatenate([RNG.normal(c, 0.05, (32, 4)) for c in range(8)]) * 1024)
    points = np.floor(np.concatenate([RNG.normal(c, 0.05, (200, 4)) for c in range(8)]) * 1024)
    seen, squares = [], vector_codes._squares
    tree = vector_codes.NearestEntry(entries)
    monkeypatch.setattr(vector_codes, "_squares", lambda a, b: seen.append(len(a) * len(b)) or squares(a, b))
    place, least = tree.nearest(points)
    every = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (place == every.argmin(1)).all() and (least == every.min(1)).all()
    assert sum(seen) < every.size / 3


def plain_top(rows, k):
    rows = whole(rows)
    out = []
    for q, vector, _ in rows:
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v, _ in rows if i != q)[:k]
            out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_top_scores_equal_plain_loops(spark, monkeypatch, scale):
    monkeypatch.setattr(top_scores, "SEGMENT_ROWS", 90)
    monkeypatch.setattr(top_scores, "BLOCK_ROWS", 7)
    monkeypatch.setattr(top_scores, "BLOCKS_AT_ONCE", 2)
    rows = [(i, [float(np.float32(x * scale)) for x in v], label) for i, v, label in made_up_vectors(300)]
    rows += [(i + 1, v, label) for i, v, label in rows[:40]]  # equal vectors tie
    got = top_scores.top_scores(vector_table(spark, rows + odd_rows() + rows[:50]), F.col("vec_id") % 5 == 0, 10)
    assert sorted(map(tuple, got.collect())) == plain_top(rows, 10)


def test_fewer_candidates_than_asked_for(spark):
    rows = made_up_vectors(4)
    got = top_scores.top_scores(vector_table(spark, rows), F.col("vec_id") % 5 == 0, 10)
    assert sorted(map(tuple, got.collect())) == plain_top(rows, 10)
