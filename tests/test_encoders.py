"""Embeddings per record with encoders made up for the tests, and with real encoder files."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from catalink.plans import features
from catalink.sources import tables
from catalink.sources.layouts import load_layouts
from conftest import duck, rows_of_spark, scale_dir


def letter_encoder():
    """Factory: counts of a and b."""
    return lambda: lambda texts: np.array([[t.count("a"), t.count("b")] for t in texts], float)


def padded_letter_encoder():
    """Factory: the same per character, at most 40 of them, with noise in the padding."""

    def encode(texts):
        texts = [t[:40] for t in texts]
        width = max(map(len, texts)) or 1
        vectors, mask = np.full((len(texts), width, 2), 99.0), np.zeros((len(texts), width))
        for i, t in enumerate(texts):
            vectors[i, : len(t)] = [[c == "a", c == "b"] for c in t] or np.empty((0, 2))
            mask[i, : len(t)] = 1
        return vectors, mask

    return lambda: encode


def records(spark, base):
    """Match text of every record, repeated rows included."""
    from catalink.plans import preparation

    return [(r.source, r.record_id, r.match_text or "") for r in preparation.match_text(spark, base).collect()]


@pytest.mark.parametrize("pooled", [False, True])
def test_every_record_gets_the_vector_of_its_own_text(spark, pooled):
    base = scale_dir("sf0.001")
    want = []
    for source, record, text in records(spark, base):
        counts = np.array([text[: 40 if pooled else None].count(c) for c in "ab"], float)
        scale = len(text[:40]) if pooled else np.sqrt((counts**2).sum())
        want.append((source, record, tuple(round(x, 6) for x in counts / scale) if scale else None))
    job, factory = (features.pooled_encoder_embeddings, padded_letter_encoder) if pooled else (features.sentence_embeddings, letter_encoder)
    got = job(spark, base, encoder=factory())
    assert sorted(rows_of_spark(got, ["source", "record_id", "vector"]), key=str) == sorted(want, key=str)


def encoder_files(spark, base):
    return {r.file_name: bytes(r.content) for r in tables.read_table(spark, base, "encoder_files").collect()}


def test_files_with_unknown_columns_load_as_they_are(spark, tmp_path):
    (tmp_path / "new.csv").write_text('other_fields,product_name,colour,empty\n"a ""b""\nc",Acme, red ,N/A\n')
    row = load_layouts(spark, {"new": str(tmp_path / "new.csv")}).first()
    assert (row.file, row.record_id, row.name, row.url) == ("new", None, "Acme", None)
    assert [tuple(o) for o in row.other_fields] == [("colour", " red "), ("other_fields", 'a "b"\nc')]
