"""Tokenizing, packing and the token store, against the tokenizer itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from catalink.llm import packing, token_store, tokens
from catalink.llm.queries import word_tokenizer
from catalink.llm.tokens import TextEncoder
from catalink.session import scratch_path

# Made-up texts with the cases that splitting at white space could get wrong.
TEXTS = [
    "It's a test, isn't it?  I'M sure -- 12.5% of\tall", "", None, "a\x1cb\x1d c", "<|endoftext|>x <|end", "ΑΣ İx é ①２ ß ÉCOLE,",
    "éa ́b", "don't_stop ... !!!", "x" * 300, " \n ", "lorem ipsum " * 9000, "It's a test, isn't it?  I'M sure -- 12.5% of\tall",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else None, t, "x", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, piece int")


def expected():
    tokenizer = Tokenizer.from_file(word_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_encoder_equals_the_tokenizer():
    ids, bounds = TextEncoder(word_tokenizer(), 1).encode([t or "" for t in TEXTS])
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected()


def test_encoder_takes_texts_as_they_lie_in_a_batch(monkeypatch):
    monkeypatch.setattr(tokens, "ENCODED_CHARS", 20)
    batch = pa.array([None, *[t or "" for t in TEXTS]])[1:]
    ids, bounds = TextEncoder(word_tokenizer(), 1).encode(batch)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected()


def test_full_cache_keeps_early_chunks(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_CHUNKS", 8)
    encoder = TextEncoder(word_tokenizer(), 1)
    for _ in range(2):
        for text, want in zip(TEXTS, expected()):
            assert encoder.encode([text or ""])[0].tolist() == want
            assert "It's" in encoder.chunks


def test_packed_pieces_rebuild_every_document(spark, documents):
    packed = packing.pack_documents(documents, word_tokenizer(), max_tokens=512, with_ids=True)
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_doc[r.doc_id].append((r.piece, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.ids))
    want = {(i if i != 3 else None): ids for i, ids in enumerate(expected())}
    assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in by_doc.items()} == want
    joined = {r.sequence_id: r.input_ids for r in packing.token_sequences(packed).collect()}
    assert joined == {s: sum((ids for _, ids in sorted(p)), []) for s, p in by_sequence.items()}
    assert max(map(len, joined.values())) <= 512
    assert len(joined) == -(-sum(map(len, want.values())) // 512)


def test_best_two_fit_is_gapless_and_tight():
    lengths = np.random.default_rng(3).integers(1, 101, 4000)
    sequence, offset = packing.best_two_fit(lengths, 100)
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    follows = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:] == np.where(follows, ends[:-1], 0)).all() and ends.max() <= 100
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100
    # Filled greedily, 6 + 3 leaves one place; 5 + 5 in place of the 3 would not fit, 2 + 2 does.
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sorted(np.bincount(sequence, [6, 3, 2, 2])) == [3, 10]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert packing.pack_documents(none, word_tokenizer()).count() == 0
    path = scratch_path(spark, "store")
    token_store.write_token_store(none, path, word_tokenizer())
    assert token_store.read_token_store(spark, path).count() == 0


def test_token_store_round_trip(spark, documents):
    path = scratch_path(spark, "store")
    token_store.write_token_store(documents, path, word_tokenizer())
    rows = {r.doc_id: r for r in token_store.read_token_store(spark, path).collect()}
    at = 0
    for i, ids in sorted(((i if i != 3 else None, ids) for i, ids in enumerate(expected())), key=lambda x: (x[0] is not None, x[0])):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids) == (at, len(ids), ids)
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_grammar_round_trip_and_spans():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.full(1001, 7), np.tile(rng.integers(0, 50, 40), 200), rng.integers(0, 50, 5000)]).astype("<u4")
    symbols, rules, lengths = token_store.compress(ids, 50)
    assert len(symbols) < len(ids) / 2 and (token_store.expand(symbols, rules, lengths, 50) == ids).all()
    block = {"symbols": symbols.astype("<u4").tobytes(), "symbol_bytes": 4, "rules": rules.astype("<u4").tobytes(),
             "rule_lengths": lengths.astype("<u4").tobytes(), "first_rule": 50}
    for a, b in ((0, 1), (500, 1500), (3333, 3334), (len(ids) - 3, len(ids))):
        assert (token_store.decode_span(block, a, b) == ids[a:b]).all()
