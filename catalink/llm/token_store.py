"""Token ids of a corpus in compressed blocks that decode from any place.

Documents are sorted by id across the cluster and their token ids written in
blocks, each compressed on its own by Re-Pair: pairs of neighbouring symbols
that occur often are replaced by a new symbol, again and again, and the rules
are stored with the block.  A rule's expansion length tells where in the block
a symbol's tokens lie, so any span decodes without the tokens before it.

A store is a Parquet folder with a row for each block.  Spark commits it as a
whole, and readers split it by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.llm.tokens import gather, text_encoder, text_slices

#: Characters of text in a block at most, but for a longer document.
BLOCK_CHARS = 6_000_000
#: A pair is replaced if it occurs so often in a block, in so many passes.
MIN_PAIRS = 64
PASSES = 4
_BUCKETS = 1 << 18


def _frequent_pairs(symbols: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most frequent pairs (one for each pair, most frequent
    first), and for each place the rank of the pair that starts there, or the
    number of pairs.  Pairs are counted by hash; of pairs with one hash, one counts."""
    left, right = symbols[:-1], symbols[1:]
    bucket = (left * np.uint32(2654435761) ^ right * np.uint32(2246822519)) >> np.uint32(14)
    sample = np.zeros(_BUCKETS, np.int32)
    sample[bucket] = np.arange(len(bucket), dtype=np.int32)
    same = (left == left[sample][bucket]) & (right == right[sample][bucket])
    counts = np.bincount(bucket[same], minlength=_BUCKETS)
    order = np.argsort(-counts, kind="stable")[: min(most, int((counts >= MIN_PAIRS).sum()))]
    ranks = np.full(_BUCKETS, len(order), np.int32)
    ranks[order] = np.arange(len(order), dtype=np.int32)
    return sample[order], np.where(same, ranks[bucket], np.int32(len(order)))


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair grammar of ``ids``: symbols, rules (pairs of symbols; rule ``k``
    is symbol ``first_rule + k``) and each rule's expansion length."""
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    lengths = np.empty(0, np.uint32)
    for _ in range(PASSES):
        room = 65536 - first_rule - len(rules) if first_rule < 65536 else 1 << 16
        if len(symbols) < 2 or room <= 0:
            break
        places, rank = _frequent_pairs(symbols, room)
        if not len(places):
            break
        # Of overlapping pairs the most frequent is replaced.
        around = np.concatenate([[len(places)], rank, [len(places)]])
        chosen = (rank < len(places)) & (rank <= around[:-2]) & (rank <= around[2:])
        # In a run such as a a a a every second place is taken.
        at = np.flatnonzero(chosen)
        fresh = np.diff(at, prepend=-2) != 1
        begin = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        at = at[(at - begin) % 2 == 0]
        new = np.stack([symbols[places], symbols[places + 1]], 1)
        known = np.concatenate([np.ones(first_rule, np.uint32), lengths])
        lengths = np.concatenate([lengths, known[new].sum(1, dtype=np.uint32)])
        symbols[at] = first_rule + len(rules) + rank[at]
        symbols = np.delete(symbols, at + 1)
        rules = np.concatenate([rules, new])
    return symbols, rules, lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """Token ids of ``symbols``: each pass replaces all rules by their pairs."""
    while len(rules) and (inner := symbols >= first_rule).any():
        size = inner + np.int64(1)
        ends = np.cumsum(size)
        out = np.repeat(symbols, size)
        pair = rules[symbols[inner] - first_rule]
        second = ends[inner] - 1
        out[second - 1], out[second] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decode_span(block: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a block, from the symbols that cover them alone."""
    symbols, rules, lengths, first = _arrays(block)
    size = np.ones(len(symbols), np.int64)
    inner = symbols >= first
    size[inner] = lengths[symbols[inner] - first]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, lengths, first)[start - before : stop - before]


def _arrays(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    symbols = np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}").astype(np.uint32)
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    return symbols, rules, np.frombuffer(block["rule_lengths"], "<u4"), block["first_rule"]


@lru_cache(maxsize=1)
def _vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def write_token_store(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every document, each followed by ``end_id``, to ``path``.

    Documents lie in ascending order of ``id_col`` (NULL first, repeated ids
    next to each other in no fixed order).  A NULL or empty text is its end id
    alone.  Fails if ``path`` exists.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, first_rule = text_encoder(tokenizer, end_id), _vocabulary_size(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_slices(texts, BLOCK_CHARS):
                ids, bounds = encoder.encode(texts[a:b])
                symbols, rules, lengths = compress(ids, first_rule)
                width = 2 if first_rule + len(rules) <= 65536 else 4
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "part_start": before, "n_tokens": len(ids),
                    "doc_ids": batch.column(0)[a:b].to_pylist(), "doc_tokens": np.diff(bounds).tolist(),
                    "first_rule": first_rule, "symbol_bytes": width, "symbols": symbols.astype(f"<u{width}").tobytes(),
                    "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes(),
                }], schema=_BLOCK)
                before += len(ids)

    ordered.mapInArrow(
        blocks,
        "part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule int, "
        "symbol_bytes int, symbols binary, rules binary, rule_lengths binary",
    ).write.parquet(path)


_BLOCK = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int32()), ("symbol_bytes", pa.int32()),
    ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
])


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a store: ``doc_id, start`` (tokens of all documents before
    it), ``n_tokens, ids_crc32`` and, with ``with_ids``, the decoded ``ids``."""
    stored = spark.read.parquet(path)
    # One row for each task that wrote the store.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = expand(*_arrays(block)).astype("<u4")
                sizes = np.array(block["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [
                    pa.array(block["doc_ids"], pa.int64()), pa.array(block["part_offset"] + block["part_start"] + ends - sizes),
                    pa.array(sizes), pa.array(crc, pa.int64()),
                ]
                if with_ids:
                    bounds = pa.array(np.append(0, ends), pa.int32())
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return stored.join(F.broadcast(offsets), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    )
