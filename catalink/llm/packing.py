"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they lie, and only their lengths are shuffled.
Each task packs a large mixed share of all pieces, by best-two-fit: a sequence
is filled greedily with the longest piece that still fits; when none fits and
room is left, its smallest piece gives way to two unpacked pieces that fill the
larger gap better.  Only the last sequence of a task can stay mostly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tokens import text_encoder
from catalink.session import cut_lineage

#: Pieces that one task packs; each costs about 50 bytes of memory.
PIECES_PER_TASK = 200_000


def tokenized_pieces(
    documents: DataFrame, tokenizer: str, max_tokens: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Per document its ids with ``end_id`` last, cut every ``max_tokens`` ids."""
    docs = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids_type = ", ids array<int>" if with_ids else ""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column(1))
            sizes = np.diff(bounds)
            pieces = -(-sizes // max_tokens)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * max_tokens
            length = np.minimum(sizes[row] - start, max_tokens)
            first = bounds[row] + start
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                bounds32 = pa.array(np.append(first, len(ids)), pa.int32())
                columns.append(pa.ListArray.from_arrays(bounds32, pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{ids_type}"
    )


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are 1 to ``room``."""
    order = np.argsort(lengths, kind="stable")
    heads = np.searchsorted(lengths[order], np.arange(room + 2))
    left = np.diff(heads).tolist()  # unpacked pieces of each length
    heads = heads.tolist()
    have = sum(1 << n for n, count in enumerate(left) if count)  # bit n: a piece of length n is left
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = order.tolist()

    def longest(most: int) -> int:
        return (have & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(n: int) -> int:
        nonlocal have
        left[n] -= 1
        if not left[n]:
            have &= ~(1 << n)
        return order[heads[n] + left[n]]

    number = 0
    while have:
        gap, held = room, []
        while (n := longest(gap)) > 0:
            held.append((n, take(n)))
            gap -= n
        if gap and have and len(held) > 1:
            small, piece = held[-1]
            wide, best = gap + small, (small, 0, 0)
            a = longest(wide - 1)
            while a > 0 and best[0] < wide and 2 * a > best[0]:
                b = longest(min(a, wide - a))
                if b == a and left[a] < 2:
                    b = longest(a - 1)
                if b > 0 and a + b > best[0]:
                    best = (a + b, a, b)
                a = longest(a - 1)
            if best[1]:
                held[-1:] = [(best[1], take(best[1])), (best[2], take(best[2]))]
                left[small] += 1
                have |= 1 << small
                order[heads[small] + left[small] - 1] = piece
        at = 0
        for n, piece in held:
            sequence[piece], offset[piece] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, with ``with_ids``, its ``ids``.  Only documents longer than
    a sequence are cut.  A NULL or empty text is its end id alone.  Repeated
    rows are packed as often as they occur; NULL ids are kept.  An empty table
    gives an empty result.
    """
    pieces = cut_lineage(
        tokenized_pieces(documents, tokenizer, max_tokens, end_id, id_col, text_col, with_ids), "pieces"
    )
    # Numbering pieces lets the packing tasks read lengths only.
    keyed = pieces.drop("ids")
    tasks = max(1, round(keyed.count() / PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        sequence, offset = best_two_fit(table.column("length").to_numpy(), max_tokens)
        sequence += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    packed = keyed.repartition(tasks).mapInArrow(
        pack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema) + ", sequence_id long, offset long"
    )
    if not with_ids:
        return packed
    # Equal (document, piece, checksum) rows carry equal ids, so one copy serves them all.
    key = ["doc_id", "piece", "ids_crc32"]
    ids = pieces.groupBy(*key).agg(F.first("ids").alias("ids"))
    same = [packed[c].eqNullSafe(ids[c]) for c in key]
    return packed.join(ids, same[0] & same[1] & same[2]).select(packed["*"], ids["ids"])


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, ``sequence_id, input_ids``, from
    :func:`pack_documents` with ``with_ids``; each holds at most one sequence's length."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("input_ids"))
