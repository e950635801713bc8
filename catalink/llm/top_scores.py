"""The highest inner products of query vectors over a whole table, exactly.

Vectors are dealt to segments, and a segment keeps similar vectors next to each
other in blocks.  Per block it knows the largest weight of every term, a term
being a component with its sign.  The maxima summed over a query's terms bound
all scores in a block, so a query takes blocks from the highest bound down and
stops once a bound falls below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.vectors import exact_type, finite_vectors, whole_numbers

#: Vectors of a segment (about) and of a block, and blocks scored at once.
SEGMENT_ROWS, BLOCK_ROWS, BLOCKS_AT_ONCE = 16_384, 64, 8


class Segment:
    """Vectors in blocks, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray):
        self.ids, self.numbers = ids, numbers
        if len(ids) > BLOCK_ROWS:
            order = self._similar_first()
            self.ids, self.numbers = ids[order], numbers[order]
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        terms = np.maximum.reduceat(np.hstack([self.numbers, -self.numbers]), self.starts)
        self.maxima = np.maximum(terms, 0)

    def _similar_first(self) -> np.ndarray:
        """An order that keeps vectors near the same one of a few pivots together."""
        pivots = self.numbers[:: max(1, len(self.ids) // 128)].astype(np.float64)
        likeness = self.numbers.astype(np.float64) @ (pivots / np.maximum(np.sqrt((pivots**2).sum(1)), 1)[:, None]).T
        return np.lexsort([-likeness.max(1), likeness.argmax(1)])

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the query's ``k`` best vectors but itself, ties to smaller ids."""
        bounds = self.maxima @ np.maximum(np.concatenate([query, -query]), 0)
        order = np.argsort(-bounds)
        ids, scores = self.ids[:0], self.numbers[:0, 0]
        for start in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[start : start + BLOCKS_AT_ONCE]
            if len(ids) == k:
                blocks = blocks[bounds[blocks] >= scores[-1]]
                if not len(blocks):
                    break
            rows = (self.starts[blocks][:, None] + np.arange(BLOCK_ROWS)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.numbers[rows] @ query])
            best = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _search(k: int):
    """Best vectors per query from rows of a segment by id, of which queries come last."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_segment, ids, numbers, index, last = None, [], [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Of rows that repeat an id only the first takes part.
            key = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            fresh = np.logical_or.reduce([np.r_[last is None or v[0] != last[i], v[1:] != v[:-1]] for i, v in enumerate(key)])
            last = [v[-1] for v in key]
            batch = batch.filter(pa.array(fresh))
            segments, asks, numbered = (v[fresh] for v in key)
            rows = whole_numbers(batch.column(3))
            found: list[tuple[int, np.ndarray, np.ndarray]] = []
            starts = np.flatnonzero(np.r_[True, (segments[1:] != segments[:-1]) | (asks[1:] != asks[:-1])][: len(asks)])
            for a, b in zip(starts, [*starts[1:], len(asks)]):
                if segments[a] != open_segment:
                    open_segment, ids, numbers, index = segments[a], [], [], None
                own = numbered[a:b]
                if not asks[a]:
                    ids.append(own)
                    numbers.append(rows[a:b])
                elif ids:
                    index = index or Segment(np.concatenate(ids), np.concatenate(numbers))
                    kind = exact_type(index.numbers, rows[a:b])
                    if index.numbers.dtype != kind:
                        index = Segment(index.ids, index.numbers.astype(kind))
                    found += [(int(i), *index.top(i, row, k)) for i, row in zip(own, rows[a:b].astype(kind))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)]).astype(np.int64)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(f[2] for f in found)]).astype(np.int64))],
                ["query_id", "vec_id", "score"],
            )

    return search


def top_scores(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner
    product for each row that ``is_query`` holds for.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are not read.
    Components become ``floor(1024 * x)`` and scores are whole numbers, ties to
    the smaller ``vec_id``.  A query's own id is no answer to it.  Rows whose id
    is NULL or whose vector is NULL, empty or holds NULL or a number that is not
    finite take no part; of rows that repeat an id the smallest vector does, and
    an empty table gives no rows.  All vectors must have the same length.

    Every vector is shuffled once.  Queries are copied to each segment, whose
    number follows the size of the table.
    """
    vectors = finite_vectors(rows.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asks")).dropna(subset=["vec_id"]))
    segments = max(1, -(-rows.count() // SEGMENT_ROWS))
    kept = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(segments)).alias("segment"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = vectors.where("asks").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("segment"), "asks", "vec_id", "embedding"
    )
    dealt = kept.unionByName(asked).repartition(segments, "segment").sortWithinPartitions("segment", "asks", "vec_id", "embedding")
    best = dealt.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
