"""Pairs of short vectors with a large inner product, found tile by tile.

Spark has no join on inner products.  Here each side's vectors, coded in a byte
per component, are dealt to tiles so that every left row meets every right row
of its cell in one tile, and a tile is scored by NumPy matrix products in
``cogroup().applyInPandas``.  Only the keys of pairs that reach the bound leave it.

A row is copied to as many tiles as the other side has parts.  Tiles therefore grow
with the input, up to what a task can hold: until then there are a few per core, and
the copies stay in proportion to the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least rows of a tile's side, and most bytes of its codes.
LEAST_ROWS, MOST_BYTES = 2048, 1 << 25
#: Rows of either side that one matrix product takes.
BLOCK = 4096


def tile_size(left_rows: int, right_rows: int, row_bytes: int, cores: int) -> int:
    """Rows of a tile's side that give each core about three tiles."""
    even = math.isqrt(left_rows * right_rows // (3 * cores))
    return max(1, min(max(LEAST_ROWS, even), MOST_BYTES // row_bytes))


def deal(left: DataFrame, right: DataFrame, p: Column, q: Column) -> tuple[DataFrame, DataFrame]:
    """Both sides with their tile ``bi, bj``, once for every tile they have to be in.

    The left side is cut into ``p`` parts and the right one into ``q``, by hash of ``k1, k2``.
    """

    def part(count: Column) -> Column:
        # Of one type on both sides: cogroup hashes each side by its own types,
        # and a BIGINT and an INT of equal value land in different tasks.
        return F.pmod(F.xxhash64("k1", "k2"), count).cast("int")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    return left.withColumn("bi", part(p)).withColumn("bj", every(q)), right.withColumn("bj", part(q)).withColumn("bi", every(p))


def split_cells(left: DataFrame, right: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
    """Like :func:`deal` within each ``cell``, in parts of about ``tile_rows``."""
    sizes = left.groupBy("cell").agg(F.count(F.lit(1)).alias("a")).join(right.groupBy("cell").agg(F.count(F.lit(1)).alias("b")), "cell")
    # One row per cell that both sides have.
    parts = left.sparkSession.createDataFrame(
        [(r["cell"], math.ceil(r["a"] / tile_rows), math.ceil(r["b"] / tile_rows)) for r in sizes.collect()], "cell int, p int, q int"
    )
    return deal(*[side.join(F.broadcast(parts), "cell") for side in (left, right)], F.col("p"), F.col("q"))


#: From codes, a row of bytes each, to the vectors of the left (True) or right side.
Decoder = Callable[[np.ndarray, bool], np.ndarray]


def _kernel(decode: Decoder, least: float, k: int | None, slack: float):
    def codes(side: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(side["code"]), np.uint8).reshape(len(side), -1)

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(left) and len(right):
            a, b = codes(left), codes(right)
            for i in range(0, len(a), BLOCK):
                x = decode(a[i : i + BLOCK], True)
                for j in range(0, len(b), BLOCK):
                    s = x @ decode(b[j : j + BLOCK], False).T
                    keep = s >= least
                    if k is not None and s.shape[1] > k:
                        keep &= s >= np.partition(s, -k, axis=1)[:, -k, None] - slack
                    li, ri = np.divmod(np.flatnonzero(keep), s.shape[1])
                    rows.append(li + i)
                    columns.append(ri + j)
        li, ri = np.concatenate(rows), np.concatenate(columns)
        return pd.DataFrame({
            "l1": left["k1"].to_numpy()[li], "l2": left["k2"].to_numpy()[li],
            "r1": right["k1"].to_numpy()[ri], "r2": right["k2"].to_numpy()[ri],
        })

    return kernel


def pairs_in_tiles(
    left: DataFrame, right: DataFrame, tile: tuple[str, ...], decode: Decoder, least: float, k: int | None = None, slack: float = 0.0
) -> DataFrame:
    """``l1, l2, r1, r2`` of the rows of a tile whose decoded inner product is ``least`` or more.

    Rows have ``k1, k2, code`` and the columns ``tile``.  With ``k``, pairs further than ``slack`` below a left row's
    ``k`` best ones of a block are left out.
    """
    a, b = (side.select("k1", "k2", "code", *tile).groupBy(*tile) for side in (left, right))
    return a.cogroup(b).applyInPandas(_kernel(decode, least, k, slack), "l1 long, l2 long, r1 long, r2 long")
