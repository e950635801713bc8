"""Approximate cosine join by random-hyperplane locality-sensitive hashing.

Each unit vector gets ``bands * rows`` sign bits from fixed random
hyperplanes (Charikar, STOC 2002).  Two vectors at angle ``theta`` agree on
a bit with probability ``1 - theta / pi``, so they share at least one band
(all ``rows`` bits of a band equal) with probability
``1 - (1 - p**rows) ** bands``.  Only pairs sharing a band are scored, and
they are scored exactly, so the result has no false matches; pairs missed by
every band are the bounded loss of recall.  With 16 bands of 8 bits a pair
at cosine 0.8 is found with probability about 0.93 and higher cosines
almost surely, while an unrelated pair (cosine 0) is compared with probability
about 0.06.  Each bucket is compared in tiles (:mod:`catalink.operators.tiles`), so
vectors are copied once per band and only likely matches leave a bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from catalink.operators import dense, tiles


def hyperplanes(dims: int, bands: int, rows: int, seed: int) -> np.ndarray:
    """Fixed random hyperplanes, shape ``(bands * rows, dims)``."""
    return np.random.default_rng(seed).standard_normal((bands * rows, dims))


def in_buckets(vectors: DataFrame, planes: np.ndarray, bands: int, rows: int) -> DataFrame:
    """``k1, k2, code, cell``: a row per band, whose bucket is the cell."""
    weights = (1 << np.arange(rows)).astype(np.int64)

    @pandas_udf("array<int>")
    def signature(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        m = np.stack(vecs.to_numpy())
        bits = (m @ planes.T >= 0).astype(np.int64).reshape(len(vecs), bands, rows)
        return pd.Series(list((bits @ weights + np.arange(bands) * (1 << rows)).astype(np.int32)), dtype=object)

    sig = signature.asNondeterministic()
    return vectors.select("k1", "k2", dense.code("vec").alias("code"), F.explode(sig(F.col("vec"))).alias("cell"))


def lsh_cosine_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    bands: int = 16,
    rows: int = 8,
    seed: int = 17,
) -> DataFrame:
    """Pairs ``l1, l2, r1, r2, score`` sharing a band with exact cosine.

    ``left`` and ``right`` hold ``k1, k2, vec, dim`` unit vectors of one
    dimension (see :func:`catalink.operators.dense.usable_vectors`).  Only
    candidates within ``threshold - 1e-6`` are returned; callers apply the
    exact threshold rule.
    """
    dims = left.select("dim").first()
    if dims is None:
        return left.sparkSession.createDataFrame([], "l1 long, l2 long, r1 long, r2 long, score double")
    planes = hyperplanes(int(dims[0]), bands, rows, seed)
    tile_rows = tiles.tile_size(left.count(), right.count(), dense.code_bytes(int(dims[0])), left.sparkSession.sparkContext.defaultParallelism)
    a, b = tiles.split_cells(*[in_buckets(side, planes, bands, rows) for side in (left, right)], tile_rows)
    least = dense.least_product(int(dims[0]), threshold)
    candidates = tiles.pairs_in_tiles(a, b, ("cell", "bi", "bj"), dense.decode, least).distinct()
    return dense.with_scores(candidates, left, right, threshold)
