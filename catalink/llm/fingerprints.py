"""MinHash fingerprints of whole documents.

A fingerprint holds the minima of ``FUNCTIONS`` universal hash functions over
a text's word shingles; the share of equal minima estimates how much two texts
overlap.  Shingles are five words long, the first ones filled up with marks for
the text's start, so that texts of a few words compare as well as long ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from catalink.llm.groups import group_bounds, whole_groups
from catalink.llm.near_duplicates import POSTING_TILE, _sorted_by, _tiles
from catalink.llm.tokens import text_slices
from catalink.llm.words import Words, min_hashes, permutations, shingle_hashes

FUNCTIONS, WIDTH, BAND_ROWS = 64, 5, 4
_ROWS = 500  # texts taken out of a batch at once


def fingerprint(texts: Sequence[str]) -> np.ndarray:
    """A row of ``FUNCTIONS`` minima (uint32) for each text; equal texts have equal rows."""
    out = np.full((len(texts), FUNCTIONS), 0xFFFFFFFF, np.uint32)
    functions = permutations(FUNCTIONS)
    for a, b in text_slices(texts):
        found = Words(texts[a:b])
        words, bounds = found.hashes, found.bounds
        runs = shingle_hashes(np.insert(words, np.repeat(bounds[:-1], WIDTH - 1), 0), WIDTH)
        for i, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if stop > start:
                first = start + i * (WIDTH - 1)
                out[a + i] = min_hashes(runs[first : first + stop - start], *functions)
    return out


def fingerprint_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the fingerprints of the text columns, as hex digits, in their place.

    Adds ``near_<column>`` for each further column, its likeness to the first
    one, and ``near_next``, the likeness of the first column to that of the
    next row of the partition (NULL for the last row).  A NULL text counts as
    empty.  The order of rows in a partition is kept.
    """
    names = rows.columns
    added = [f"near_{c}" for c in columns[1:]]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = None, np.empty((0, FUNCTIONS), np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                arrays = list(part.columns)
                found = []
                for name in columns:
                    found.append(fingerprint([t or "" for t in part.column(names.index(name)).to_pylist()]))
                    arrays[names.index(name)] = pa.array([row.tobytes().hex() for row in found[-1]])
                arrays += [pa.array((found[0] == other).mean(1)) for other in found[1:]]
                ready = pa.Table.from_arrays(arrays, [*names, *added])
                ready = pa.concat_tables([held, ready]) if held else ready
                own = np.concatenate([last, found[0]])
                held, last = ready.slice(ready.num_rows - 1), own[-1:]
                near = pa.array((own[:-1] == own[1:]).mean(1))
                yield from ready.slice(0, len(near)).append_column("near_next", near).combine_chunks().to_batches()
        if held:
            yield from held.append_column("near_next", pa.array([None], pa.float64())).combine_chunks().to_batches()

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(replace, ", ".join([*schema, *(f"`{c}` double" for c in [*added, "near_next"])]))


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of equal minima of two fingerprints (0 to 1)."""

    def minima(column: pa.Array) -> np.ndarray:
        return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint32).reshape(-1, FUNCTIONS)

    return pa.array((minima(one) == minima(other)).mean(1))


def _earliest(least: float):
    """For each fingerprint of a band, the smallest id before its own that is alike."""

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            bounds = group_bounds(*(table.column(i).to_numpy() for i in range(3)))
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(start, stop - start).sort_by("_first")
                minima = np.frombuffer(b"".join(group["_minima"].to_pylist()), np.uint32).reshape(-1, FUNCTIONS)
                near = []
                for at in range(0, len(minima), 256):
                    equal = np.zeros((len(minima[at : at + 256]), len(minima)), np.uint8)
                    for column in minima.T:
                        equal += column[at : at + 256, None] == column
                    alike = equal / FUNCTIONS >= least
                    near.append(np.where(alike.any(1), alike.argmax(1), np.arange(at, at + len(alike))))
                near = np.concatenate(near)
                found = np.flatnonzero(near < np.arange(len(near)))
                pairs = pa.table([group["_first"].take(pa.array(found)), group["_first"].take(pa.array(near[found]))], ["_first", "_near"])
                yield from pairs.to_batches()

    return earliest


def with_similar(fingerprints: DataFrame, least: float = 0.8, id_col: str = "doc_id", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Add ``similar_id``: the smallest id before the row's own that shares a band
    of the fingerprint and agrees in ``least`` of all minima, or NULL.

    Equal fingerprints are compared once, for their smallest id.  All others of a
    band are compared inside tasks, which return one row for each and no pairs.
    """
    band = 8 * BAND_ROWS
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.substring("_own", i * band + 1, band)) for i in range(FUNCTIONS // BAND_ROWS)
    ))
    rows = fingerprints.select(F.col(id_col).alias("_id"), F.col(fingerprint_col).alias("_own")).dropna()
    distinct = rows.groupBy("_own").agg(F.min("_id").alias("_first"))
    bands = distinct.select("_first", F.explode(keys).alias("_band"))
    met = bands.groupBy("_band").agg(F.count(F.lit(1)).alias("_met")).where("_met > 1").select("_band")
    tiles = _tiles(bands.join(met, "_band"), ["_band"], "_first", POSTING_TILE)
    compared = tiles.join(distinct, "_first").select("_band", "one", "two", "_first", F.unhex("_own").alias("_minima"))
    kind = rows.schema["_id"].dataType.simpleString()
    near = _sorted_by(compared, ["_band", "one", "two"]).mapInArrow(_earliest(least), f"_first {kind}, _near {kind}")
    near = near.groupBy("_first").agg(F.min("_near").alias("_near"))
    best = distinct.join(near, "_first", "left").select("_own", F.coalesce("_near", "_first").alias("_best"))
    found = rows.join(best, "_own").where(F.col("_id") > F.col("_best")).groupBy("_id").agg(F.min("_best").alias("similar_id"))
    return fingerprints.join(found, fingerprints[id_col] == found["_id"], "left").drop("_id")
