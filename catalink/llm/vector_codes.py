"""Vectors compressed to a few bytes by product quantization.

Each vector is cut into parts, and a part is replaced by the index of the
nearest entry in its codebook.  Codebooks are learned from all vectors: tasks
add up the parts that go to an entry, so only sums are shuffled.

The nearest entry is found through a geometric near-neighbour access tree.  A
node keeps a few split points and, for each of them, how near and how far the
entries below every child are; the distance from a part to the split points
then rules out whole children.  Bounds are widened by more than rounding can
amount to, and distances that decide are whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.vectors import exact_type, finite_vectors, whole_numbers
from catalink.session import cut_lineage

#: Split points of a tree node.
SPLITS = 12
_SLACK = 1e-9
_ROWS = 2000  # vectors handled at once


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact in the type of the points."""
    entries = entries.astype(points.dtype)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


class NearestEntry:
    """A tree over codebook entries that finds the nearest one, ties to the lower index."""

    def __init__(self, entries: np.ndarray, places: np.ndarray | None = None):
        places = np.arange(len(entries)) if places is None else places
        self.entries = entries = entries.astype(exact_type(entries))
        # Each split point is the entry farthest from those before it.
        chosen, apart = [0], _squares(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _squares(entries, entries[chosen[-1:]])[:, 0])
        chosen.sort()
        self.splits, self.places = entries[chosen], places[chosen]
        distances = np.sqrt(_squares(entries, self.splits))
        below = distances.argmin(1)
        # Copies of a split point have a higher index and are never the answer.
        below[(distances == 0).any(1)] = -1
        self.children = [
            (NearestEntry(entries[own], places[own]), distances[own].min(0) * (1 - _SLACK), distances[own].max(0) * (1 + _SLACK))
            for own in (below == i for i in range(len(chosen))) if own.any()
        ]

    def search(self, points: np.ndarray, rows: np.ndarray, least: np.ndarray, place: np.ndarray) -> None:
        """Improve the squared distance ``least`` and the entry ``place`` of ``rows``."""
        squares = _squares(points[rows], self.splits)
        nearest = squares.argmin(1)
        square, found = squares[np.arange(len(rows)), nearest], self.places[nearest]
        better = (square < least[rows]) | ((square == least[rows]) & (found < place[rows]))
        least[rows[better]], place[rows[better]] = square[better], found[better]
        distances = np.sqrt(squares)
        for child, nearer, farther in self.children:
            radius = np.sqrt(least[rows])[:, None] * (1 + _SLACK) + _SLACK
            near = ((distances * (1 - _SLACK) <= farther + radius) & (distances * (1 + _SLACK) >= nearer - radius)).all(1)
            if near.any():
                child.search(points, rows[near], least, place)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each point, and its squared distance."""
        points = points.astype(exact_type(points, self.entries))
        least, place = np.full(len(points), 2**62, points.dtype), np.full(len(points), len(self.entries))
        self.search(points, np.arange(len(points)), least, place)
        return place, least


def _pieces(batches: Iterator[pa.RecordBatch], column: int, parts: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(start, _ROWS)
            numbers = whole_numbers(batch.column(column))
            if numbers.shape[1] % parts:
                raise ValueError(f"vectors of {numbers.shape[1]} components do not split into {parts} equal parts")
            yield batch, np.split(numbers, parts, axis=1)


def _learn(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries moved to the middle of the parts nearest to them."""
    trees = [NearestEntry(book) for book in books]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, np.int64) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for _, pieces in _pieces(batches, 0, len(books)):
            for tree, piece, total, count in zip(trees, pieces, sums, counts):
                place, _ = tree.nearest(piece)
                np.add.at(total, place, piece.astype(np.int64))
                count += np.bincount(place, minlength=len(count))
        for part, (total, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            width = total.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part * len(count) + used, width)), pa.array(np.tile(np.arange(width), len(used))),
                 pa.array(total[used].ravel()), pa.array(np.repeat(count[used], width))],
                ["cell", "at", "total", "n"],
            )

    added = vectors.select("embedding").mapInArrow(add_up, "cell long, at long, total long, n long")
    # At most one row per component of the codebooks reaches the driver.
    wide = "decimal(38, 0)"
    rows = added.groupBy("cell", "at").agg(F.sum(F.col("total").cast(wide)).alias("total"), F.sum("n").alias("n")).collect()
    moved = [book.copy() for book in books]
    for row in rows:
        part, entry = divmod(row["cell"], len(books[0]))
        moved[part][entry, row["at"]] = int(row["total"]) // row["n"]
    return moved


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """Codebooks of whole numbers, one per part, learned from all ``vectors``.

    They start as the parts of the ``entries`` vectors with the smallest
    ``vec_id`` (equal ids: the smaller vector), and an entry that no part is
    nearest to stays as it is.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding")
    start = whole_numbers(pa.array([row[0] for row in first.collect()], pa.list_(pa.float64())))
    if not len(start):
        return []
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components do not split into {parts} equal parts")
    books = np.split(start, parts, axis=1)
    for _ in range(rounds):
        books = _learn(vectors, books)
    return books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.ravel()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: entry indices, two hex digits a part, and
    the squared distance between a vector and what its code stands for."""
    trees = [NearestEntry(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pieces in _pieces(batches, 2, len(books)):
            places, errors = zip(*(tree.nearest(piece) for tree, piece in zip(trees, pieces)))
            codes = np.stack(places, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(errors).astype(np.int64))],
                ["vec_id", "label", "code", "error"],
            )

    kinds = dict(vectors.dtypes)
    rows = vectors.select("vec_id", "label", "embedding")
    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all vectors in ``vec_id, embedding, label``; other columns are not read.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``, where
    ``label_error`` sums the errors of a label (NULL labels together).
    Components become ``floor(1024 * x)``.  Rows whose vector is NULL, empty or
    holds NULL or a number that is not finite are left out; repeated rows and
    ids each get their code, and an empty table gives no rows.  All vectors
    must have the same length, a multiple of ``parts``; ``entries`` is at most
    256, and fewer vectors make smaller codebooks.
    """
    vectors = finite_vectors(rows.select("vec_id", "embedding", "label"))
    books = learn_codebooks(vectors, parts, entries, rounds)
    coded = cut_lineage(encode_vectors(vectors, books), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
