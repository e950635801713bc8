"""Passages that repeat across a corpus, found by hashing paragraphs cut by content.

A passage repeats if every window of some number of words in it occurred
before, wherever its sentences and lines begin and end; case and white space do
not matter.  Each window is known by its mark, the least hash among the shorter
runs of words inside it.  Neighbours mostly share theirs, and all windows in a
row with one mark make a paragraph, so copies of a text are cut alike.

Paragraphs meet under their mark.  All but the first of equal ones are repeats,
without a look at their words.  Only where different ones share a mark, as at the
ends of a copied passage, are their first occurrences compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tokens import text_slices
from catalink.llm.words import Words, run_hashes, shingle_hashes
from catalink.session import cut_lineage

#: Windows in a row: the first one's place in its document, their number, and
#: where their words start and end in code points.
_PLACE = "doc_id long, at int, n int, start int, stop int"
_COLUMNS = ["mark", "digest", "again", "doc_id", "at", "n", "start", "stop"]
_ROWS = 500  # texts taken out of a batch at once


def _marked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: their words, the first word, row and mark of each
    window of ``size`` words, and the hashes that marks are the least of."""
    run = (size + 1) // 2
    for batch in (whole.slice(start, _ROWS) for whole in batches for start in range(0, whole.num_rows, _ROWS)):
        texts = batch.column(1).to_pylist()
        for a, b in text_slices(texts):
            words = Words(texts[a:b])
            count = np.maximum(np.diff(words.bounds) - size + 1, 0)
            if not count.any():
                continue
            runs = shingle_hashes(words.hashes, run).view(np.int64)
            least, width = runs, 1
            while width < size - run + 1:
                step = min(width, size - run + 1 - width)
                least = np.minimum(least[: len(least) - step], least[step:])
                width += step
            owner = np.repeat(np.arange(b - a), count)
            first = np.arange(len(owner)) + np.repeat(words.bounds[:-1] - (np.cumsum(count) - count), count)
            yield batch.slice(a, b - a), words, first, owner, least[first], runs


def _rows(ids: pa.Array, words: Words, mark: np.ndarray | None, again: np.ndarray, owner: np.ndarray, first: np.ndarray, count: np.ndarray, size: int) -> pa.RecordBatch:
    """``count`` windows from word ``first`` on, with a hash of all their words."""
    start, stop = words.characters()
    last = first + count + size - 1
    digest = run_hashes(words.hashes, first, last).view(np.int64)
    places = (first - words.bounds[owner], count, start[first], stop[last - 1])
    return pa.RecordBatch.from_arrays(
        [pa.array(digest if mark is None else mark), pa.array(digest), pa.array(again), ids.take(pa.array(owner)), *(pa.array(p, pa.int32()) for p in places)],
        _COLUMNS,
    )


def _paragraphs(size: int):
    """Windows of a document with one mark, as long as they follow each other."""

    def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, first, owner, mark, runs in _marked(batches, size):
            opens = np.flatnonzero(np.insert((mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1]), 0, True))
            count = np.diff(np.append(opens, len(mark)))
            mark, owner, first = mark[opens], owner[opens], first[opens]
            # Two equal windows of a paragraph hold its mark in two places, so
            # the first place lies before the last window.
            place = first + np.argmax([runs[first + i] == mark for i in range(size - (size + 1) // 2 + 1)], axis=0)
            yield _rows(rows.column(0), words, mark, place < first + count - 1, owner, first, count, size)

    return paragraphs


def _windows(size: int):
    """Single windows of the paragraphs listed beside their text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, first, owner, *_ in _marked(batches, size):
            begin = np.searchsorted(owner, np.arange(rows.num_rows))
            keep = np.zeros(len(owner) + 1, np.int64)
            for i, listed in enumerate(rows.column(2).to_pylist()):
                for part in listed:
                    keep[begin[i] + part["at"]] += 1
                    keep[begin[i] + part["at"] + part["n"]] -= 1
            chosen = np.flatnonzero(np.cumsum(keep[:-1]) > 0)
            yield _rows(rows.column(0), words, None, np.zeros(len(chosen), bool), owner[chosen], first[chosen], np.ones(len(chosen), np.int64), size)

    return windows


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of mark, digest and place: those that repeat an earlier one,
    with the place of the first, and those to look at more closely, without one.

    The latter are the first rows of different digests that share a mark, and
    rows that may repeat themselves.  One row is held from batch to batch,
    however many are alike.
    """

    def emit(rows: pa.Table, at: np.ndarray, first: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        found = rows.select(_COLUMNS[3:]).take(pa.array(at))
        firsts = [pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.int32())]
        if first is not None:
            firsts = [rows.column(c).take(pa.array(first)) for c in ("doc_id", "at")]
        for name, values in zip(("first_id", "first_at"), firsts):
            found = found.append_column(name, values)
        yield from found.to_batches()

    held, mixed = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        mark, digest, again, doc, at = (rows.column(i).to_numpy() for i in range(5))
        new_mark = np.insert(mark[1:] != mark[:-1], 0, not mixed)
        firsts = np.flatnonzero(np.insert(digest[1:] != digest[:-1], 0, True) | new_mark)
        # Different digests under one mark: this first row or the next one does not open it.
        shares = ~new_mark[firsts]
        shares[:-1] |= shares[1:]
        yield from emit(rows, firsts[:-1][(shares | again[firsts])[:-1]], None)
        first = firsts[np.searchsorted(firsts, np.arange(len(mark)), "right") - 1]
        later = np.flatnonzero((doc != doc[first]) | (at != at[first]))
        yield from emit(rows, later, first[later])
        held, mixed = rows.slice(int(firsts[-1]), 1), bool(shares[-1])
    if held is not None and (mixed or held.column("again")[0].as_py()):
        yield from emit(held, np.zeros(1, np.int64), None)


def _find_repeats(rows: DataFrame, name: str) -> DataFrame:
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(tasks, "mark").sortWithinPartitions("mark", "digest", "doc_id", "at")
    return cut_lineage(ordered.mapInArrow(_repeats, f"{_PLACE}, first_id long, first_at int"), name)


def repeated_passages(documents: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that occurred before.

    Every ``min_words`` words in a row that occur in several places are kept in
    the first one (by document id, then place); elsewhere they are a repeat, and
    repeats that overlap or touch are one passage.

    Returns ``doc_id, start, stop`` (code points, end exclusive), ``n_words``
    and ``first_id``, the document that keeps the passage's first words.
    Rows with a NULL id or text have no passages.  Rows that repeat an id count
    as one document.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    row = f"mark long, digest long, again boolean, {_PLACE}"
    found = _find_repeats(docs.mapInArrow(_paragraphs(min_words), row), "paragraphs")
    unsure = found.where("first_id is null").groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("listed"))
    windows = docs.join(unsure, "doc_id").select("doc_id", "text", "listed").mapInArrow(_windows(min_words), row)
    single = _find_repeats(windows, "windows").where("first_id is not null")
    order = Window.partitionBy("doc_id").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag(F.col("at") + F.col("n") - 1).over(order) > min_words, F.lit(True))
    passages = (
        found.where("first_id is not null").unionByName(single)
        .withColumn("passage", F.sum(apart.cast("int")).over(order))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
             (F.max(F.col("at") + F.col("n")) - F.min("at") + min_words - 1).cast("long").alias("n_words"),
             F.min_by(F.struct("first_id", "first_at"), "at").alias("first"))
    )
    # The first of equal paragraphs may itself begin with a window from elsewhere.
    origin = single.select(F.col("doc_id").alias("_id"), F.col("at").alias("_at"), F.col("first_id").alias("_first")).distinct()
    same = (F.col("first.first_id") == F.col("_id")) & (F.col("first.first_at") == F.col("_at"))
    return passages.join(origin, same, "left").select("doc_id", "start", "stop", "n_words", F.coalesce("_first", "first.first_id").alias("first_id"))


def without_passages(documents: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with the passages cut out of ``text``; ``removed`` lists their
    original offsets in order.  Documents without passages keep their text."""
    cuts = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
            kept, at = [], 0
            for span in (removed or []) if text is not None else []:
                kept.append(text[at : span["start"]])
                at = span["stop"]
            out.append(text if text is None else "".join(kept) + text[at:])
        return pa.array(out, pa.string())

    joined = documents.drop("removed").join(cuts, documents[id_col] == cuts["_id"], "left").drop("_id")
    return joined.withColumn(text_col, cut(text_col, "removed"))
