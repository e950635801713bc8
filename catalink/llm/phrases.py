"""Phrases whose words occur together more often than chance explains.

Counts are kept as sorted streams.  Tasks count the three-word windows that
start at each word; these are sorted in prefix order over the whole cluster, so
a walk along the stream meets all windows that start with a phrase in one run
and sums them to the counts of one, two and three words at once.  Phrases then
meet the counts of their parts by merge joins: in prefix order those of their
first words, in suffix order those of their last ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tokens import text_slices
from catalink.session import cut_lineage

#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Words whose windows are counted at once, and bits that number them and the gaps between them.
_WORDS, _BITS = 1_000_000, 21
_SPACE, _END = 32, 10
# In prefix order; words differ more than languages, so comparing them first is faster.
_PREFIX_ORDER = ("first", "lang", "second", "third")


def _letters() -> bytes:
    """Byte table: A-Z lower-cased, tabs to spaces, ends of pieces to line feeds."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    table[9] = _SPACE
    for end in b".,;:!?\x0a\x0b\x0c\x0d":
        table[end] = _END
    return bytes(table)


_LETTERS = _letters()


def _windows(texts: list[bytes]) -> Iterator[tuple[pa.Array, pa.Array, pa.Array, np.ndarray]]:
    """Distinct windows of up to three words and how often they occur; words
    that a piece no longer has are empty."""
    data = b"\n".join([b"", *texts, b""]).translate(_LETTERS)
    chars = np.frombuffer(data, np.uint8)
    gap = (chars == _SPACE) | (chars == _END)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    # Where each word's piece ends: the next line feed.
    ends = np.flatnonzero(chars == _END)
    for start in range(0, len(edges) // 2, _WORDS):
        # Words and the gaps between them in turn; two words more complete the last windows.
        part = edges[2 * start : 2 * (start + _WORDS + 2)]
        offsets = pa.py_buffer((part - part[0]).astype(np.int32))
        runs = pa.Array.from_buffers(pa.binary(), len(part) - 1, [None, offsets, pa.py_buffer(data[part[0] : part[-1]])])
        found = runs.dictionary_encode()
        # Numbered in order, so that windows leave sorted and compress well.
        order = pc.array_sort_indices(found.dictionary).to_numpy()
        number = np.empty(len(order), np.uint64)
        number[order] = np.arange(1, len(order) + 1)
        word = number[found.indices.to_numpy()[::2]]
        piece = np.searchsorted(ends, part[::2])
        count = min(_WORDS, len(word))
        key = word[:count].copy()
        for step in (1, 2):
            key <<= np.uint64(_BITS)
            some = max(0, min(count, len(word) - step))
            key[:some] |= np.where(piece[step : some + step] == piece[:some], word[step : some + step], np.uint64(0))
        key, times = np.unique(key, return_counts=True)
        words = pa.concat_arrays([pa.array([b""], pa.binary()), found.dictionary.take(pa.array(order))]).cast(pa.string())
        mask = np.uint64((1 << _BITS) - 1)
        first, second, third = (
            words.take(pa.array((key >> np.uint64(shift * _BITS)) & mask)) for shift in (2, 1, 0)
        )
        yield first, second, third, times


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique():
            texts = batch.column(1).filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
            for a, b in text_slices(texts, 6_000_000):
                for *words, times in _windows(texts[a:b]):
                    yield pa.RecordBatch.from_arrays(
                        [words[0], pa.repeat(lang, len(times)), *words[1:], pa.array(times, pa.int64())], [*_PREFIX_ORDER, "n"]
                    )


def _counts(lang: pa.Array, words: int, phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [lang, pa.array(np.full(len(lang), words, np.int32)), phrase, pa.array(times)], ["lang", "words", "phrase", "n"]
    )


def _sum_runs(least: int):
    """Counts of phrases from windows in prefix order.

    A phrase whose run ends inside a batch has its whole count there, and is
    left out below ``least``.  Runs at either end of a batch may go on in the
    next one, so these counts leave as parts.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            first, lang, *more = batch.columns[:4]
            times = batch.column(4).to_numpy()
            found = lang.dictionary_encode()
            sizes = np.bincount(found.indices.to_numpy(), times).astype(np.int64)
            yield _counts(found.dictionary, 0, pa.repeat("", len(sizes)), sizes)
            opens = np.zeros(rows, bool)
            opens[0] = True
            for words in range(1, 4):
                for column in (first, lang) if words == 1 else (more[words - 2],):
                    opens[1:] |= pc.not_equal(column.slice(1), column.slice(0, rows - 1)).to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(opens)
                total = np.add.reduceat(times, starts)
                kept = total >= least
                kept[[0, -1]] = True
                kept &= pc.not_equal(column, "").to_numpy(zero_copy_only=False)[starts] | (words == 1)
                at = pa.array(starts[kept])
                phrase = pc.binary_join_element_wise(*(c.take(at) for c in (first, *more[: words - 1])), " ")
                yield _counts(lang.take(at), words, phrase, total[kept])

    return walk


def phrase_counts(documents: DataFrame, least: int = 10) -> DataFrame:
    """``lang, words, phrase, n``: phrases of one to three words that occur
    ``least`` times or more, and with ``words`` 0 all words of a language."""
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    windows = texts.mapInArrow(_count_windows, "first string, lang string, second string, third string, n long")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stream = windows.repartitionByRange(tasks, *_PREFIX_ORDER).sortWithinPartitions(*_PREFIX_ORDER)
    runs = stream.mapInArrow(_sum_runs(least), "lang string, words int, phrase string, n long")
    return runs.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts(words: int, phrase: Column) -> Column:
    """Each way to cut a phrase in two: ``k``, ``left``, ``right``."""
    return F.array(*[
        F.struct(
            F.lit(k).alias("k"), F.substring_index(phrase, " ", k).alias("left"),
            F.substring_index(phrase, " ", k - words).alias("right"),
        )
        for k in range(1, words)
    ])


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first.

    ``documents`` has ``lang`` and ``text``; other columns are not read.
    Returns ``lang, rank, phrase, a, l, r, n, score``: a phrase that occurs
    ``a`` times scores ``floor(1000000 * a * a / (l * r))``, where ``l`` and
    ``r`` count its two parts.  Of several cuts the lowest score counts, then
    the earliest cut.  A phrase is left out if a longer one holds it and occurs
    ``covered`` percent as often or more.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, only A-Z are
    lower-cased, and equal scores go by ``a`` and then by phrase.  Repeated
    rows count each time.  NULL and empty texts have no words, a NULL language
    is ``und``, and an empty table gives no rows.
    """
    counts = cut_lineage(phrase_counts(documents, least), "phrase_counts")
    phrases = counts.where(F.col("words") > 1).select(
        "lang", "words", "phrase", F.col("n").alias("a"),
        F.explode(F.when(F.col("words") == 2, _parts(2, F.col("phrase"))).otherwise(_parts(3, F.col("phrase")))).alias("cut"),
    ).select("lang", "words", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.where(F.col("words").isin(1, 2)).select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        phrases = phrases.join(part.hint("merge"), ["lang", side])
    # Decimals keep products of counts exact beyond 64 bits.
    score = F.expr("cast(1000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    phrases = phrases.withColumn("score", score)
    scored = phrases.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    longer = phrases.where("words = 3").select("lang", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    scored = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * covered)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
