"""Benchmark items that leaked into documents, found by BM25 and verified.

The benchmark's items are the documents of a small inverted index, and every
passage of every document is a query: all items whose BM25 score reaches a
share of the score they give themselves are retrieved by block-max WAND.  Most
passages share only common words with the benchmark.  Common words alone lift
no item to the threshold, so the rarer words' impacts, summed for all passages
and items at once, show which passages can find anything; others are skipped.  Retrieved items are then compared word by
word: the shares of the item's question and of its answer that occur in the
document in runs of words.  Words are compared in any case and without the
punctuation around them, so a copy in capitals or with other marks is found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tokens import gather, text_slices
from catalink.llm.words import BareWords, shingle_hashes

#: BM25 parameters, and postings in a block that share one upper bound.
K1, B, BLOCK = 1.2, 0.75, 32
#: Items that one pass over the documents is checked against; more take more passes.
ITEMS_PER_PASS = 100_000
_SLOTS = (1 << 21) - 9
_ROWS = 500  # texts taken out of a batch at once


class ItemIndex:
    """Postings of items with impacts scaled so that an item scores 1 against itself."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str], run: int, threshold: float):
        self.ids = np.array(ids, np.int64)
        words = BareWords(texts)
        sizes = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(texts)), sizes)
        pairs, counts = np.unique(np.stack([words.hashes, owner.astype(np.uint64)]), axis=1, return_counts=True)
        item = pairs[1].astype(np.int64)
        self.terms, first, documents = np.unique(pairs[0], return_index=True, return_counts=True)
        idf = np.log(1 + (len(texts) - documents + 0.5) / (documents + 0.5))
        length = sizes[item] / max(sizes.mean(), 1) if len(texts) else sizes[item]
        impact = np.repeat(idf, documents) * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))
        self.impacts = impact / np.maximum(np.bincount(item, impact, len(texts)), 1e-9)[item]
        self.items, self.first = item, np.append(first, len(item))
        self.highest = np.maximum.reduceat(self.impacts, first) if len(first) else np.empty(0)
        self.postings, self.posting_impacts, self.term_highest = item.tolist(), self.impacts.tolist(), self.highest.tolist()
        self.blocks = [
            [(int(item[min(b + BLOCK, stop) - 1]), float(self.impacts[b : min(b + BLOCK, stop)].max())) for b in range(start, stop, BLOCK)]
            for start, stop in zip(self.first[:-1].tolist(), self.first[1:].tolist())
        ]
        # Terms of the most items count as common while no item gets half the threshold from them.
        self.common = np.zeros(len(self.terms), bool)
        self.base = np.zeros(len(texts))
        for term in np.argsort(-documents, kind="stable").tolist():
            own = slice(self.first[term], self.first[term + 1])
            more = self.base[self.items[own]] + self.impacts[own]
            if more.max() > threshold / 2:
                break
            self.base[self.items[own]] = more
            self.common[term] = True
        # Question: all sentences but the last; answer: the last one.
        self.parts = []
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            cut = np.flatnonzero(words.closes[start : max(start, stop - 1)])
            middle = start + int(cut[-1]) + 1 if len(cut) else stop
            spans = [(a, b, min(run, b - a)) for a, b in ((start, middle), (middle, stop)) if b > a]
            self.parts.append([(width, shingle_hashes(words.hashes[a:b], width)) for a, b, width in spans])
        self.window = 2 * max(32, int(sizes.max(initial=0)))

    def places(self, words: np.ndarray) -> np.ndarray:
        """Index of each word among the terms, or -1."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def promising(self, term: np.ndarray, passage: np.ndarray, threshold: float) -> np.ndarray:
        """Passages that some item may score at ``threshold``, of words ``term`` in ``passage``."""
        rare = term >= 0
        rare[rare] = ~self.common[term[rare]]
        term, passage = term[rare], passage[rare]
        count = self.first[term + 1] - self.first[term]
        place = gather(np.arange(len(self.items)), self.first[term], count)
        item, passage = self.items[place], np.repeat(passage, count)
        # Pairs of a passage and an item that share a slot only raise each other's bound.
        slot = (passage * 1_000_003 + item * 7919) % _SLOTS
        bound = np.bincount(slot, self.impacts[place], _SLOTS)
        return np.unique(passage[bound[slot] + self.base[item] >= threshold - 1e-9])

    def retrieve(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items that a passage of distinct ``terms`` scores at ``threshold`` or more (block-max WAND)."""
        found = []
        postings, impacts, highest = self.postings, self.posting_impacts, self.term_highest
        # Cursors: next item, place and end in the postings, term.
        starts, stops = self.first[terms].tolist(), self.first[terms + 1].tolist()
        cursors = [[postings[a], a, b, t] for t, a, b in zip(terms.tolist(), starts, stops)]

        def advance(cursor: list[int], to: int) -> None:
            cursor[1] = bisect_left(postings, to, cursor[1], cursor[2])
            cursor[0] = postings[cursor[1]] if cursor[1] < cursor[2] else -1

        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += highest[cursor[3]]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            limits = [next(b for b in self.blocks[c[3]] if b[0] >= item) if postings[c[2] - 1] >= item else (1 << 62, 0.0) for c in ahead]
            if sum(high for _, high in limits) < threshold:
                # No item before the nearest block end can pass.
                to = min(end for end, _ in limits) + 1
                if pivot + 1 < len(cursors):
                    to = min(to, cursors[pivot + 1][0])
                to = max(to, item + 1)
            else:
                score = 0.0
                for cursor in ahead:
                    if cursor[0] < item:
                        advance(cursor, item)
                    if cursor[0] == item:
                        score += impacts[cursor[1]]
                if score >= threshold:
                    found.append((item, score))
                to = item + 1
            for cursor in ahead:
                if 0 <= cursor[0] < to:
                    advance(cursor, to)
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer whose word runs occur in a
        document; an item of one sentence has no answer, which counts as found."""
        found = [float(np.isin(part, shingle_hashes(words, width)).mean()) for width, part in self.parts[item]]
        return (found[0], found[1]) if len(found) > 1 else (found[0], 1.0)


def _search(shared, threshold: float, share: float):
    """Search task; ``shared`` is the broadcast index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        window = index.window
        # Texts leave the batch some at a time, which bounds a worker's memory.
        for batch in (whole.slice(start, _ROWS) for whole in batches for start in range(0, whole.num_rows, _ROWS)):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for a, b in text_slices(texts):
                words = BareWords(texts[a:b])
                term = index.places(words.hashes)
                # Passages of ``window`` words, each beginning in the middle of the last one.
                size = np.diff(words.bounds)
                count = np.maximum(-(-size * 2 // window) - 1, size > 0)
                owner = np.repeat(np.arange(b - a), count)
                start = words.bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * (window // 2)
                stop = np.minimum(start + window, words.bounds[owner + 1])
                # A word lies in the passage that begins in its half window, and in the one before.
                doc = np.repeat(np.arange(b - a), size)
                half = (np.arange(len(term)) - words.bounds[doc]) // (window // 2)
                first = np.cumsum(count) - count
                inside, before = half < count[doc], half > 0
                passage = np.concatenate([(first[doc] + half)[inside], (first[doc] + half - 1)[before]])
                hits: dict[tuple[int, int], float] = {}
                for i in index.promising(np.concatenate([term[inside], term[before]]), passage, threshold).tolist():
                    own = np.unique(term[start[i] : stop[i]])
                    for item, score in index.retrieve(own[own >= 0], threshold):
                        key = (int(owner[i]), item)
                        hits[key] = max(score, hits.get(key, 0.0))
                for (doc, item), score in hits.items():
                    own = words.hashes[words.bounds[doc] : words.bounds[doc + 1]]
                    question, answer = index.overlap(item, own)
                    if question >= share and answer >= share:
                        rows.append((ids[a + doc], int(index.ids[item]), score, question, answer))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "score", "question", "answer"])

    return search


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, share: float = 0.6, run: int = 5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item.

    Returns ``doc_id, item_id, score`` (BM25 of the best passage against the
    item's own) and the shares ``question`` and ``answer`` of the item's
    ``run``-word runs found in the document; both reach ``share``.  The last
    sentence of an item is its answer, and an item of one sentence has only a
    question.  Items and documents without an id or without words match
    nothing; rows that repeat an id are searched each, and reported once.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.dropna().where(F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r]")).dropDuplicates()
    context = documents.sparkSession.sparkContext
    schema = "doc_id long, item_id long, score double, question double, answer double"
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for block in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == block).collect()
        some.sort()
        index = context.broadcast(ItemIndex([r["item_id"] for r in some], [r["text"] for r in some], run, threshold))
        part = docs.mapInArrow(_search(index, threshold, share), schema)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question", "answer")))


def without_leaks(documents: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents that hold no benchmark item."""
    return documents.join(leaks.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(*documents.columns)
