"""Toxicity scores of whole documents from subword embeddings.

A word is the average of the embeddings of its character n-grams, followed by
a linear softmax; embeddings and softmax are trained together, on how often a
word occurs in toxic and in clean texts.  A misspelled word shares most n-grams
with the right one and so scores like it, without ever having been seen.

A few insults make a long text toxic, so a text is judged by its worst words
and not by the average over all: a small logistic model, fitted on texts that
the word model did not see, turns them into a probability.

After training, a word's logit is the average of one number for each n-gram.
Scoring therefore takes a table look-up for each byte and n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tokens import text_slices

LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 4
#: Labelled documents of each class that are used for training at most.
SAMPLE = 4000
#: Words whose logits describe a text.
WORST = 3

_U = np.uint32
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], _U)


def _letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the lower-cased texts in a row with 0 for everything between
    words, the starts and ends of words, and each text's bounds among them."""
    table = np.zeros(256, _U)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = table[np.frombuffer(b" ".join([b"", *raw, b" " * 8]), np.uint8)]
    inside = data > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return data, starts, ends, np.searchsorted(starts, np.cumsum([1] + [len(r) + 1 for r in raw]))


def _buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram that starts at each byte."""
    total = np.zeros(len(data), _U)
    done = 0
    for length in LENGTHS:
        for i in range(done, length):
            total[: len(data) - i] += (data[i:] + _U(i + 1)) * _FACTORS[i]
            total ^= total >> _U(15)
            total *= _U(0x2C1B3C6D)
        done = length
        yield length, (total ^ _U(length * 0x9E3779B1 & 0xFFFFFFFF)) >> _U(15)


@dataclass
class ToxicityModel:
    """Logit of each n-gram bucket, and weights of the worst words' logits."""

    grams: np.ndarray
    weights: np.ndarray

    def worst_words(self, texts: Sequence[str]) -> np.ndarray:
        """The ``WORST`` highest word logits of each text, highest first; 0 where there are fewer words."""
        out = np.zeros((len(texts), WORST))
        for a, b in text_slices(texts, 250_000):
            data, starts, ends, bounds = _letters(texts[a:b])
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for length, bucket in _buckets(data):
                sums = np.cumsum(self.grams[bucket], dtype=np.float64)
                # A word's n-grams include the gaps beside it.
                n = np.maximum(ends - starts + 3 - length, 0)
                total += np.where(n > 0, sums[starts - 2 + n] - np.where(starts > 1, sums[starts - 2], 0), 0)
                count += n
            logit = total / np.maximum(count, 1)
            full = np.flatnonzero(np.diff(bounds))
            for k in range(WORST):
                if not len(full):
                    break
                top = np.maximum.reduceat(logit, bounds[full])
                out[a + full, k] = np.maximum(top, 0)
                # Drop one occurrence of the highest word before looking for the next.
                owner = np.repeat(np.arange(len(full)), np.diff(np.append(bounds[full], len(logit))))
                at = np.flatnonzero(logit == top[owner])
                logit[at[np.unique(owner[at], return_index=True)[1]]] = 0
        return out

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        z = self.weights[0] + self.worst_words(texts) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _word_counts(texts: Sequence[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Distinct words and in how many clean and toxic texts each occurs."""
    counts: dict[bytes, list[int]] = {}
    for text, label in zip(texts, labels.tolist()):
        data, starts, ends, _ = _letters([text])
        raw = data.astype(np.uint8).tobytes()
        for word in {raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())}:
            counts.setdefault(word, [0, 0])[label] += 1
    return [w.decode("utf-8", "replace") for w in counts], np.array(list(counts.values()), np.float64).reshape(-1, 2)


def train_words(texts: Sequence[str], labels: np.ndarray, passes: int = 10, rate: float = 0.3, seed: int = 1) -> np.ndarray:
    """Train embeddings and softmax together; returns each bucket's logit (toxic against clean)."""
    words, counts = _word_counts(texts, labels)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    table_sum, soft_sum = np.full(BUCKETS, 1e-6, np.float32), np.full(soft.shape, 1e-6, np.float32)
    # Both classes weigh the same, and so a word that says nothing has logit 0.
    counts = counts / np.maximum([np.sum(labels == 0), np.sum(labels == 1)], 1) * len(labels) / 2
    order = rng.permutation(len(words))
    batches = []
    for some in np.array_split(order, max(1, len(words) // 50_000)):
        data, starts, ends, _ = _letters([" ".join(words[i] for i in some)])
        grams, owner = [], []
        for length, bucket in _buckets(data):
            n = np.maximum(ends - starts + 3 - length, 0)
            who = np.repeat(np.arange(len(starts)), n)
            grams.append(bucket[starts[who] - 1 + np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)])
            owner.append(who)
        grams, owner = np.concatenate(grams), np.concatenate(owner)
        by = np.argsort(owner, kind="stable")
        size = np.bincount(owner, minlength=len(starts))
        if len(starts) == len(some) and (size > 0).all():
            batches.append((grams[by], owner[by], size, counts[some].astype(np.float32)))
    for _ in range(passes):
        for grams, owner, size, target in batches:
            mean = np.add.reduceat(table[grams], np.cumsum(size) - size) / size[:, None]
            z = mean @ soft
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            weight = target.sum(1, keepdims=True)
            error = (p * weight - target) / np.sqrt(weight)
            slope = error @ soft.T / size[:, None]
            soft_step = mean.T @ error
            step = np.stack([np.bincount(grams, slope[owner, d], BUCKETS) for d in range(DIMENSIONS)], 1).astype(np.float32)
            step += 1e-3 * table
            table_sum += (step**2).mean(1)
            soft_sum += soft_step**2
            table -= rate * step / np.sqrt(table_sum)[:, None]
            soft -= rate * soft_step / np.sqrt(soft_sum)
    return table @ (soft[:, 1] - soft[:, 0])


def train(texts: Sequence[str], labels: np.ndarray, share: float) -> ToxicityModel:
    """Fit on texts labelled 0 or 1; ``share`` of all documents is toxic.

    The weights of the worst words are fitted on a random half of the texts,
    described by a word model of the other half; the final word model takes all.
    """
    order = np.random.default_rng(2).permutation(len(texts))
    texts, labels = [texts[i] for i in order], labels[order]
    words = train_words(texts[::2], labels[::2])
    seen = ToxicityModel(words, np.zeros(WORST + 1)).worst_words(texts[1::2])
    x, every, labels = np.column_stack([np.ones(len(seen)), seen]), labels, labels[1::2]
    importance = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    weights = np.zeros(WORST + 1)
    for _ in range(30):  # Newton steps with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (p - labels)) + 1e-2 * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return ToxicityModel(train_words(texts, every).astype(np.float32), weights)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each class, drawn by a
    hash of their ids.  Rows without a label, id or text are left out.

    Without documents of both classes, the model gives every text the share of
    toxic labels (0 without any label).
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.where(F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if len(sizes) < 2:
        base = np.clip(share, 1e-6, 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.array([np.log(base / (1 - base)), *[0] * WORST]))
    drawn = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = some if drawn is None else drawn.unionByName(some)
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).dropna()
    rows = docs.join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows]), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) of the whole text to each row; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Texts leave the batch some at a time, which bounds a worker's memory.
        parts = [shared.value.score(texts.slice(i, 500).to_pylist()) for i in range(0, len(texts), 500)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return documents.withColumn("toxicity", score(F.coalesce(F.col(text_col), F.lit(""))))
