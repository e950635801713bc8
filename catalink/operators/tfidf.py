"""TF-IDF vectorisation and the exact TF-IDF cosine similarity join.

Terms are the lower-cased words of a text (runs of two or more Unicode
letters, digits or '_') plus each pair of consecutive words.  The vocabulary
is fitted on one side only: the ``max_terms`` terms with the largest total
count, ``idf = ln((1 + n_docs) / (1 + df)) + 1``.  A record's vector holds
``count * idf`` per vocabulary term, scaled to unit length, and the cosine
of two records is the sum over shared terms of the product of weights.

All work runs on distinct texts: a text's vector does not depend on which
record carries it, so records sharing a text are scored once.

The join is exact.  An equi-join on ``term`` would pair every two records
sharing a common word, which is quadratic in the frequency of the commonest
words.  We deal the terms to a few groups instead and keep, per text, the length
of its weights in each group.  By Cauchy-Schwarz the inner product of two such
short vectors is no less than the cosine, and for unrelated texts hardly more.
:mod:`catalink.operators.tiles` finds the pairs that can reach the threshold by
it, and only these are scored on their terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.keys import among, key_cols, text_key
from catalink.functions.text import counted_terms
from catalink.operators import tiles
from catalink.session import cut_lineage

# Slack for floating-point error when pruning; pruning never drops a pair
# whose exact score reaches the threshold.
PRUNE_SLACK = 1e-6
#: Groups that terms are dealt to for the bound on a pair's cosine.
GROUPS = 128


def _count_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby([*key_cols(), "text"], sort=False, dropna=False).size().reset_index(name="mult")


def distinct_texts(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Collapse records to distinct texts with their multiplicity.

    Returns ``tk1, tk2, text, mult``.  Copies are counted batch by batch before
    the shuffle, so a text on a third of the rows costs no task much more than
    others.  Texts are shuffled once, to all shuffle partitions (an explicit
    partition count is never coalesced), because the next steps (word splitting,
    hashing, encoding) are CPU-bound per text and a few megabytes of text can
    still be minutes of work.
    """
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = records.select(*text_key(F.col(text_col)), F.col(text_col).alias("text"))
    counted = texts.mapInPandas(_count_copies, "tk1 long, tk2 long, text string, mult long")
    return counted.repartition(n, *key_cols()).groupBy(*key_cols(), "text").agg(F.sum("mult").alias("mult"))


def with_text_key(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``tk1, tk2`` key of ``text_col`` to every record."""
    return records.select("*", *text_key(F.col(text_col)))


def term_counts(texts: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Per distinct text, its terms with their occurrence counts.

    ``texts`` has ``tk1, tk2, text, mult``; returns ``tk1, tk2, mult, term, n``.  A text's
    terms are counted where it lies, and stay there when grouped by ``tk1, tk2``.
    """
    return texts.select(*key_cols(), "mult", F.inline(counted_terms("text", stop_words)))


def fit_vocabulary(
    texts: DataFrame, counts: DataFrame, n_docs: int | None = None, max_terms: int = 5000
) -> DataFrame:
    """Fit the vocabulary on the documents described by ``texts``.

    ``texts`` holds distinct texts with ``mult`` (documents carrying them);
    ``counts`` is :func:`term_counts` of those texts.  Returns
    ``term, rank, cf, df, idf`` for at most ``max_terms`` terms, ranked by
    total count descending, ties to the smaller term (code-point order).
    """
    if n_docs is None:
        n_docs = texts.agg(F.sum("mult")).first()[0] or 0
    stats = counts.groupBy("term").agg(
        F.sum(F.col("n") * F.col("mult")).alias("cf"),
        F.sum("mult").alias("df"),
    )
    top = stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_terms)
    ranked = top.select(
        "term",
        F.row_number().over(Window.orderBy(F.desc("cf"), F.asc("term"))).cast("int").alias("rank"),
        F.col("cf").cast("bigint").alias("cf"),
        F.col("df").cast("bigint").alias("df"),
        (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias(
            "idf"
        ),
    )
    return ranked


def transform(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights per distinct text over ``vocabulary``.

    The vocabulary has at most ``max_terms`` rows, so broadcasting it is
    bounded by a parameter, not by the data.  Returns ``tk1, tk2, term,
    weight``; texts without vocabulary terms give no rows.
    """
    raw = counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        *key_cols(), "term", (F.col("n") * F.col("idf")).alias("raw")
    )
    per_text = Window.partitionBy(*key_cols())
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(per_text))
    return raw.select(*key_cols(), "term", (F.col("raw") / norm).alias("weight"))


@F.pandas_udf(T.BinaryType())
def _group_lengths(ords: pd.Series, weights: pd.Series) -> pd.Series:
    """Length of a text's weights per group of terms, in 255ths, rounded up."""
    n = len(ords)
    if n == 0:
        return pd.Series([], dtype=object)
    groups = np.repeat(np.arange(n), ords.map(len)) * GROUPS + np.concatenate(ords.to_numpy()) % GROUPS
    squares = np.bincount(groups, np.concatenate(weights.to_numpy()) ** 2, n * GROUPS)
    codes = np.minimum(np.ceil(255 * np.sqrt(squares)), 255).astype(np.uint8).reshape(n, GROUPS)
    return pd.Series([row.tobytes() for row in codes], dtype=object)


def _shared_terms(a_ords: pd.Series, a_weights: pd.Series, b_ords: pd.Series, b_weights: pd.Series) -> pd.Series:
    n = len(a_ords)
    if n == 0:
        return pd.Series([], dtype=float)

    def places(ords: pd.Series) -> np.ndarray:
        # Ascending, because each text's terms are.
        return (np.repeat(np.arange(n), ords.map(len)) << 32) + np.concatenate(ords.to_numpy())

    a, b = places(a_ords), places(b_ords)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = b[at] == a
    products = np.concatenate(a_weights.to_numpy())[shared] * np.concatenate(b_weights.to_numpy())[at[shared]]
    return pd.Series(np.bincount(a[shared] >> 32, products, n))


# Sum over shared terms of the products of weights.  Marked nondeterministic only
# so that the score filter is not pushed below it.
_score = F.pandas_udf(_shared_terms, T.DoubleType()).asNondeterministic()


def _by_text(vectors: DataFrame, order: DataFrame) -> DataFrame:
    """One row per text: its terms' positions, ascending, and their weights."""
    terms_of = F.array_sort(F.collect_list(F.struct("ord", "weight")))
    rows = vectors.join(order, "term").groupBy(*key_cols()).agg(terms_of.alias("v"))
    return cut_lineage(rows.select(*key_cols(), F.col("v.ord").alias("ords"), F.col("v.weight").alias("weights")))


def close_texts(left: DataFrame, right: DataFrame | None, threshold: float) -> DataFrame:
    """``a1, a2, b1, b2`` of all texts that may reach ``threshold``, and few others.

    Rows have ``tk1, tk2, ords, weights``.  With ``right=None``, each unordered pair
    of ``left`` comes once.
    """
    sides = (left, left if right is None else right)
    counts = [side.count() for side in sides]
    rows = tiles.tile_size(*counts, row_bytes=GROUPS, cores=left.sparkSession.sparkContext.defaultParallelism)
    coded = [
        side.select(F.col("tk1").alias("k1"), F.col("tk2").alias("k2"), _group_lengths("ords", "weights").alias("code"))
        for side in sides
    ]
    a, b = tiles.deal(*coded, *[F.lit(max(1, math.ceil(n / rows))) for n in counts])
    if right is None:
        # Both sides have the same parts, so the tiles below the diagonal mirror those above.
        a, b = (side.where("bi <= bj") for side in (a, b))
    found = tiles.pairs_in_tiles(a, b, ("bi", "bj"), lambda codes, _: codes.astype(np.float32), (threshold - PRUNE_SLACK) * 255**2)
    candidates = found.toDF("a1", "a2", "b1", "b2")
    if right is not None:
        return candidates
    one, other = F.struct(F.col("a1").alias("x"), F.col("a2").alias("y")), F.struct(F.col("b1").alias("x"), F.col("b2").alias("y"))
    ends = candidates.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    return ends.select("a.*", "b.*").toDF("a1", "a2", "b1", "b2").distinct()


def cosine_join(
    left: DataFrame,
    right: DataFrame | None,
    vocabulary: DataFrame,
    threshold: float,
) -> DataFrame:
    """Exact TF-IDF cosine join of two sets of text vectors.

    ``left`` and ``right`` are :func:`transform` outputs.  Returns
    ``a1, a2, b1, b2, score`` for every pair of distinct texts whose cosine
    is at least ``threshold - PRUNE_SLACK``; callers apply the exact rule.
    Requires ``threshold > 0``.

    With ``right=None`` the set is joined with itself and each unordered
    pair is scored once: only pairs with ``(a1, a2) <= (b1, b2)`` are
    returned, self-pairs included.
    """
    if threshold <= 0:
        raise ValueError("texts without shared terms are never compared, so the threshold must be positive")
    # At most max_terms rows: a single ordered window and a broadcast are bounded.
    order = F.broadcast(
        vocabulary.select("term", F.row_number().over(Window.orderBy("df", "term")).cast("int").alias("ord"))
    )
    la = _by_text(left, order)
    rb = la if right is None else _by_text(right, order)
    # Stored, so that only the candidates' vectors are shuffled.
    candidates = cut_lineage(close_texts(la, None if right is None else rb, threshold), "candidates")
    wa = among(la, "tk1", candidates, "a1").toDF("a1", "a2", "oa", "wa")
    wb = among(rb, "tk1", candidates, "b1").toDF("b1", "b2", "ob", "wb")
    scored = candidates.join(wa, ["a1", "a2"]).join(wb, ["b1", "b2"])
    scored = scored.select("a1", "a2", "b1", "b2", _score("oa", "wa", "ob", "wb").alias("score"))
    return scored.where(F.col("score") >= F.lit(threshold - PRUNE_SLACK))
