"""Text expressions: match text, words and terms, prompts, flattened records."""

from __future__ import annotations

from collections.abc import Sequence

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from catalink.functions.missing import MISSING_TOKENS

# A word is a maximal run of two or more Unicode letters, digits or '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

PROMPT_PREFIX = "Generate a product description from keywords: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: Column | str) -> Column:
    """The value when it is neither NULL, a missing token nor ''; else NULL."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def match_text(*parts: Column | str) -> Column:
    """Join the usable values of ``parts`` with single spaces ('' if none).

    Values are not trimmed or case-folded; white-space-only values are kept.
    """
    return F.concat_ws(" ", *[usable(p) for p in parts])


def words(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Array of the lower-cased words of ``text``, without ``stop_words``."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)
    found = F.coalesce(found, F.array().cast("array<string>"))
    if stop_words:
        stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
        found = F.filter(found, lambda w: ~F.array_contains(stop, w))
    return found


def bigrams(ws: Column) -> Column:
    """Each pair of consecutive words joined by one space."""
    n = F.size(ws)
    tail = F.greatest(n - 1, F.lit(0))
    return F.zip_with(F.slice(ws, 1, tail), F.slice(ws, 2, tail), lambda x, y: F.concat_ws(" ", x, y))


def terms(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Unigram and bigram terms of ``text`` (with repeats), as an array."""
    ws = words(text, stop_words)
    return F.concat(ws, bigrams(ws))


def counted_terms(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Array of the different :func:`terms` of ``text``, each as ``term`` with its count ``n``."""

    def bound(value: Column, use) -> Column:
        # As the argument of a lambda, a value is computed once and not for every element.
        return F.transform(F.array(value), use)[0]

    def runs(ts: Column) -> Column:
        starts = F.array_compact(F.transform(ts, lambda t, i: F.when((i == 0) | (t != F.get(ts, i - 1)), i)))
        return bound(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(ts, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(ts)) - i).cast("bigint").alias("n")
        )))

    found = bound(words(text, stop_words), lambda ws: F.sort_array(F.concat(ws, bigrams(ws))))
    return bound(found, runs)


def prompt(name: Column | str, category: Column | str) -> Column:
    """Generation prompt '<prefix><name>, <category>' with missing parts as ''."""
    return F.concat(
        F.lit(PROMPT_PREFIX),
        F.coalesce(usable(name), F.lit("")),
        F.lit(", "),
        F.coalesce(usable(category), F.lit("")),
    )


def full_text(name: Column | str, features: Column | str, fields: Sequence[str]) -> Column:
    """Name, then '<field>: <value>' per non-NULL feature, space-joined, stripped."""
    feats = _col(features)
    parts = [F.coalesce(_col(name), F.lit(""))] + [
        F.concat(F.lit(f"{f}: "), feats.getField(f)) for f in fields
    ]
    joined = F.concat_ws(" ", *parts)
    # Unicode white space, plus the separator controls U+001C..U+001F that
    # common string libraries also strip.
    return F.regexp_replace(joined, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def _nfkc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


# Unicode NFKC form of each string (Spark has no built-in for it).  Marked
# nondeterministic only so that filters on the result are not pushed below
# it, which would run the UDF twice.
nfkc = pandas_udf(_nfkc, T.StringType()).asNondeterministic()


def normalized_name(c: Column | str) -> Column:
    """NFKC form, lower-cased, inner white-space runs collapsed, trimmed; NULL if empty."""
    n = F.regexp_replace(F.lower(nfkc(_col(c))), r"(?U)\s+", " ")
    n = F.regexp_replace(n, r"^ | $", "")
    return F.when(n != "", n)


def english_stop_words() -> list[str]:
    """Spark's English stop-word list, for the ``stop_words`` parameters.

    The TF-IDF jobs default to no stop words; pass this list to drop common
    English words before terms and word pairs are formed.
    """
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")
