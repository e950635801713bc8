"""Content keys for texts.

Many records share one text (repeated rows, popular products).  Scoring each
distinct text once and expanding to record ids afterwards keeps quadratic
work proportional to distinct texts.  A text is keyed by two independent
64-bit hashes, so joins run on two BIGINT columns instead of long strings
and collisions stay negligible even for billions of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Numbers that :func:`among` reduces keys to, and the most rows that it broadcasts.
BUCKETS = 1 << 20


def text_key(text: Column | str, prefix: str = "tk") -> list[Column]:
    """Two hash columns ``<prefix>1`` and ``<prefix>2`` identifying ``text``."""
    t = F.col(text) if isinstance(text, str) else text
    return [
        F.xxhash64(t).alias(f"{prefix}1"),
        F.xxhash64(F.lit("catalink-second-key"), t).alias(f"{prefix}2"),
    ]


def key_cols(prefix: str = "tk") -> list[str]:
    return [f"{prefix}1", f"{prefix}2"]


def among(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and few others.

    A join that needs a small part of a table otherwise shuffles all of it.  Keys are
    compared by a short hash, so what is broadcast stays bounded; the more keys are
    wanted, the more other rows stay, and the join leaves them out.  ``wanted`` is
    read once more for this and should be stored.
    """

    def bucket(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int").alias("_bucket")

    found = wanted.select(bucket(wanted_key)).distinct()
    return rows.select("*", bucket(key)).join(F.broadcast(found), "_bucket", "left_semi").drop("_bucket")
