"""Missing-value handling for text columns exported through CSV.

A value counts as missing when it is NULL or exactly one of the tokens a
CSV export writes for "no value".  The list is pandas' default set of NA
strings, compared case-sensitively and without trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# pandas' default NA strings, plus the empty string (19 values).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the value is NULL or one of ``tokens``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(*tokens)


def clean(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The value, or NULL when it is missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*tokens), c)


def clean_strings(
    df: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Turn missing tokens into NULL in every string column (or ``columns``)."""
    string_cols = {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    targets = string_cols if columns is None else set(columns) & string_cols
    return df.select(
        *[
            clean(F.col(f"`{name}`"), tokens).alias(name) if name in targets else F.col(f"`{name}`")
            for name in df.columns
        ]
    )
