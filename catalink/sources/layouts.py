"""Product files whose columns differ from file to file, read into one table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.missing import clean_strings
from catalink.operators.prepare import select_existing, select_rename
from catalink.sources.csv import CSV_OPTIONS

#: Common fields, and the columns that files call them by.
PRODUCT_FIELDS = {
    "record_id": ("product_id", "listing_id"),
    "name": ("name", "product_name"),
    "description": ("description",),
    "url": ("url", "seller_website"),
    "category": ("category", "main_category"),
}


_OTHERS = "array<struct<field: string, value: string>>"


def _one_layout(rows: DataFrame, file: str, fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """The common fields that a file has, and its other values."""
    rows = clean_strings(rows)
    found = {field: select_existing(rows, names).columns[:1] for field, names in fields.items()}
    found = {field: columns[0] for field, columns in found.items() if columns}
    others = [F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").alias("value")) for c in sorted(set(rows.columns) - set(found.values()))]
    kept = F.filter(F.array(*others), lambda o: o["value"].isNotNull()) if others else F.array()
    with_others = rows.withColumns({"other_fields": kept.cast(_OTHERS), "file": F.lit(file)})
    return select_rename(with_others, {"file": "file", **found, "other_fields": "other_fields"})


def load_layouts(
    spark: SparkSession, paths: Mapping[str, str], fields: Mapping[str, Sequence[str]] = PRODUCT_FIELDS
) -> DataFrame:
    """Headed CSV files by name, each with columns of its own, in one table.

    ``paths`` maps a name to a file or to a folder of files with equal columns.
    Each of ``fields`` takes the first of its columns that a file has.  All other
    values that are not missing go to ``other_fields``, sorted by the name of
    their column, so files with unknown columns load as they are.  Values stay
    unchanged, missing ones become NULL, and ``record_id`` is a whole number.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    whole = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file", *fields)) + f", other_fields {_OTHERS}")
    for file, path in paths.items():
        # Fields that a file lacks are NULL.
        whole = whole.unionByName(_one_layout(reader.csv(path), file, fields), allowMissingColumns=True)
    return whole.withColumn("record_id", F.col("record_id").cast("bigint"))
