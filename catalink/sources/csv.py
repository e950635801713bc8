"""Headed CSV files that survive any text: commas, quotes, newlines, tabs,
leading and trailing white space and non-ASCII characters.

Fields are quoted when needed, inner quotes are doubled, and white space is
never trimmed.  Reading uses the declared schema and multi-line parsing, so a
quoted newline never splits a row.  Multi-line CSV files cannot be split
inside a file, so writers produce one file per partition and readers get one
task per file; callers repartition after reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.missing import clean_strings
from catalink.sources.schemas import MATCH_RUNS, SELLER_PRODUCTS, TECH_PRODUCTS

MASTER = T.StructType([T.StructField(name, T.StringType()) for name in ("name", "description", "url")])

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV below ``path``, replacing what is there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", "\n").csv(path)


def _reader(spark: SparkSession, schema: T.StructType):
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").schema(schema)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read every CSV file under ``path`` with ``schema``; missing tokens -> NULL."""
    return clean_strings(_reader(spark, schema).csv(path))


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote with every value unchanged.

    NULL is written as nothing and the empty string as two quotes.  Spark reads
    both as NULL, so quoted empty fields come in as a text that no file holds.
    """
    empty = uuid.uuid4().hex
    df = _reader(spark, schema).option("emptyValue", empty).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})


def load_sources(
    spark: SparkSession, tech_uri: str, seller_uri: str, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read both source exports (headed CSV on any Hadoop file system).

    Storage credentials come from the cluster's configuration.  Multi-line
    CSV cannot be split inside a file, so the tables are repartitioned to
    ``partitions`` (default: the shuffle partition count) right after
    reading; callers should persist them as Parquet before heavy use.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tech = read_csv(spark, tech_uri, TECH_PRODUCTS).repartition(n)
    seller = read_csv(spark, seller_uri, SELLER_PRODUCTS).repartition(n)
    return tech, seller


def load_match_runs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read one match-table export per model into one table with ``model``."""
    per_model = T.StructType([f for f in MATCH_RUNS.fields if f.name != "model"])
    parts = [read_csv(spark, path, per_model).withColumn("model", F.lit(model)) for model, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[f.name for f in MATCH_RUNS.fields])


def write_master_by_model(master: DataFrame, path: str, models: Iterable[str]) -> None:
    """Write ``name, description, url`` of each model as headed CSV into
    ``path/<model>``, replacing what that folder held.

    ``master`` is read once per model; stored by model, each reads its own part.
    """
    for model in models:
        write_csv(master.where(F.col("model") == model).select(*MASTER.names), f"{path}/{model}")


def read_master_by_model(spark: SparkSession, path: str, models: Iterable[str]) -> DataFrame:
    """Read the folders of :func:`write_master_by_model`; ``model`` names the folder."""
    parts = [read_exact_csv(spark, f"{path}/{m}", MASTER).select(F.lit(m).alias("model"), *MASTER.names) for m in models]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
