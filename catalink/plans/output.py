"""Writing job outputs to the shared folder and reading them back.

Jobs write Parquet below a folder chosen by the caller, or, when none is
given, a new folder under the session's shared working folder.  Partitioned
outputs use dynamic partition overwrite so that rerunning a job after a stop
replaces each partition instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalink.session import scratch_path


def write_table(
    df: DataFrame,
    path: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and return the table read back.

    ``order_by`` sorts the written rows globally (range partitioning), so the
    files list rows in that order.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(target)
    back = spark.read.parquet(target)
    return back.select(*df.columns)
