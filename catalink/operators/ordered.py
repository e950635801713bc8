"""Values carried along an order, for keys that may hold much of a table.

A window partitioned by such a key would work in one task.  Here rows are
range-partitioned by key and order, every partition is worked through on its
own, and a table with one row per partition says what the ones before it leave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.session import cut_lineage


def in_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``rows`` in ranges of ``order``, numbered by ``_pid`` and written once."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows.repartitionByRange(tasks, *order).withColumn("_pid", F.spark_partition_id()), "ranges")


def last_value_before(rows: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last ``value`` that is not NULL among earlier rows of the same ``key``.

    ``order`` names columns whose values differ between rows of a key; NULLs come first.
    """
    ranged = in_ranges(rows, [key, *order])
    earlier = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(out, F.last(value, ignorenulls=True).over(earlier))
    left = F.when(F.col(value).isNotNull(), F.struct(key, *order))
    ends = ranged.groupBy("_pid").agg(F.max_by(F.struct(F.col(key).alias("key"), F.col(value).alias("value")), left).alias("_end"))
    # One row per partition, so a window over all of them is cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_pid", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    joined = local.join(F.broadcast(carried), "_pid")
    same = F.when(F.col("_carried.key") == F.col(key), F.col("_carried.value"))
    return joined.withColumn(out, F.coalesce(out, same)).drop("_pid", "_carried")


def peaks(changes: DataFrame, key: str, at: str, change: str) -> DataFrame:
    """``key, peak, peak_at, total`` of the running sum of ``change`` along ``at``.

    ``changes`` has one row per ``key`` and ``at``; a NULL ``at`` comes first.
    ``peak_at`` is the earliest place with the highest sum.  Partitions report
    their own peak and total for each key, which then add up.
    """
    ranged = in_ranges(changes, [key, at])
    so_far = Window.partitionBy("_pid", key).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    lowest = F.min(F.struct((-F.col("_sum")).alias("sum"), F.col(at).alias("at")))
    parts = ranged.withColumn("_sum", F.sum(change).over(so_far)).groupBy(key, "_pid").agg(
        lowest.alias("_top"), F.sum(change).alias("_total")
    )
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    found = parts.groupBy(key).agg(
        F.min(F.struct((F.col("_top.sum") - F.col("_before")).alias("sum"), F.col("_top.at").alias("at"))).alias("_top"),
        F.sum("_total").alias("total"),
    )
    return found.select(key, (-F.col("_top.sum")).alias("peak"), F.col("_top.at").alias("peak_at"), "total")
