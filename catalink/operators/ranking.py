"""Dense positions within a few very large groups, without one-task windows.

``row_number()`` over a window partitioned by a low-cardinality key (such as
the matcher model) sends each whole group to a single task.  This operator
ranks instead by a global sort: rows are range-partitioned and sorted on
``(group, order)``, each row gets its position inside its partition, and a
small table of per-partition counts (one row per partition and group) turns
local positions into group-wide ranks.  The sorted data is checkpointed so
that positions are computed once, even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.session import cut_lineage


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` per group in the given order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_pid",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [ordered["_pid"] == offsets["_pid"]] + [
        ordered[c].eqNullSafe(offsets[c]) for c in group_cols
    ]
    joined = ordered.join(offsets, cond).select(
        ordered["*"],
        (offsets["_offset"] + ordered["_pos"] - offsets["_first"] + 1).cast("bigint").alias(rank_col),
    )
    return joined.drop("_pid", "_pos")
