"""Distinct names per day, category and seller, from summaries that add up.

A day's names are kept as one sketch per category and seller.  Sketches of any
rows merge into the sketch of all their names, so subtotals and later days need
no change a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.urls import url_domain
from catalink.sources.versions import folder_exists

#: Sketches of 2**14 registers are off by 0.8 percent (one standard deviation).
REGISTERS_LOG2 = 14
_DAY = 86_400


def daily_sketches(changes: DataFrame) -> DataFrame:
    """``day, main_category, domain, names``: a sketch of the names that changed."""
    name = F.lower(F.regexp_replace("product_name", r"(?U)^\s+|\s+$", ""))
    rows = changes.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / _DAY).cast("int")).alias("day"),
        "main_category", url_domain("seller_website").alias("domain"), name.alias("name"),
    )
    return rows.where(F.col("name") != "").groupBy("day", "main_category", "domain").agg(
        F.hll_sketch_agg("name", REGISTERS_LOG2).alias("names")
    )


def _start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def add_days(changes: DataFrame, path: str, days: Sequence[dt.date] | None = None) -> None:
    """Store the sketches of ``days``, by default of all days after the last stored one.

    Only changes of these days are read.  Days that are stored already are
    replaced, which takes in changes that came late.
    """
    if days is not None:
        ranges = [(F.col("event_time") >= _start(d)) & (F.col("event_time") < _start(d + dt.timedelta(days=1))) for d in days]
        changes = changes.where(reduce(Column.__or__, ranges, F.lit(False)))
    elif folder_exists(changes.sparkSession, path):
        last = changes.sparkSession.read.parquet(path).agg(F.max("day")).first()[0]
        changes = changes.where(F.col("event_time") >= _start(last + dt.timedelta(days=1)))
    sketches = daily_sketches(changes).repartition("day")
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def name_totals(sketches: DataFrame) -> DataFrame:
    """Estimated distinct names for every choice among day, category and seller
    domain.  ``by_*`` tell which were chosen; the others are NULL."""
    columns = {"by_day": "day", "by_category": "main_category", "by_domain": "domain"}
    totals = sketches.cube(*columns.values()).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in columns.items()],
        F.hll_sketch_estimate(F.hll_union_agg("names")).cast("double").alias("approx_names"),
    )
    return totals.select(*columns, *columns.values(), "approx_names")
