"""Daily name totals against exact counts, and days added one by one."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catalink.operators import name_totals
from catalink.sources import tables
from conftest import duck, rows_of_spark, scale_dir

EXACT = """SELECT grouping(day) = 0 AS by_day, grouping(main_category) = 0 AS by_category, grouping(domain) = 0 AS by_domain,
  day, main_category, domain, count(DISTINCT name) AS n
FROM (SELECT event_time::DATE AS day, main_category, lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS name, {domain} AS domain
      FROM listing_feed)
WHERE name <> '' GROUP BY CUBE (day, main_category, domain)"""


def test_later_days_are_added_from_their_own_changes(spark):
    changes = tables.listing_feed(spark, scale_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="names-")
    split = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
    early, late = (changes.where(c) for c in (F.col("event_time") < split, F.col("event_time") >= split))
    by_days, at_once = os.path.join(folder, "days"), os.path.join(folder, "once")
    name_totals.add_days(early, by_days)
    name_totals.add_days(late, by_days)  # earlier changes are not even there
    name_totals.add_days(changes, at_once)
    def totals(path):
        return rows_of_spark(name_totals.name_totals(spark.read.parquet(path)))

    assert totals(by_days) == totals(at_once)
    name_totals.add_days(changes, by_days, [dt.date(2026, 3, 5)])  # a stored day is replaced, not doubled
    assert totals(by_days) == totals(at_once)
