"""Streams over changes and reviews: however files arrive, stopped jobs resume
and end with the result of one run over everything."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from catalink.sources.schemas import LISTING_FEED, PAIR_LABELS
from catalink.streaming import change_streams
from conftest import rows_of_spark, scale_dir

START = dt.datetime(2026, 3, 1)


def after(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="stream-")


def change(change_id, listing, event_hour, delay=0.0, op="upsert", site="https://seller.test"):
    return (change_id, listing, op, "name", None, site, None, after(event_hour), after(event_hour + delay))


def arrive(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def feed_rows(spark, rows):
    # Columns in the order of the feed's schema.
    names = ["change_id", "listing_id", "op", "product_name", "description", "seller_website", "main_category", "event_time", "ingest_time"]
    return [tuple(dict(zip(names, r))[f.name] for f in LISTING_FEED.fields) for r in rows]


def test_a_late_change_joins_two_bursts(spark):
    folder, root = new_folder(), new_folder()
    def run():
        return rows_of_spark(change_streams.seller_bursts(spark, folder, root))

    # Exactly two hours apart is one burst; three and a half hours are two.
    first = [change(1, 1, 0), change(2, 2, 2), change(3, 1, 5.5), change(4, 9, 5.5, site=None)]
    arrive(spark, folder, "listing_feed", feed_rows(spark, first), LISTING_FEED)
    assert run() == [("seller.test", after(0), after(2), 2, 2), ("seller.test", after(5.5), after(5.5), 1, 1)]
    late = [change(5, 1, 3.75, delay=30), change(2, 2, 2, delay=40)]  # the second is delivered again
    arrive(spark, folder, "listing_feed", feed_rows(spark, late), LISTING_FEED)
    assert run() == [("seller.test", after(0), after(5.5), 4, 2)]


def test_a_late_change_withdraws_an_alert(spark):
    folder, root, week = new_folder(), new_folder(), 168
    def run():
        return rows_of_spark(change_streams.stale_listings(spark, folder, root))

    rows = [change(1, 1, 0), change(2, 2, week - 1), change(3, 3, 10, op=" DELETE"), change(4, 4, week, op="rename")]
    arrive(spark, folder, "listing_feed", feed_rows(spark, rows), LISTING_FEED)
    assert run() == [(1, 1, after(0), after(week))]  # the clock moved on by other changes
    arrive(spark, folder, "listing_feed", feed_rows(spark, [change(5, 1, 50, delay=900), change(6, 1, 50 + week)]), LISTING_FEED)
    assert run() == [(1, 5, after(50), after(50 + week))]


def test_rows_are_forgotten_once_they_can_find_no_partner(spark):
    folder, results = new_folder(), {}
    days = [(d, [change(100 + d, 1, 24 * d)], [(d, 1, 1, True, "reviewer", after(24 * d + 1))]) for d in range(0, 60, 12)]
    roots = {None: new_folder(), "1 day": new_folder()}
    for _, changes, reviews in days:
        arrive(spark, folder, "listing_feed", feed_rows(spark, changes), LISTING_FEED)
        for table, rows in (("pair_labels", reviews), ("reviewed_pairs", [])):
            arrive(spark, folder, table, rows, PAIR_LABELS)
    kept = {}
    for delay, root in roots.items():
        results[delay] = rows_of_spark(change_streams.change_reviews(spark, folder, root, max_delay=delay, max_files=1))
        state = spark.read.format("statestore").option("joinSide", "left").load(f"{root}/answers-checkpoint")
        kept[delay] = state.count()
    assert results[None] == results["1 day"] and {r[3] for r in results[None]} == {1}
    assert kept["1 day"] < kept[None]
