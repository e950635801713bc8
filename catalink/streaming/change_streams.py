"""Streams that watch the change feed: bursts of activity per seller, listings
that went stale, and reviews that answer a change.

A change may arrive late by any time, so no result is ever final.  Batches
therefore store summaries that add up in any order, each in a folder of its own
that a replay overwrites, and results are read from all of them.  Time is cut
into cells as wide as the gap in question.  All that happens to a key in one cell
belongs together, so a cell's first and last change say enough, and a key that
holds much of the feed is spread over its cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.functions.urls import url_domain
from catalink.operators import feed
from catalink.session import table_path
from catalink.sources.schemas import PAIR_LABELS
from catalink.sources.versions import committed_versions
from catalink.streaming.feed_streams import read_feed_stream, run_stream

WEEK = 7 * 86_400


def _cell(at: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(at) / seconds).alias("cell")


def _micros(at: str | Column) -> Column:
    return F.unix_micros(at)


def _stored(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """Rows of all committed batches (of those before ``below``)."""
    batches = [b for b in committed_versions(spark, path, "batch_id") if below is None or b < below]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={b}" for b in batches])


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ------------------------------------------------------------ bursts of a seller

_ACTIVITY = "domain string, cell long, listing_id long, n long, first timestamp, last timestamp"
_ARRIVALS = "ingest_time timestamp, event_time timestamp"
LATE_CHANGES = "change_id long, listing_id long, event_time timestamp, ingest_time timestamp, behind_seconds double"


def bursts(activity: DataFrame, gap: int) -> DataFrame:
    """Bursts from summaries per domain, cell and listing.

    A domain has at most one row per cell once listings are added up, so a
    window over its cells stays small however many changes it has.
    """
    cells = activity.groupBy("domain", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    by_time = Window.partitionBy("domain").orderBy("cell")
    pause = _micros("first") - _micros(F.lag("last").over(by_time))
    opens = F.when(pause.isNull() | (pause > gap * 1_000_000), F.col("first"))
    cells = cells.withColumn("burst_start", opens).withColumn("burst_start", F.last("burst_start", ignorenulls=True).over(by_time))
    listings = activity.select("domain", "cell", "listing_id").join(cells.select("domain", "cell", "burst_start"), ["domain", "cell"])
    counted = listings.distinct().groupBy("domain", "burst_start").agg(F.count_distinct("listing_id").alias("n_listings"))
    spans = cells.groupBy("domain", "burst_start").agg(F.max("last").alias("burst_end"), F.sum("n").alias("n_changes"))
    return spans.join(counted, ["domain", "burst_start"]).select("domain", "burst_start", "burst_end", "n_changes", "n_listings")


def seller_bursts(
    spark: SparkSession, base_dir: str, root: str, gap: int = 7200, late_after: float = 7200.0, max_files: int | None = None
) -> DataFrame:
    """Changes of each seller domain in bursts with pauses over ``gap`` seconds between them.

    Changes that arrive over ``late_after`` seconds behind the stream's progress
    count as well, and are listed below ``root`` in ``late``.  Spark's keyed
    state tells repeated deliveries apart.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        _store(batch.select("change_id", "listing_id", "event_time", "ingest_time", url_domain("seller_website").alias("domain")),
               f"{root}/changes", batch_id)
        fresh = spark.read.parquet(f"{root}/changes/batch_id={batch_id}")
        span = (F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        activity = fresh.where("domain <> ''").groupBy("domain", _cell("event_time", gap), "listing_id").agg(F.count(F.lit(1)).alias("n"), *span)
        _store(activity, f"{root}/activity", batch_id)
        before = _stored(spark, f"{root}/progress", _ARRIVALS, batch_id)
        _store(feed.changes_behind(fresh, late_after, before), f"{root}/late", batch_id)
        # The latest arrival time and what came before it are all that later batches need.
        seen = fresh.select("ingest_time", "event_time").unionByName(before)
        latest = seen.agg(F.max("ingest_time")).first()[0]
        _store(seen.groupBy(F.col("ingest_time") == F.lit(latest)).agg(F.max("ingest_time").alias("ingest_time"), F.max("event_time").alias("event_time"))
               .select("ingest_time", "event_time"), f"{root}/progress", batch_id)

    changes = read_feed_stream(spark, base_dir, max_files=max_files).dropDuplicates(["change_id"])
    run_stream(changes, f"{root}/_checkpoint", process)
    return bursts(_stored(spark, f"{root}/activity", _ACTIVITY), gap)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The late changes that :func:`seller_bursts` has listed so far."""
    return _stored(spark, f"{root}/late", LATE_CHANGES)


# ------------------------------------------------------------ stale listings

_LAST = "struct<event_time: timestamp, change_id: long, op: string>"


def stale_listings(spark: SparkSession, base_dir: str, root: str, quiet: int = WEEK, max_files: int | None = None) -> DataFrame:
    """One alert per listing update that no change followed for ``quiet`` seconds.

    The latest event time of the whole feed is the clock, so an alert needs no
    change of its own listing.  A late change withdraws an alert whose quiet time
    it falls into.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        op = feed.normalized_op()
        valid = F.when(op.isin("upsert", "delete"), F.struct("event_time", "change_id", op.alias("op")))
        # First and last changes add up whatever is delivered again, so no change is remembered.
        _store(batch.groupBy("listing_id", _cell("event_time", quiet)).agg(
            F.min(F.when(valid.isNotNull(), F.col("event_time"))).alias("first"), F.max(valid).alias("last"), F.max("event_time").alias("clock")
        ), f"{root}/cells", batch_id)

    run_stream(read_feed_stream(spark, base_dir, max_files=max_files), f"{root}/_checkpoint", process)
    stored = _stored(spark, f"{root}/cells", f"listing_id long, cell long, first timestamp, last {_LAST}, clock timestamp")
    now = stored.agg(F.max("clock")).first()[0]
    cells = stored.where(F.col("last").isNotNull()).groupBy("listing_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("listing_id").orderBy("cell"))
    due = F.timestamp_micros(_micros("last.event_time") + quiet * 1_000_000)
    return cells.withColumn("next", following).withColumn("due_at", due).where(
        (F.col("last.op") == "upsert") & (F.col("next").isNull() | (F.col("next") >= F.col("due_at"))) & (F.col("due_at") <= F.lit(now))
    ).select("listing_id", "last.change_id", F.col("last.event_time").alias("unchanged_since"), "due_at")


# ------------------------------------------------------------ reviews that answer a change


def _run_to_table(stream: DataFrame, path: str) -> None:
    """Append a stream to a Parquet table, each row once, until no input is left."""
    query = stream.writeStream.option("checkpointLocation", f"{path}-checkpoint").trigger(availableNow=True).start(path, "parquet")
    query.awaitTermination()


def _with_watermark(max_delay: str | None) -> Callable[[DataFrame, str], DataFrame]:
    return lambda rows, at: rows.withWatermark(at, max_delay) if max_delay else rows


def change_reviews(
    spark: SparkSession, base_dir: str, root: str, within: int = WEEK, max_delay: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each listing update with the reviews that followed within ``within`` seconds.

    Changes and reviews are joined as two streams.  Without ``max_delay`` both
    sides are remembered for ever, so that no row comes too late.  With it, such
    as ``"3 days"``, Spark forgets rows that can find no partner any more, and
    leaves out pairs with a row that came later than that.
    """
    watermark = _with_watermark(max_delay)
    changes = read_feed_stream(spark, base_dir, max_files=max_files).where(feed.normalized_op() == "upsert").select(
        "change_id", "listing_id", "event_time"
    )
    _run_to_table(changes, f"{root}/changes")
    reviews = None
    for table in ("pair_labels", "reviewed_pairs"):
        reader = spark.readStream.schema(PAIR_LABELS)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # A pattern matches a single file as well as a folder.
        rows = reader.parquet(table_path(base_dir, table).removesuffix("t") + "[t]").select("label_id", "listing_id", "reviewed_at")
        reviews = rows if reviews is None else reviews.unionByName(rows)
    reviews = watermark(reviews.withColumnRenamed("listing_id", "reviewed_id"), "reviewed_at")
    # A review may answer changes of its own cell and of the one before.
    this = F.floor(F.unix_seconds("reviewed_at") / within)
    reviews = reviews.withColumn("reviewed_cell", F.explode(F.array(this, this - 1)))
    joined = watermark(changes, "event_time").withColumn("cell", _cell("event_time", within)).join(
        reviews,
        F.expr(f"listing_id = reviewed_id AND cell = reviewed_cell AND reviewed_at >= event_time"
               f" AND reviewed_at <= event_time + INTERVAL {within} SECONDS"),
    )
    _run_to_table(joined.select("change_id", "label_id", "reviewed_at"), f"{root}/answers")
    answers = spark.read.schema("change_id long, label_id long, reviewed_at timestamp").parquet(f"{root}/answers")
    answers = answers.groupBy("change_id").agg(F.count_distinct("label_id").alias("n_reviews"), F.min("reviewed_at").alias("first_reviewed_at"))
    stored = spark.read.schema("change_id long, listing_id long, event_time timestamp").parquet(f"{root}/changes")
    return stored.dropDuplicates(["change_id"]).join(answers, "change_id", "left").select(
        "change_id", "listing_id", "event_time", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "first_reviewed_at"
    )
