"""What the change feed says about listings at any time: the version a reviewer
saw, the fields that changed, and how many listings a seller had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.urls import url_domain
from catalink.operators import feed
from catalink.operators.ordered import last_value_before, peaks


def versions_at_review(reviews: DataFrame, seller: DataFrame, changes: DataFrame) -> DataFrame:
    """Each review with the listing version in force at ``reviewed_at``.

    A version counts from its ``event_time`` on, and of several at one time the
    largest ``change_id``.  Before the first one the listing table speaks, with
    the smallest value of each field that is not NULL.  ``is_outdated`` tells
    whether the listing changed after the review.
    """
    versions = feed.valid_changes(changes)
    seen = F.struct("change_id", "op", "product_name", "description")
    rows = versions.select(
        "listing_id", F.col("event_time").alias("at"), F.lit(False).alias("asks"), F.col("change_id").alias("id"), seen.alias("seen")
    ).unionByName(reviews.select(
        "listing_id", F.col("reviewed_at").alias("at"), F.lit(True).alias("asks"), F.col("label_id").alias("id"),
        F.struct("product_id", "is_match").alias("review"),
    ), allowMissingColumns=True)
    found = last_value_before(rows, "listing_id", ["at", "asks", "id"], "seen", "version").where("asks")
    listings = seller.groupBy("listing_id").agg(F.min("product_name").alias("name"), F.min("description").alias("text"))
    last = versions.groupBy("listing_id").agg(F.max("event_time").alias("last_change"))
    found = found.join(listings, "listing_id", "left").join(last, "listing_id", "left")
    unchanged = F.col("version").isNull()
    return found.select(
        F.col("id").alias("label_id"), "review.product_id", "listing_id", "review.is_match", F.col("at").alias("reviewed_at"),
        "version.change_id", "version.op",
        F.when(unchanged, F.col("name")).otherwise(F.col("version.product_name")).alias("seen_name"),
        F.when(unchanged, F.col("text")).otherwise(F.col("version.description")).alias("seen_description"),
        F.coalesce(F.col("last_change") > F.col("at"), F.lit(False)).alias("is_outdated"),
    )


def field_changes(seller: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change and field whose value differs from the one before it.

    ``listed`` is a field too: deleting a listing sets it to false and all
    others to NULL.  Listings of the seller table start with the smallest value
    of each field that is not NULL.
    """
    versions = feed.valid_changes(changes)
    upsert = F.col("op") == "upsert"
    after = F.struct(
        upsert.cast("string").alias("listed"), *[F.when(upsert, F.col(c)).alias(c) for c in feed.CHANGED_FIELDS]
    )
    start = seller.groupBy("listing_id").agg(*[F.min(c).alias(c) for c in feed.CHANGED_FIELDS])
    start = start.join(versions.select("listing_id"), "listing_id", "left_semi").select(
        "listing_id", F.struct(F.lit("true").alias("listed"), *feed.CHANGED_FIELDS).alias("state")
    )
    states = versions.select("listing_id", "change_id", F.col("event_time").alias("changed_at"), after.alias("state")).unionByName(
        start, allowMissingColumns=True
    )
    found = last_value_before(states, "listing_id", ["changed_at", "change_id"], "state", "before").where(F.col("change_id").isNotNull())
    fields = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("field"),
            (F.coalesce("before.listed", F.lit("false")) if c == "listed" else F.col(f"before.{c}")).alias("old_value"),
            F.col(f"state.{c}").alias("new_value"),
        )
        for c in ("listed", *feed.CHANGED_FIELDS)
    ]))
    logged = found.select("listing_id", "change_id", "changed_at", fields.alias("f")).select("listing_id", "change_id", "changed_at", "f.*")
    return logged.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def live_listing_peaks(seller: DataFrame, changes: DataFrame) -> DataFrame:
    """Per seller domain, the most listings live at once, since when, and how many are left.

    A version is live until the next one of its listing.  Listings of the seller
    table are live from the start, under their smallest website, until their
    first change.  Changes at one instant take effect together.
    """
    history = feed.listing_history(changes)
    first = history.groupBy("listing_id").agg(F.min("valid_from").alias("stop"))
    start = seller.groupBy("listing_id").agg(F.min("seller_website").alias("site")).join(first, "listing_id", "left")
    spans = start.select("site", F.lit(None).cast("timestamp").alias("start"), "stop").unionByName(
        history.where("op = 'upsert'").select(F.col("seller_website").alias("site"), F.col("valid_from").alias("start"), F.col("valid_to").alias("stop"))
    )
    steps = spans.select(url_domain("site").alias("domain"), F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
    )).alias("step")).select("domain", "step.*")
    # A NULL stop never comes, a NULL start is the start of time.
    steps = steps.where((F.col("domain") != "") & ((F.col("change") > 0) | F.col("at").isNotNull()))
    found = peaks(steps.groupBy("domain", "at").agg(F.sum("change").alias("change")), "domain", "at", "change")
    return found.where(F.col("peak") > 0).select(
        "domain", F.col("peak").alias("peak_listings"), F.col("peak_at").alias("peak_from"), F.col("total").alias("live_at_end")
    )
