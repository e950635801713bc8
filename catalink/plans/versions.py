"""Jobs that follow listings through their versions, each with DuckDB SQL of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import listing_versions
from catalink.plans.duckdb_statements_more import FEED_LISTING_HISTORY, domain_sql
from catalink.plans.output import write_table
from catalink.sources import tables


def review_listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review beside the listing version its reviewer saw."""
    return listing_versions.versions_at_review(
        tables.all_reviews(spark, base_dir), tables.seller_products(spark, base_dir), tables.listing_feed(spark, base_dir)
    )


def listing_field_changes(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Audit log with one row per listing field that really changed."""
    log = listing_versions.field_changes(tables.seller_products(spark, base_dir), tables.listing_feed(spark, base_dir))
    return write_table(log, output, "listing_field_changes")


def seller_live_listing_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each seller had the most listings live at once."""
    return listing_versions.live_listing_peaks(tables.seller_products(spark, base_dir), tables.listing_feed(spark, base_dir))


REVIEW_LISTING_VERSIONS = f"""WITH v AS ({FEED_LISTING_HISTORY}),
r AS (FROM pair_labels UNION ALL FROM reviewed_pairs),
s AS (SELECT listing_id, min(product_name) AS name, min(description) AS text FROM seller_products GROUP BY 1),
seen AS (SELECT r.label_id, max_by(struct_pack(id := v.change_id, op := v.op, name := v.product_name, text := v.description),
                                   (v.valid_from, v.change_id)) AS v
         FROM r JOIN v ON v.listing_id = r.listing_id AND v.valid_from <= r.reviewed_at GROUP BY 1)
SELECT r.label_id, r.product_id, r.listing_id, r.is_match, r.reviewed_at, seen.v.id AS change_id, seen.v.op AS op,
  CASE WHEN seen.label_id IS NULL THEN s.name ELSE seen.v.name END AS seen_name,
  CASE WHEN seen.label_id IS NULL THEN s.text ELSE seen.v.text END AS seen_description,
  EXISTS (FROM v WHERE v.listing_id = r.listing_id AND v.valid_from > r.reviewed_at) AS is_outdated
FROM r LEFT JOIN seen USING (label_id) LEFT JOIN s USING (listing_id)"""

_FIELDS = ("listed", "product_name", "description", "seller_website", "main_category")
LISTING_FIELD_CHANGES = f"""WITH v AS ({FEED_LISTING_HISTORY}),
states AS (
  SELECT listing_id, change_id, valid_from AS changed_at, (op = 'upsert')::VARCHAR AS listed,
    {", ".join(f"CASE WHEN op = 'upsert' THEN {c} END AS {c}" for c in _FIELDS[1:])} FROM v
  UNION ALL SELECT listing_id, NULL, NULL, 'true', {", ".join(f"min({c})" for c in _FIELDS[1:])} FROM seller_products GROUP BY 1),
steps AS (SELECT *, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _FIELDS)} FROM states
          WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST, change_id))
FROM ({" UNION ALL ".join(
    f"SELECT listing_id, change_id, changed_at, '{c}' AS field, "
    + (f"coalesce(old_{c}, 'false')" if c == "listed" else f"old_{c}") + f" AS old_value, {c} AS new_value FROM steps"
    for c in _FIELDS)})
WHERE change_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

SELLER_LIVE_LISTING_PEAKS = f"""WITH v AS ({FEED_LISTING_HISTORY}),
spans AS (
  SELECT {domain_sql('seller_website')} AS domain, valid_from AS a, coalesce(valid_to, 'infinity') AS b FROM v WHERE op = 'upsert'
  UNION ALL
  SELECT {domain_sql('min(seller_website)')}, '-infinity'::TIMESTAMPTZ,
    coalesce((SELECT min(valid_from) FROM v WHERE v.listing_id = s.listing_id), 'infinity') FROM seller_products s GROUP BY listing_id),
counted AS (SELECT t.domain, t.a, count(*) AS live FROM (SELECT DISTINCT domain, a FROM spans WHERE domain <> '') t
            JOIN spans s ON s.domain = t.domain AND s.a <= t.a AND t.a < s.b GROUP BY ALL)
SELECT domain, max(live) AS peak_listings, nullif(min_by(a, (-live, a)), '-infinity') AS peak_from,
  (SELECT count(*) FROM spans s WHERE s.domain = c.domain AND s.b = 'infinity') AS live_at_end
FROM counted c GROUP BY domain"""
