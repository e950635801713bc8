"""Jobs over reviewed pair labels: resolution, conflicts and model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import labels, sampling
from catalink.sources import tables


def resolved_pair_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One majority label per reviewed pair."""
    return labels.resolved_pair_labels(tables.pair_labels(spark, base_dir))


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose reviewers disagree."""
    return labels.label_conflicts(tables.pair_labels(spark, base_dir))


def precision_recall_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of each stored run against resolved labels."""
    return labels.precision_recall_by_model(
        tables.match_runs(spark, base_dir), tables.pair_labels(spark, base_dir)
    )


def threshold_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the F1-maximising score threshold against resolved labels."""
    return labels.threshold_calibration(
        tables.match_runs(spark, base_dir), tables.pair_labels(spark, base_dir)
    )


def next_review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty matched pairs per model to review next, uncertain ones more often."""
    return sampling.review_sample(tables.match_runs(spark, base_dir), tables.all_reviews(spark, base_dir))


#: DuckDB SQL for the pairs to review next.
NEXT_REVIEW_SAMPLE = """WITH r AS (FROM pair_labels UNION ALL FROM reviewed_pairs),
p AS (SELECT model, product_a_id, product_b_id, max(match_score) AS match_score FROM match_runs m
      WHERE match_score IS NOT NULL AND NOT EXISTS (
        FROM r WHERE r.product_id = m.product_a_id AND r.listing_id = m.product_b_id AND r.is_match IS NOT NULL) GROUP BY ALL),
k AS (SELECT *, -ln((('0x' || md5(concat_ws(':', '42', model, product_a_id, product_b_id))[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)
             / greatest(1.01::DOUBLE - match_score, 0.01) AS draw_key FROM p)
SELECT model, draw_rank::INT AS draw_rank, product_a_id, product_b_id, match_score, draw_key
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY draw_key, product_a_id, product_b_id) AS draw_rank FROM k)
WHERE draw_rank <= 20"""
