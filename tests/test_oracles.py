"""Every job with a DuckDB statement of its result is compared with it.

The statements compute each result the direct way over the same Parquet
tables; the jobs compute it with distributed plans (prefix-filtered joins,
tiled scoring, partial aggregation).  Rows are compared as sorted
multisets with doubles rounded to 6 places.
"""

from __future__ import annotations

import pytest

from catalink.plans import features, jobs
from catalink.plans import duckdb_statements as sql
from catalink.plans import duckdb_statements_more as more
from conftest import assert_same, duck, scale_dir


@pytest.mark.parametrize("threshold", [0.8, 0.2, 0.05])
def test_embedding_joins(spark, threshold):
    from catalink.plans import features

    base = scale_dir("sf0.01")
    con = duck(base)
    assert_same(features.embedding_threshold_join(spark, base, threshold=threshold), con,
                more.embedding_threshold_join_sql(threshold))
    assert_same(features.embedding_topk_join(spark, base, threshold=threshold), con,
                more.embedding_topk_join_sql(10, threshold))
