"""DuckDB SQL stating what the preparation, profiling, feed, review and
linking jobs return, used to test them.

Each constant is a plain query over the input tables registered as views
under their own names.  The queries compute results the direct way (row
numbers over whole tables, full joins) so they check the distributed plans
rather than repeat them.
"""

from __future__ import annotations

from catalink.plans.duckdb_statements import TFIDF_MASTER_CATALOGUE, render

_MODELS = "('faiss', 'semantic', 'tfidf', 'bert', 'ensemble')"


def _clean(col: str, alias: str | None = None) -> str:
    return f"CASE WHEN {col} IN {{tokens}} THEN NULL ELSE {col} END AS {alias or col}"


def domain_sql(col: str) -> str:
    return (
        "coalesce(replace(lower(regexp_extract(regexp_replace("
        + col
        + r", '[\t\r\n]', '', 'g'), '^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1)), 'www.', ''), '')"
    )


_TECH_COLS = ("name", "slug", "url", "category", "parent_category", "description")
_SELLER_COLS = (
    "product_name", "description", "seller_website", "main_category", "overview", "categories", "headquarters",
)

_CLEAN_TECH = "SELECT product_id, " + ", ".join(_clean(c) for c in _TECH_COLS) + " FROM tech_products"
_CLEAN_SELLER = "SELECT listing_id, " + ", ".join(_clean(c) for c in _SELLER_COLS) + " FROM seller_products"

#: The tables as a CSV export of them is loaded.
CLEAN_TECH = render(_CLEAN_TECH.replace("FROM ", "FROM main."))
CLEAN_SELLER = render(_CLEAN_SELLER.replace("FROM ", "FROM main."))
CLEAN_RUNS = render(
    "SELECT model, product_a_id, product_b_id, match_score, "
    + ", ".join(_clean(f"product_{side}_{c}") for side in "ab" for c in ("name", "description", "category"))
    + " FROM main.match_runs"
)

INGEST_TECH_PRODUCTS = render(
    f"""WITH c AS ({_CLEAN_TECH})
SELECT *, description IS NULL AS description_missing, url IS NULL AS url_missing,
       {domain_sql('url')} AS domain FROM c"""
)

INGEST_SELLER_PRODUCTS = render(
    f"""WITH c AS ({_CLEAN_SELLER})
SELECT *, seller_website IS NULL AS seller_website_missing, categories IS NULL AS categories_missing,
       headquarters IS NULL AS headquarters_missing, {domain_sql('seller_website')} AS domain FROM c"""
)

CSV_ROUND_TRIP = render(_CLEAN_TECH)

_URLS = """SELECT 'a' AS source, product_id AS record_id, url FROM tech_products
UNION ALL SELECT 'b', listing_id, seller_website FROM seller_products"""

URL_DOMAIN = f"SELECT source, record_id, url, {domain_sql('url')} AS domain FROM ({_URLS})"

DOMAIN_SAMPLES = render(
    f"""SELECT source, position::INT AS position, record_id, url, {domain_sql('url')} AS domain FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY record_id) AS position
  FROM ({_URLS}) WHERE url IS NOT NULL AND url NOT IN {{tokens}}
) WHERE position <= 5"""
)

SOURCE_PREVIEW = """SELECT source, position::INT AS position, record_id, name, description, url FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY record_id) AS position FROM (
    SELECT 'a' AS source, product_id AS record_id, name, description, url FROM tech_products
    UNION ALL SELECT 'b', listing_id, product_name, description, seller_website FROM seller_products)
) WHERE position <= 3"""

DUPLICATE_ROW_COUNT = """
SELECT 'tech_products' AS table_name, count(*)::BIGINT AS rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tech_products)))::BIGINT AS duplicate_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, slug, url, category, parent_category, description
                                     FROM tech_products)))::BIGINT AS duplicate_content
FROM tech_products
UNION ALL
SELECT 'seller_products', count(*)::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seller_products)))::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_name, description, seller_website, main_category,
                                     overview, categories, headquarters FROM seller_products)))::BIGINT
FROM seller_products"""


def _usable(col: str) -> str:
    return f"CASE WHEN {col} IN {{tokens}} THEN NULL ELSE {col} END"


MATCH_TEXT = render(
    f"""SELECT 'a' AS source, product_id AS record_id,
  concat_ws(' ', {_usable('name')}, {_usable('description')}, {_usable('category')}) AS match_text FROM tech_products
UNION ALL
SELECT 'b', listing_id,
  concat_ws(' ', {_usable('product_name')}, {_usable('description')}, {_usable('main_category')}) FROM seller_products"""
)

_PROMPT = (
    "'Generate a product description from keywords: ' || coalesce("
    + _usable("name")
    + ", '') || ', ' || coalesce("
    + _usable("category")
    + ", '')"
)

DESCRIPTION_PROMPTS = render(
    f"""SELECT product_id, {_PROMPT} AS prompt FROM tech_products
WHERE description IS NULL OR description IN {{tokens}}"""
)

# With the keyword stand-in generator a missing description becomes the
# prompt's keywords, '<name>, <category>'.
FILL_MISSING_DESCRIPTIONS = render(
    f"""WITH c AS (SELECT product_id, {_clean('name')}, {_clean('category')}, {_clean('description')} FROM tech_products)
SELECT product_id, name, category, description,
  CASE WHEN description IS NULL THEN coalesce(name, '') || ', ' || coalesce(category, '') ELSE description END
    AS filled_description,
  description IS NULL AS generated
FROM c"""
)

CANONICAL_TECH_RECORDS = render(
    f"""WITH c AS ({_CLEAN_TECH})
SELECT product_id AS record_id, name,
  struct_pack(slug := slug, url := url, category := category, parent_category := parent_category,
              domain := {domain_sql('url')}, filled_description := description) AS features
FROM c"""
)

CANONICAL_SELLER_RECORDS = render(
    f"""WITH c AS ({_CLEAN_SELLER})
SELECT listing_id AS record_id, product_name AS name,
  struct_pack(description := description, seller_website := seller_website, main_category := main_category,
              overview := overview, categories := categories) AS features
FROM c"""
)

DEDUP_KEEP_FIRST = """SELECT product_name, listing_id, description, seller_website, main_category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY listing_id, description, seller_website,
                                main_category) AS rn
  FROM seller_products) WHERE rn = 1"""

_RUN_COLS = (
    "model, product_a_id, product_b_id, product_a_name, product_b_name, product_a_description, "
    "product_b_description, product_a_category, product_b_category, match_score"
)

MATCH_RUN_VALIDATION = f"""WITH r AS (
  SELECT {_RUN_COLS},
    CASE WHEN model IS NULL OR model NOT IN {_MODELS} THEN 'unknown_model'
         WHEN product_a_id IS NULL OR product_b_id IS NULL THEN 'missing_id'
         WHEN match_score IS NULL THEN 'missing_score'
         WHEN isnan(match_score) OR match_score < 0 OR match_score > 1 THEN 'score_out_of_range' END AS rule
  FROM match_runs
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_RUN_COLS}) AS copy FROM r WHERE rule IS NULL
)
SELECT {_RUN_COLS}, rule AS reason FROM r WHERE rule IS NOT NULL
UNION ALL SELECT {_RUN_COLS}, 'repeated_row' FROM numbered WHERE copy > 1"""

ENSEMBLE_FROM_RUNS = """WITH w AS (SELECT model, ensemble_weight AS w FROM matcher_settings
                              WHERE model IN ('faiss', 'semantic', 'bert')),
m AS (
  SELECT model, product_a_id, product_b_id, max(match_score) AS s FROM match_runs
  WHERE model IN ('faiss', 'semantic', 'bert') AND product_a_id IS NOT NULL AND product_b_id IS NOT NULL
    AND match_score IS NOT NULL GROUP BY ALL
), f AS (
  SELECT product_a_id, product_b_id, sum(w * s) / sum(w) AS score, count(*)::INT AS n_models
  FROM m JOIN w USING (model) GROUP BY ALL
)
SELECT * FROM f WHERE round(score, 9) >= (SELECT threshold FROM matcher_settings WHERE model = 'ensemble')"""

RESOLVED_PAIR_LABELS = """SELECT product_id, listing_id, count(*)::BIGINT AS n_labels,
  count(*) FILTER (WHERE is_match)::BIGINT AS n_true, count(*) FILTER (WHERE NOT is_match)::BIGINT AS n_false,
  CASE WHEN count(*) FILTER (WHERE is_match) > count(*) FILTER (WHERE NOT is_match) THEN true
       WHEN count(*) FILTER (WHERE is_match) < count(*) FILTER (WHERE NOT is_match) THEN false END AS label,
  max(reviewed_at) AS last_reviewed_at
FROM pair_labels GROUP BY product_id, listing_id"""

LABEL_CONFLICTS = """SELECT product_id, listing_id, count(*) FILTER (WHERE is_match)::BIGINT AS n_true,
  count(*) FILTER (WHERE NOT is_match)::BIGINT AS n_false,
  list_sort(list(DISTINCT reviewer) FILTER (WHERE reviewer IS NOT NULL)) AS reviewers
FROM pair_labels WHERE is_match IS NOT NULL GROUP BY product_id, listing_id
HAVING count(*) FILTER (WHERE is_match) > 0 AND count(*) FILTER (WHERE NOT is_match) > 0"""

_TRUTH = f"SELECT product_id, listing_id, label FROM ({RESOLVED_PAIR_LABELS}) WHERE label IS NOT NULL"
_MODEL_LIST = "SELECT unnest(['faiss', 'semantic', 'tfidf', 'bert', 'ensemble']) AS model"

PRECISION_RECALL_BY_MODEL = f"""WITH t AS ({_TRUTH}),
p AS (SELECT DISTINCT model, product_a_id AS product_id, product_b_id AS listing_id FROM match_runs
      WHERE product_a_id IS NOT NULL AND product_b_id IS NOT NULL),
c AS (
  SELECT m.model,
    (SELECT count(*) FROM p JOIN t USING (product_id, listing_id) WHERE p.model = m.model AND t.label) AS tp,
    (SELECT count(*) FROM p JOIN t USING (product_id, listing_id) WHERE p.model = m.model AND NOT t.label) AS fp,
    (SELECT count(*) FROM p LEFT JOIN t USING (product_id, listing_id) WHERE p.model = m.model AND t.label IS NULL)
      AS unlabelled,
    (SELECT count(*) FROM t WHERE label) AS n_true
  FROM ({_MODEL_LIST}) m
)
SELECT model, tp::BIGINT AS tp, fp::BIGINT AS fp, (n_true - tp)::BIGINT AS fn, unlabelled::BIGINT AS unlabelled,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN n_true > 0 THEN tp / n_true END AS recall
FROM c"""

THRESHOLD_CALIBRATION = f"""WITH t AS ({_TRUTH}),
s AS (SELECT model, product_a_id AS product_id, product_b_id AS listing_id, max(match_score) AS score
      FROM match_runs WHERE product_a_id IS NOT NULL AND product_b_id IS NOT NULL AND match_score IS NOT NULL
      GROUP BY ALL),
grid AS (SELECT m.model, (80 + i) / 100.0 AS threshold FROM ({_MODEL_LIST}) m, range(21) r(i)),
c AS (
  SELECT g.model, g.threshold,
    count(*) FILTER (WHERE t.label AND round(s.score, 9) >= g.threshold) AS tp,
    count(*) FILTER (WHERE NOT t.label AND round(s.score, 9) >= g.threshold) AS fp,
    count(*) FILTER (WHERE t.label AND (s.score IS NULL OR round(s.score, 9) < g.threshold)) AS fn
  FROM grid g CROSS JOIN t LEFT JOIN s ON s.model = g.model AND s.product_id = t.product_id
    AND s.listing_id = t.listing_id
  GROUP BY ALL
), f AS (
  SELECT g.model, g.threshold, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn
  FROM grid g LEFT JOIN c USING (model, threshold)
), r AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM f
)
SELECT model, threshold::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) AS rn FROM r) WHERE rn = 1"""

TOP_REPEATED_NAMES = """WITH n AS (
  SELECT 'a' AS source, name FROM tech_products UNION ALL SELECT 'b', product_name FROM seller_products
), tot AS (SELECT source, count(*) AS total FROM n GROUP BY source),
c AS (SELECT source, name, count(*) AS n_rows FROM n WHERE name IS NOT NULL GROUP BY ALL)
SELECT source, rank::INT AS rank, name, n_rows::BIGINT AS n_rows, n_rows / total AS share FROM (
  SELECT c.*, total, row_number() OVER (PARTITION BY source ORDER BY n_rows DESC, name) AS rank
  FROM c JOIN tot USING (source)) WHERE rank <= 20"""

SELLER_DOMAIN_CONCENTRATION = f"""WITH d AS (SELECT {domain_sql('seller_website')} AS domain FROM seller_products),
c AS (SELECT domain, count(*) AS n_rows FROM d WHERE domain <> '' GROUP BY domain),
r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, domain) AS rank,
             n_rows / (SELECT count(*) FROM d) AS share FROM c)
SELECT rank::INT AS rank, domain, n_rows::BIGINT AS n_rows, share,
  sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r WHERE rank <= 20"""

SHARED_DOMAIN_COUNTS = f"""WITH a AS (SELECT {domain_sql('url')} AS domain, count(*) AS a_rows FROM tech_products GROUP BY 1),
b AS (SELECT {domain_sql('seller_website')} AS domain, count(*) AS b_rows FROM seller_products GROUP BY 1)
SELECT domain, a_rows::BIGINT AS a_rows, b_rows::BIGINT AS b_rows, (a_rows * b_rows)::BIGINT AS pairs
FROM a JOIN b USING (domain) WHERE domain <> ''"""

MATCH_REFERENCE_CHECK = """SELECT model, product_a_id, product_b_id, reason FROM (
  SELECT r.model, r.product_a_id, r.product_b_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM tech_products t WHERE t.product_id = r.product_a_id) THEN 'unknown_a'
         WHEN NOT EXISTS (SELECT 1 FROM seller_products s WHERE s.listing_id = r.product_b_id) THEN 'unknown_b'
         WHEN NOT EXISTS (SELECT 1 FROM tech_products t WHERE t.product_id = r.product_a_id
                          AND t.name IS NOT DISTINCT FROM r.product_a_name) THEN 'a_name_differs'
         WHEN NOT EXISTS (SELECT 1 FROM seller_products s WHERE s.listing_id = r.product_b_id
                          AND s.product_name IS NOT DISTINCT FROM r.product_b_name) THEN 'b_name_differs'
    END AS reason
  FROM match_runs r) WHERE reason IS NOT NULL"""

CHANGES = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) AS rn FROM listing_feed) WHERE rn = 1"""

LISTING_SNAPSHOT_UPSERT = f"""WITH ch AS (SELECT * REPLACE (lower(trim(op)) AS op) FROM ({CHANGES})
                            WHERE lower(trim(op)) IN ('upsert', 'delete')),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, change_id DESC)
                       AS rn FROM ch) WHERE rn = 1),
base AS (SELECT DISTINCT ON (listing_id) * FROM seller_products
          ORDER BY listing_id, product_name NULLS FIRST, description NULLS FIRST, seller_website NULLS FIRST,
                   main_category NULLS FIRST, overview NULLS FIRST, categories NULLS FIRST,
                   headquarters NULLS FIRST),
j AS (SELECT coalesce(b.listing_id, w.listing_id) AS listing_id, b.*, w.op AS w_op, w.change_id AS w_cid,
             w.event_time AS w_ts, w.product_name AS w_name, w.description AS w_desc,
             w.seller_website AS w_site, w.main_category AS w_cat
      FROM base b FULL OUTER JOIN win w ON b.listing_id = w.listing_id)
SELECT listing_id,
  CASE WHEN w_op IS NULL THEN product_name ELSE w_name END AS product_name,
  CASE WHEN w_op IS NULL THEN description ELSE w_desc END AS description,
  CASE WHEN w_op IS NULL THEN seller_website ELSE w_site END AS seller_website,
  CASE WHEN w_op IS NULL THEN main_category ELSE w_cat END AS main_category,
  overview, categories, headquarters, w_cid AS last_change_id, w_ts AS updated_at
FROM j WHERE w_op IS NULL OR w_op = 'upsert'"""

FEED_LISTING_HISTORY = f"""WITH ch AS (SELECT * REPLACE (lower(trim(op)) AS op) FROM ({CHANGES})
                            WHERE lower(trim(op)) IN ('upsert', 'delete'))
SELECT listing_id, change_id, op, product_name, description, seller_website, main_category,
  event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY listing_id ORDER BY event_time, change_id) AS valid_to,
  (lead(event_time) OVER (PARTITION BY listing_id ORDER BY event_time, change_id) IS NULL AND op = 'upsert')
    AS is_current
FROM ch"""

LATE_CHANGE_AUDIT = f"""WITH ch AS ({CHANGES}),
p AS (SELECT c.change_id, c.listing_id, c.event_time, c.ingest_time,
             (SELECT max(d.event_time) FROM ch d WHERE d.ingest_time < c.ingest_time) AS progress FROM ch c)
SELECT change_id, listing_id, event_time, ingest_time,
  (epoch_us(progress) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM p WHERE progress IS NOT NULL AND epoch_us(progress) - epoch_us(event_time) > 7200000000::BIGINT"""

_EMB = """WITH u AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0
), s AS (
  SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b,
    list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS score
  FROM u a JOIN u b ON a.vec_id % 2 = 0 AND b.vec_id % 2 = 1 AND len(a.e) = len(b.e)
)"""

def embedding_threshold_join_sql(threshold: float = 0.8) -> str:
    return _EMB + f" SELECT * FROM s WHERE round(score, 9) > {threshold!r}"


def embedding_topk_join_sql(k: int = 10, threshold: float = 0.8) -> str:
    return (
        _EMB
        + f""" SELECT vec_id_a, vec_id_b, rank::INT AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id_a ORDER BY round(score, 9) DESC, vec_id_b) AS rank FROM s)
WHERE rank <= {k} AND round(score, 9) >= {threshold!r}"""
    )


EMBEDDING_THRESHOLD_JOIN = embedding_threshold_join_sql()

EMBEDDING_TOPK_JOIN = embedding_topk_join_sql()

SCORE_QUANTILE_EXACT = """SELECT model, count(*) AS n, list_sort(list(match_score)) AS sorted
FROM match_runs WHERE match_score IS NOT NULL AND NOT isnan(match_score) GROUP BY model"""

# The TF-IDF master catalogue with the feed applied to source B first.
REFRESHED_MASTER_CATALOGUE = TFIDF_MASTER_CATALOGUE.replace(
    "FROM seller_products", "FROM snapshot"
).replace("WITH ", f"WITH snapshot AS ({LISTING_SNAPSHOT_UPSERT}), ", 1)

# Near-duplicate listings: TF-IDF fitted on the listings themselves (one row
# per listing id), every pair of listings compared through shared terms.
WITHIN_SOURCE_DUPLICATES = render(
    r"""WITH l AS (
  SELECT listing_id AS id,
         CASE WHEN product_name IN {tokens} THEN NULL ELSE product_name END AS name,
         CASE WHEN description IN {tokens} THEN NULL ELSE description END AS description,
         CASE WHEN main_category IN {tokens} THEN NULL ELSE main_category END AS category
  FROM (SELECT DISTINCT ON (listing_id) * FROM seller_products
        ORDER BY listing_id, product_name NULLS FIRST, description NULLS FIRST, main_category NULLS FIRST)
),
w AS (SELECT id, regexp_extract_all(lower(concat_ws(' ', name, description, category)), '[\p{L}\p{N}_]{2,}') AS w FROM l),
t AS (
  SELECT id, term, count(*) AS n FROM (
    SELECT id, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM w
  ) GROUP BY id, term
),
vocab AS (
  SELECT term, ln((1 + (SELECT count(*) FROM l)) / (1 + df)) + 1 AS idf
  FROM (SELECT term, sum(n) AS cf, count(*) AS df FROM t GROUP BY term) ORDER BY cf DESC, term LIMIT 5000
),
raw AS (SELECT t.id, t.term, t.n * v.idf AS raw FROM t JOIN vocab v USING (term)),
vec AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS wt FROM raw),
s AS (SELECT x.id AS listing_id_1, y.id AS listing_id_2, sum(x.wt * y.wt) AS score
      FROM vec x JOIN vec y ON x.term = y.term AND x.id < y.id GROUP BY ALL)
SELECT * FROM s WHERE round(score, 9) >= 0.9"""
)
