"""DuckDB SQL stating what several jobs return, used to test them.

Each constant is a brute-force query over the input tables registered as
views under their own names.  It computes the result the obvious, quadratic
way (for example a full term join without pruning), so it checks the
distributed plan rather than repeating it.  ``{tokens}`` stands for the SQL
list of missing-value tokens and is filled in by :func:`render`.
"""

from __future__ import annotations

from catalink.functions.missing import MISSING_TOKENS


def tokens_sql() -> str:
    return "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def render(sql: str) -> str:
    return sql.replace("{tokens}", tokens_sql())


# Shared CTEs: cleaned sources with their match texts and TF-IDF vectors.
_TFIDF_CTES = r"""
a AS (
  SELECT product_id AS id,
         CASE WHEN name IN {tokens} THEN NULL ELSE name END AS name,
         CASE WHEN description IN {tokens} THEN NULL ELSE description END AS description,
         CASE WHEN category IN {tokens} THEN NULL ELSE category END AS category
  FROM tech_products
),
b_all AS (
  SELECT listing_id AS id,
         CASE WHEN product_name IN {tokens} THEN NULL ELSE product_name END AS name,
         CASE WHEN description IN {tokens} THEN NULL ELSE description END AS description,
         CASE WHEN main_category IN {tokens} THEN NULL ELSE main_category END AS category
  FROM seller_products
),
b AS (SELECT row_number() OVER () AS rk, * FROM (SELECT DISTINCT * FROM b_all)),
a_words AS (
  SELECT id, regexp_extract_all(lower(concat_ws(' ', name, description, category)), '[\p{L}\p{N}_]{2,}') AS w FROM a
),
b_words AS (
  SELECT rk AS id, regexp_extract_all(lower(concat_ws(' ', name, description, category)), '[\p{L}\p{N}_]{2,}') AS w FROM b
),
a_terms AS (
  SELECT id, term, count(*) AS n FROM (
    SELECT id, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM a_words
  ) GROUP BY id, term
),
b_terms AS (
  SELECT id, term, count(*) AS n FROM (
    SELECT id, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM b_words
  ) GROUP BY id, term
),
vocab AS (
  SELECT term, cf, df,
         ln((1 + (SELECT count(*) FROM tech_products)) / (1 + df)) + 1 AS idf
  FROM (SELECT term, sum(n) AS cf, count(*) AS df FROM a_terms GROUP BY term)
  ORDER BY cf DESC, term LIMIT 5000
),
a_raw AS (SELECT t.id, t.term, t.n * v.idf AS raw FROM a_terms t JOIN vocab v USING (term)),
b_raw AS (SELECT t.id, t.term, t.n * v.idf AS raw FROM b_terms t JOIN vocab v USING (term)),
a_vec AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS w FROM a_raw),
b_vec AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS w FROM b_raw),
scores AS (
  SELECT x.id AS a_id, y.id AS b_id, sum(x.w * y.w) AS score
  FROM a_vec x JOIN b_vec y USING (term) GROUP BY x.id, y.id
),
tfidf_matches AS (
  SELECT s.a_id AS product_a_id, bb.id AS product_b_id,
         a.name AS product_a_name, bb.name AS product_b_name,
         a.description AS product_a_description, bb.description AS product_b_description,
         a.category AS product_a_category, bb.category AS product_b_category,
         s.score, round(round(s.score, 9), 2) AS match_score
  FROM scores s JOIN a ON a.id = s.a_id JOIN b ON b.rk = s.b_id
  JOIN b_all bb ON bb.id = b.id AND bb.name IS NOT DISTINCT FROM b.name
   AND bb.description IS NOT DISTINCT FROM b.description AND bb.category IS NOT DISTINCT FROM b.category
  WHERE round(s.score, 9) >= 0.8
)
"""

TFIDF_MATCH_RUN = render("WITH " + _TFIDF_CTES + " SELECT * FROM tfidf_matches")

# Master catalogue from the TF-IDF matches: matched rows, then unique
# unmatched rows (A before B, first row per name, NULL names one group).
TFIDF_MASTER_CATALOGUE = render(
    "WITH "
    + _TFIDF_CTES
    + r""",
firsts AS (
  SELECT product_name, arg_min_null(seller_website, listing_id) AS url
  FROM seller_products GROUP BY product_name
),
matched AS (
  SELECT 'matched' AS origin, m.product_b_name AS name, m.product_b_description AS description, f.url
  FROM tfidf_matches m LEFT JOIN firsts f ON f.product_name IS NOT DISTINCT FROM m.product_b_name
),
un_a AS (
  SELECT 'a' AS origin, 0 AS src, product_id AS rid, name, description, url FROM tech_products t
  WHERE NOT EXISTS (SELECT 1 FROM tfidf_matches m WHERE m.product_a_name IS NOT DISTINCT FROM t.name)
),
un_b AS (
  SELECT 'b' AS origin, 1 AS src, listing_id AS rid, product_name AS name, description, seller_website AS url
  FROM seller_products s
  WHERE NOT EXISTS (SELECT 1 FROM tfidf_matches m WHERE m.product_b_name IS NOT DISTINCT FROM s.product_name)
),
uniq AS (
  SELECT origin, name, description, url FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY src, rid) AS rn
    FROM (SELECT * FROM un_a UNION ALL SELECT * FROM un_b)
  ) WHERE rn = 1
)
SELECT * FROM matched UNION ALL SELECT * FROM uniq
"""
)

_MODELS_CTE = """models(position, model) AS (
  VALUES (1, 'faiss'), (2, 'semantic'), (3, 'tfidf'), (4, 'bert'), (5, 'ensemble')
)"""

# Per model: row count and score statistics of the stored scores.
MATCH_STATISTICS = f"""WITH {_MODELS_CTE}
SELECT m.model, count(r.model)::BIGINT AS total_matches, avg(r.match_score) AS avg_score,
       min(r.match_score) AS min_score, max(r.match_score) AS max_score,
       stddev_samp(r.match_score) AS std_score
FROM models m LEFT JOIN match_runs r ON r.model = m.model GROUP BY m.model"""

# Distinct name pairs per model with their row counts.
DISTINCT_NAME_PAIRS = """SELECT model, product_a_name, product_b_name, count(*)::BIGINT AS rows
FROM match_runs GROUP BY ALL"""

# Pairwise set comparison of the models' distinct name pairs.
PAIRWISE_AGREEMENT = f"""WITH {_MODELS_CTE},
sets AS (SELECT DISTINCT model, product_a_name AS x, product_b_name AS y FROM match_runs),
pairs AS (SELECT m1.model AS model_1, m2.model AS model_2 FROM models m1 JOIN models m2 ON m1.position < m2.position),
counted AS (
  SELECT p.model_1, p.model_2,
    (SELECT count(*) FROM (SELECT x, y FROM sets WHERE model = p.model_1 INTERSECT SELECT x, y FROM sets WHERE model = p.model_2)) AS common,
    (SELECT count(*) FROM (SELECT x, y FROM sets WHERE model = p.model_1 EXCEPT SELECT x, y FROM sets WHERE model = p.model_2)) AS only_1,
    (SELECT count(*) FROM (SELECT x, y FROM sets WHERE model = p.model_2 EXCEPT SELECT x, y FROM sets WHERE model = p.model_1)) AS only_2
  FROM pairs p
)
SELECT model_1, model_2, common::BIGINT AS common, only_1::BIGINT AS only_1, only_2::BIGINT AS only_2,
       CASE WHEN common + only_1 + only_2 > 0 THEN common / (common + only_1 + only_2) ELSE 0.0 END AS agreement
FROM counted"""

# Pairs found by all five models and their share of the union.
ALL_MODEL_CONSENSUS = """WITH sets AS (
  SELECT DISTINCT model, product_a_name AS x, product_b_name AS y FROM match_runs
  WHERE model IN ('faiss', 'semantic', 'tfidf', 'bert', 'ensemble')
),
c AS (
  SELECT (SELECT count(*) FROM (
            SELECT x, y FROM sets WHERE model = 'faiss' INTERSECT SELECT x, y FROM sets WHERE model = 'semantic'
            INTERSECT SELECT x, y FROM sets WHERE model = 'tfidf' INTERSECT SELECT x, y FROM sets WHERE model = 'bert'
            INTERSECT SELECT x, y FROM sets WHERE model = 'ensemble')) AS common_matches,
         (SELECT count(*) FROM (SELECT DISTINCT x, y FROM sets)) AS union_pairs
)
SELECT common_matches::BIGINT AS common_matches, union_pairs::BIGINT AS union_pairs,
       CASE WHEN union_pairs > 0 THEN common_matches / union_pairs ELSE 0.0 END AS agreement_ratio FROM c"""

# Share of rows with equal categories per model.
CATEGORY_AGREEMENT = f"""WITH {_MODELS_CTE}
SELECT m.model, count(r.model)::BIGINT AS n_rows,
       count(*) FILTER (WHERE r.product_a_category = r.product_b_category)::BIGINT AS n_equal,
       CASE WHEN count(r.model) > 0 THEN
         (count(*) FILTER (WHERE r.product_a_category = r.product_b_category)) / count(r.model) END AS rate
FROM models m LEFT JOIN match_runs r ON r.model = m.model GROUP BY m.model"""

# Report table: totals and mean scores rounded to three places.
MODEL_COMPARISON = f"""WITH {_MODELS_CTE}
SELECT m.position, m.model, count(r.model)::BIGINT AS total_matches, round(avg(r.match_score), 3) AS avg_score
FROM models m LEFT JOIN match_runs r ON r.model = m.model GROUP BY m.position, m.model"""

# Symmetric agreement matrix with ones on the diagonal.
AGREEMENT_MATRIX = f"""WITH pw AS ({PAIRWISE_AGREEMENT}), {_MODELS_CTE}
SELECT model_1 AS model_a, model_2 AS model_b, agreement FROM pw
UNION ALL SELECT model_2, model_1, agreement FROM pw
UNION ALL SELECT model, model, 1.0 FROM models"""

# Rows per model and rounded score.
SCORE_HISTOGRAM = """SELECT model, round(match_score, 2) AS bucket, count(*)::BIGINT AS n FROM match_runs GROUP BY ALL"""

# Name pairs found by exactly one model.
MODEL_DISAGREEMENTS = """WITH per AS (
  SELECT product_a_name, product_b_name, model, max(match_score) AS best_score FROM match_runs
  WHERE model IN ('faiss', 'semantic', 'tfidf', 'bert', 'ensemble') GROUP BY ALL
)
SELECT p.* FROM per p WHERE (SELECT count(*) FROM per q
  WHERE q.product_a_name IS NOT DISTINCT FROM p.product_a_name
    AND q.product_b_name IS NOT DISTINCT FROM p.product_b_name) = 1"""

# Category correspondences with shares and the top counterpart.
CATEGORY_CROSSWALK = """WITH c AS (
  SELECT product_a_category AS a_category, product_b_category AS b_category, count(*)::BIGINT AS n_rows
  FROM match_runs WHERE product_a_category IS NOT NULL AND product_b_category IS NOT NULL GROUP BY ALL
)
SELECT a_category, b_category, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY a_category) AS share,
       row_number() OVER (PARTITION BY a_category ORDER BY n_rows DESC, b_category) = 1 AS is_top
FROM c"""

# Stored matches with both sides' cleaned details, joined by id.
MATCH_DETAILS = render("""SELECT r.model, r.product_a_id, r.product_b_id,
  CASE WHEN a.name IN {tokens} THEN NULL ELSE a.name END AS product_a_name,
  CASE WHEN b.product_name IN {tokens} THEN NULL ELSE b.product_name END AS product_b_name,
  CASE WHEN a.description IN {tokens} THEN NULL ELSE a.description END AS product_a_description,
  CASE WHEN b.description IN {tokens} THEN NULL ELSE b.description END AS product_b_description,
  CASE WHEN a.category IN {tokens} THEN NULL ELSE a.category END AS product_a_category,
  CASE WHEN b.main_category IN {tokens} THEN NULL ELSE b.main_category END AS product_b_category,
  round(r.match_score, 2) AS match_score
FROM match_runs r JOIN tech_products a ON a.product_id = r.product_a_id
JOIN seller_products b ON b.listing_id = r.product_b_id""")

# Matches ranked per model by score (NULL last) then ids.
RANKED_MATCHES = """SELECT model,
  row_number() OVER (PARTITION BY model ORDER BY match_score DESC NULLS LAST, product_a_id, product_b_id)::BIGINT AS rank,
  product_a_id, product_b_id, match_score FROM match_runs"""

# Seller website of the first listing carrying the matched name.
ATTACH_SELLER_URL = """WITH f AS (
  SELECT product_name, arg_min_null(seller_website, listing_id) AS seller_website FROM seller_products GROUP BY product_name
)
SELECT r.model, r.product_a_id, r.product_b_id, r.product_b_name, r.product_b_description, r.match_score, f.seller_website
FROM match_runs r LEFT JOIN f ON f.product_name IS NOT DISTINCT FROM r.product_b_name"""

_UNMATCHED_CTES = f"""{_MODELS_CTE},
un_a AS (
  SELECT m.model, 'a' AS origin, 0 AS src, t.product_id AS rid, t.name, t.description, t.url
  FROM models m, tech_products t
  WHERE NOT EXISTS (SELECT 1 FROM match_runs r WHERE r.model = m.model AND r.product_a_name IS NOT DISTINCT FROM t.name)
),
un_b AS (
  SELECT m.model, 'b' AS origin, 1 AS src, s.listing_id AS rid, s.product_name AS name, s.description, s.seller_website AS url
  FROM models m, seller_products s
  WHERE NOT EXISTS (SELECT 1 FROM match_runs r WHERE r.model = m.model AND r.product_b_name IS NOT DISTINCT FROM s.product_name)
),
uniq AS (
  SELECT model, name, origin, description, url FROM (
    SELECT *, row_number() OVER (PARTITION BY model, name ORDER BY src, rid) AS rn
    FROM (SELECT * FROM un_a UNION ALL SELECT * FROM un_b)) WHERE rn = 1
),
firsts AS (SELECT product_name, arg_min_null(seller_website, listing_id) AS url FROM seller_products GROUP BY product_name),
matched AS (
  SELECT r.model, 'matched' AS origin, r.product_b_name AS name, r.product_b_description AS description, f.url
  FROM match_runs r LEFT JOIN firsts f ON f.product_name IS NOT DISTINCT FROM r.product_b_name
),
master AS (SELECT * FROM matched UNION ALL SELECT model, origin, name, description, url FROM uniq)"""

UNMATCHED_RECORDS = f"""WITH {_UNMATCHED_CTES}
SELECT model, origin AS source, rid AS record_id, name FROM un_a
UNION ALL SELECT model, origin, rid, name FROM un_b"""

UNIQUE_UNMATCHED = f"WITH {_UNMATCHED_CTES} SELECT * FROM uniq"

MASTER_CATALOGUE_BY_MODEL = f"WITH {_UNMATCHED_CTES} SELECT * FROM master"

MASTER_CATALOGUE_DISTINCT = f"""WITH {_UNMATCHED_CTES}
SELECT DISTINCT * FROM matched UNION ALL SELECT model, origin, name, description, url FROM uniq"""

CONSOLIDATION_COUNTS = f"""WITH {_UNMATCHED_CTES}
SELECT m.model,
  (SELECT count(*) FROM match_runs r WHERE r.model = m.model)::BIGINT AS matched,
  (SELECT count(*) FROM un_a u WHERE u.model = m.model)::BIGINT AS unmatched_a,
  (SELECT count(*) FROM un_b u WHERE u.model = m.model)::BIGINT AS unmatched_b,
  (SELECT count(*) FROM uniq u WHERE u.model = m.model)::BIGINT AS unique_rows,
  ((SELECT count(*) FROM match_runs r WHERE r.model = m.model) + (SELECT count(*) FROM uniq u WHERE u.model = m.model))::BIGINT AS master
FROM models m"""

MASTER_NAME_COLLISIONS = f"""WITH {_UNMATCHED_CTES}
SELECT model, name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE origin = 'matched')::BIGINT AS n_matched
FROM master GROUP BY model, name HAVING count(*) >= 2"""

EVALUATE_MATCH_RUNS = f"""WITH mat AS ({AGREEMENT_MATRIX}), comp AS ({MODEL_COMPARISON}), cons AS ({ALL_MODEL_CONSENSUS})
SELECT c.model, c.total_matches, c.avg_score,
  (SELECT agreement FROM mat WHERE model_a = c.model AND model_b = 'faiss') AS faiss,
  (SELECT agreement FROM mat WHERE model_a = c.model AND model_b = 'semantic') AS semantic,
  (SELECT agreement FROM mat WHERE model_a = c.model AND model_b = 'tfidf') AS tfidf,
  (SELECT agreement FROM mat WHERE model_a = c.model AND model_b = 'bert') AS bert,
  (SELECT agreement FROM mat WHERE model_a = c.model AND model_b = 'ensemble') AS ensemble,
  cons.common_matches AS common_to_all, cons.agreement_ratio AS all_agreement
FROM comp c, cons"""


# Stand-in dense vectors as sparse (id, slot, value) bags: each word adds +1
# or -1 at slot h mod 64, h being the first 8 hex digits of md5(salt + word).
def _bag_ctes(salt: str, max_words: int | None) -> str:
    words = r"regexp_extract_all(lower(concat_ws(' ', name, description, category)), '[\p{L}\p{N}_]{2,}')"
    if max_words:
        words = f"{words}[1:{max_words}]"
    parts = []
    for side, src, key in (("a", "a", "id"), ("b", "b", "rk")):
        parts.append(
            f"""{side}_h AS (
  SELECT {key} AS id, ('0x' || substr(md5('{salt}' || w), 1, 8))::BIGINT AS h
  FROM (SELECT {key}, unnest({words}) AS w FROM {src})
),
{side}_bag AS (
  SELECT id, h % 64 AS slot, sum(CASE WHEN h % 128 < 64 THEN 1 ELSE -1 END)::DOUBLE AS v FROM {side}_h GROUP BY ALL
),
{side}_norm AS (SELECT id, sqrt(sum(v * v)) AS n FROM {side}_bag GROUP BY id HAVING sum(v * v) > 0)"""
        )
    return ",\n".join(parts)


def _dense_matches(salt: str, max_words: int | None, where: str) -> str:
    return render(
        "WITH "
        + _TFIDF_CTES
        + ",\n"
        + _bag_ctes(salt, max_words)
        + r""",
dense_scores AS (
  SELECT x.id AS a_id, y.id AS b_id, sum(x.v * y.v) / (na.n * nb.n) AS score
  FROM a_bag x JOIN b_bag y USING (slot) JOIN a_norm na ON na.id = x.id JOIN b_norm nb ON nb.id = y.id
  GROUP BY x.id, y.id, na.n, nb.n
),
dense_rows AS (
  SELECT s.a_id AS product_a_id, bb.id AS product_b_id,
         a.name AS product_a_name, bb.name AS product_b_name,
         a.description AS product_a_description, bb.description AS product_b_description,
         a.category AS product_a_category, bb.category AS product_b_category,
         s.score, round(round(s.score, 9), 2) AS match_score
  FROM dense_scores s JOIN a ON a.id = s.a_id JOIN b ON b.rk = s.b_id
  JOIN b_all bb ON bb.id = b.id AND bb.name IS NOT DISTINCT FROM b.name
   AND bb.description IS NOT DISTINCT FROM b.description AND bb.category IS NOT DISTINCT FROM b.category
)
"""
        + where
    )


THRESHOLD_COSINE_MATCH_RUN = _dense_matches("s:", None, "SELECT * FROM dense_rows WHERE round(score, 9) > 0.8")

POOLED_ENCODER_MATCH_RUN = _dense_matches("t:", 512, "SELECT * FROM dense_rows WHERE round(score, 9) > 0.8")

TOPK_COSINE_MATCH_RUN = _dense_matches(
    "s:",
    None,
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_a_id ORDER BY round(score, 9) DESC, product_b_id) AS rn
  FROM dense_rows) WHERE rn <= 10 AND round(score, 9) >= 0.8""",
)


TFIDF_VOCABULARY = render(
    "WITH "
    + _TFIDF_CTES
    + """ SELECT term, row_number() OVER (ORDER BY cf DESC, term)::INT AS rank, cf::BIGINT AS cf, df::BIGINT AS df, idf
FROM vocab"""
)



# Terms of every source row; repeated B rows keep their own row id.
_ROW_TERMS = r""",
b_rows AS (
  SELECT id, row_number() OVER () AS rid,
         regexp_extract_all(lower(concat_ws(' ', name, description, category)), '[\p{L}\p{N}_]{2,}') AS w
  FROM b_all
),
row_terms AS (
  SELECT 'a' AS source, id, id AS rid, term, n FROM a_terms
  UNION ALL
  SELECT 'b', id, rid, term, count(*) AS n FROM (
    SELECT id, rid, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term
    FROM b_rows
  ) GROUP BY id, rid, term
)
"""

TFIDF_TERMS = render(
    "WITH " + _TFIDF_CTES + _ROW_TERMS + "SELECT source, id AS record_id, term, n::BIGINT AS n FROM row_terms"
)

TFIDF_VECTORS = render(
    "WITH "
    + _TFIDF_CTES
    + _ROW_TERMS
    + """, weighted AS (SELECT t.*, t.n * v.idf AS raw FROM row_terms t JOIN vocab v USING (term))
SELECT source, id AS record_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY source, id, rid)) AS weight
FROM weighted"""
)
