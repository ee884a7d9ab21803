"""The classifier's row selection and splits stated in plain SQL (DuckDB)."""

from textlens.plans.term_ranking_sql import WORD_PATTERN, _terms_cte

_SPLIT = """CASE WHEN ('0x' || substr(md5('1:' || review_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.6
                 THEN 'train'
                 WHEN ('0x' || substr(md5('1:' || review_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.8
                 THEN 'validation' ELSE 'test' END"""

_ROWS = f"""WITH {_terms_cte(WORD_PATTERN)},
rows AS (SELECT review_id, category, len(terms)::INTEGER AS n_terms, {_SPLIT} AS split, terms
         FROM doc_terms WHERE category IS NOT NULL AND len(terms) > 0)"""

NONEMPTY_DOCUMENTS_SQL = _ROWS + " SELECT review_id, category, n_terms FROM rows"

SPLIT_ASSIGNMENT_SQL = f"""
SELECT review_id, category, {_SPLIT} AS split FROM reviews WHERE category IS NOT NULL"""

SPLIT_SIZES_SQL = _ROWS + """,
names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT names.split, count(rows.split)::BIGINT AS n_rows
FROM names LEFT JOIN rows USING (split) GROUP BY names.split"""

SPLIT_CATEGORY_SIZES_SQL = _ROWS + """
SELECT split, category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM rows GROUP BY split, category"""

SPLIT_LEAKAGE_SQL = _ROWS + """,
g AS (SELECT sha256(array_to_string(terms, chr(1))) AS terms_sha256, count(*) AS n_rows,
             count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'validation') AS n_validation,
             count(*) FILTER (WHERE split = 'test') AS n_test,
             count(DISTINCT category) AS n_categories, min(review_id) AS example_review_id
      FROM rows GROUP BY 1)
SELECT * FROM g
WHERE (n_train > 0)::INTEGER + (n_validation > 0)::INTEGER + (n_test > 0)::INTEGER > 1"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""WITH {_terms_cte(WORD_PATTERN)},
g AS (SELECT trim(regexp_replace(lower(review_text), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS text,
             review_id, {_SPLIT} AS split
      FROM doc_terms WHERE category IS NOT NULL AND len(terms) > 0)
SELECT text, count(DISTINCT review_id) AS n_reviews, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'validation') AS n_validation, count(*) FILTER (WHERE split = 'test') AS n_test
FROM g GROUP BY text HAVING count(DISTINCT split) > 1"""

NAIVE_BAYES_BASELINE_SQL = _ROWS + """,
keyed AS (SELECT row_number() OVER () AS row_key, * FROM rows),
sizes AS (SELECT category AS c, count(*) AS n_c, sum(count(*)) OVER () AS n FROM rows WHERE split = 'train' GROUP BY category),
occurring AS (SELECT category AS c, unnest(terms) AS term FROM rows WHERE split = 'train'),
k AS (SELECT c, term, count(*) AS k FROM occurring GROUP BY ALL),
totals AS (SELECT c, sum(k) AS total FROM k GROUP BY c),
known AS (SELECT DISTINCT term FROM k),
v AS (SELECT count(*) AS v FROM known),
held AS (SELECT row_key, term, count(*) AS m
         FROM (SELECT row_key, unnest(terms) AS term FROM keyed WHERE split <> 'train') JOIN known USING (term) GROUP BY ALL),
part AS (SELECT held.row_key, sizes.c, sum(m * ln((coalesce(k.k, 0) + 1) / (totals.total + v.v))) AS s
         FROM held CROSS JOIN sizes JOIN totals USING (c) LEFT JOIN k ON k.c = sizes.c AND k.term = held.term, v GROUP BY ALL),
scores AS (SELECT keyed.row_key, review_id, split, category, sizes.c, ln(n_c / n) + coalesce(part.s, 0) AS score
           FROM keyed LEFT JOIN sizes ON true LEFT JOIN part ON part.row_key = keyed.row_key AND part.c = sizes.c
           WHERE split <> 'train')
SELECT review_id, split, category, c AS predicted_category, score
FROM scores QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY round(score, 6) DESC, c) = 1"""
