"""The stand-in predictor's evaluation stated in plain SQL (DuckDB dialect)."""

_CONFUSION = """
WITH pc AS (SELECT product_id, category, count(*) AS n FROM reviews
            WHERE category IS NOT NULL GROUP BY product_id, category),
maj AS (SELECT product_id, category AS majority FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, category) AS r
            FROM pc) WHERE r = 1),
conf AS (SELECT pc.category AS true_category, maj.majority AS predicted_category,
                sum(pc.n) AS n_rows
         FROM pc JOIN maj USING (product_id) GROUP BY ALL)"""

_SCORES = _CONFUSION + """,
classes AS (SELECT true_category AS c FROM conf UNION SELECT predicted_category FROM conf),
s AS (SELECT c AS category,
             coalesce((SELECT sum(n_rows) FROM conf WHERE true_category = c), 0) AS support,
             coalesce((SELECT sum(n_rows) FROM conf WHERE true_category = c AND predicted_category = c), 0) AS tp,
             coalesce((SELECT sum(n_rows) FROM conf WHERE predicted_category = c), 0) AS predicted
      FROM classes),
scores AS (SELECT category, support::BIGINT AS support, tp::BIGINT AS tp,
                  (predicted - tp)::BIGINT AS fp, (support - tp)::BIGINT AS fn,
                  CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
                  CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall,
                  CASE WHEN 2 * tp + (predicted - tp) + (support - tp) = 0 THEN 0
                       ELSE 2 * tp / (2 * tp + (predicted - tp) + (support - tp)) END AS f1
           FROM s)"""

CONFUSION_COUNTS_PRODUCT_BASELINE_SQL = _CONFUSION + """
SELECT true_category, predicted_category, n_rows::BIGINT AS n_rows FROM conf"""

PER_CLASS_SCORES_PRODUCT_BASELINE_SQL = _SCORES + """
SELECT * FROM scores"""

WEIGHTED_F1_PRODUCT_BASELINE_SQL = _SCORES + """
SELECT sum(support)::BIGINT AS n, sum(support * f1) / sum(support) AS weighted_f1,
       sum(tp) / sum(support) AS accuracy
FROM scores"""
