"""Rising terms stated in plain SQL (DuckDB dialect)."""

from textlens.plans.term_ranking_sql import WORD_PATTERN, _terms_cte

_MONTHLY = """(SELECT review_id, review_text, {'c': category, 'm': date_trunc('month', review_time)::DATE} AS category
               FROM reviews WHERE category IS NOT NULL AND review_time IS NOT NULL)"""

EMERGING_CATEGORY_TERMS_SQL = f"""WITH {_terms_cte(WORD_PATTERN, _MONTHLY)},
sizes AS (SELECT category.c AS c, category.m AS m, count(DISTINCT review_id) AS n FROM doc_terms GROUP BY ALL),
held AS (SELECT c, m, term, count(DISTINCT review_id) AS n
         FROM (SELECT category.c AS c, category.m AS m, review_id, unnest(terms) AS term FROM doc_terms) GROUP BY ALL),
base AS (SELECT s.c, s.m, s.n AS n1, coalesce(sum(b.n), 0) AS n0
         FROM sizes s LEFT JOIN sizes b ON b.c = s.c AND b.m < s.m AND b.m >= s.m - INTERVAL 12 MONTH GROUP BY ALL),
cells AS (SELECT h.c, h.m, h.term, h.n::DOUBLE AS a1, coalesce(sum(b.n), 0)::DOUBLE AS a0
          FROM held h LEFT JOIN held b ON b.c = h.c AND b.term = h.term AND b.m < h.m AND b.m >= h.m - INTERVAL 12 MONTH
          WHERE h.n >= 2 GROUP BY h.c, h.m, h.term, h.n),
scored AS (SELECT c, m, term, a1, a0, n1, n0,
                  (n1 + n0) * pow(a1 * (n0 - a0) - a0 * (n1 - a1), 2) / ((a1 + a0) * (n1 + n0 - a1 - a0) * n1 * n0) AS chi2
           FROM cells JOIN base USING (c, m) WHERE n0 > 0 AND a1 * n0 > a0 * n1)
SELECT c AS category, m AS month, (row_number() OVER (PARTITION BY c, m ORDER BY round(chi2, 6) DESC, term))::INTEGER AS rank,
       term, a1::BIGINT AS n_reviews, a1 / n1 AS share, a0 / n0 AS base_share, chi2
FROM scored QUALIFY rank <= 75"""
