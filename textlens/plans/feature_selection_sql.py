"""Vocabulary, TF-IDF and statistic-ranked selection stated in plain SQL
(DuckDB dialect) over views named ``reviews`` and ``stop_words``; the tests
compare them with the Spark jobs. p-values need a chi-square distribution
function that plain SQL lacks, so the p-value rankings have no statement here.
"""

from textlens.plans.term_ranking_sql import WORD_PATTERN, _terms_cte

_VOCABULARY = f"""WITH {_terms_cte(WORD_PATTERN)},
lab AS (SELECT row_number() OVER () AS row_key, * FROM doc_terms WHERE category IS NOT NULL),
n AS (SELECT count(*) AS n FROM lab),
occ AS (SELECT unnest(terms) AS term FROM lab),
pres AS (SELECT unnest(list_distinct(terms)) AS term FROM lab),
totals AS (SELECT o.term, o.occurrences, p.doc_freq
           FROM (SELECT term, count(*) AS occurrences FROM occ GROUP BY term) o
           JOIN (SELECT term, count(*) AS doc_freq FROM pres GROUP BY term) p USING (term)),
vocab AS (SELECT (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INTEGER AS term_index,
                 term, occurrences, doc_freq,
                 ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf
          FROM totals, n
          QUALIFY row_number() OVER (ORDER BY occurrences DESC, term) <= 262144),
tf AS (SELECT row_key, review_id, term, count(*) AS cnt
       FROM (SELECT row_key, review_id, unnest(terms) AS term FROM lab) GROUP BY ALL)"""

FIT_REVIEW_FEATURIZER_SQL = _VOCABULARY + """
SELECT term_index, term, occurrences::BIGINT AS occurrences, doc_freq::BIGINT AS doc_freq, idf
FROM vocab"""

CATEGORY_LABEL_INDEX_SQL = """
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label,
       count(*) AS n_documents
FROM reviews WHERE category IS NOT NULL GROUP BY category"""

DOCUMENT_TERM_FREQUENCIES_SQL = _VOCABULARY + """
SELECT tf.review_id, v.term_index, v.term, tf.cnt::BIGINT AS count
FROM tf JOIN vocab v USING (term)"""

DOCUMENT_TFIDF_SQL = _VOCABULARY + """
SELECT tf.review_id, v.term_index, v.term, tf.cnt * v.idf AS weight
FROM tf JOIN vocab v USING (term)"""

NORMALIZED_TFIDF_SQL = _VOCABULARY + """,
w AS (SELECT tf.row_key, tf.review_id, v.term_index, v.term, tf.cnt * v.idf AS weight
      FROM tf JOIN vocab v USING (term)),
norms AS (SELECT row_key, sum(abs(weight)) AS l1, sqrt(sum(weight * weight)) AS l2
          FROM w GROUP BY row_key)
SELECT review_id, term_index, term,
       CASE WHEN l1 = 0 THEN 0 ELSE weight / l1 END AS weight_l1,
       CASE WHEN l2 = 0 THEN 0 ELSE weight / l2 END AS weight_l2
FROM w JOIN norms USING (row_key)"""

SELECT_VOCABULARY_TERMS_BY_STATISTIC_SQL = _VOCABULARY + """,
labels AS (SELECT category, count(*) AS l FROM lab GROUP BY category),
k AS (SELECT count(*) AS k FROM labels),
cells AS (SELECT tf.term, tf.cnt AS level, lab.category, count(*) AS o
          FROM tf JOIN lab USING (row_key) JOIN vocab v USING (term)
          WHERE v.idf <> 0
          GROUP BY tf.term, tf.cnt, lab.category),
zero_cells AS (SELECT v.term, 0 AS level, labels.category,
                      labels.l - coalesce(sum(c.o), 0) AS o
               FROM vocab v CROSS JOIN labels
               LEFT JOIN cells c ON c.term = v.term AND c.category = labels.category
               WHERE v.idf <> 0
               GROUP BY v.term, labels.category, labels.l),
all_cells AS (SELECT * FROM cells UNION ALL SELECT * FROM zero_cells WHERE o > 0),
level_tot AS (SELECT term, level, sum(o) AS lt FROM all_cells GROUP BY term, level),
stat AS (SELECT a.term,
                n.n * (sum(a.o * a.o / (lt.lt * labels.l)) - 1) AS statistic,
                ((count(DISTINCT a.level) - 1) * (k.k - 1))::INTEGER AS dof,
                count(DISTINCT a.level) AS levels
         FROM all_cells a JOIN level_tot lt USING (term, level) JOIN labels USING (category), n, k
         GROUP BY a.term, n.n, k.k),
scored AS (SELECT v.term, v.term_index,
                  CASE WHEN coalesce(s.levels, 1) > 1 THEN s.statistic ELSE 0 END AS statistic,
                  CASE WHEN coalesce(s.levels, 1) > 1 THEN s.dof ELSE 0 END AS dof
           FROM vocab v LEFT JOIN stat s USING (term))
SELECT term, statistic, dof FROM scored
ORDER BY format('{:.11e}', statistic)::DOUBLE DESC, term_index LIMIT 2000"""

VOCABULARY_COVERAGE_SQL = f"""WITH both_tables AS (
    SELECT review_id, review_text, category FROM reviews
    UNION ALL SELECT review_id, review_text, category FROM market_reviews),
{_terms_cte(WORD_PATTERN, "both_tables")},
vocab AS (SELECT term FROM (SELECT unnest(terms) AS term FROM doc_terms WHERE category IS NOT NULL)
          GROUP BY term ORDER BY count(*) DESC, term LIMIT 262144),
numbered AS (SELECT row_number() OVER () AS n, review_id, terms FROM doc_terms),
covered AS (SELECT n, count(*) AS n_covered FROM (SELECT n, unnest(terms) AS term FROM numbered) SEMI JOIN vocab USING (term) GROUP BY n)
SELECT review_id, len(terms)::BIGINT AS n_terms, coalesce(n_covered, 0)::BIGINT AS n_covered,
       coalesce(n_covered, 0)::DOUBLE / nullif(len(terms), 0) AS coverage
FROM numbered LEFT JOIN covered USING (n)"""
