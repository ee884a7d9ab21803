"""The term-ranking results stated in plain SQL (DuckDB dialect).

Each constant computes the same table as the job of the same name in
``term_ranking``, over views named after the tables (``reviews``,
``stop_words``). The tests run both and compare; the SQL shares no code
with the Spark jobs beyond the delimiter list.
"""

from textlens.functions.text import LINE_BREAK_DELIMITERS, WORD_DELIMITERS, delimiter_pattern

WORD_PATTERN = delimiter_pattern(WORD_DELIMITERS)
LINE_BREAK_PATTERN = delimiter_pattern(LINE_BREAK_DELIMITERS)


def _terms_cte(pattern: str, source: str = "reviews") -> str:
    return f"""
stop_list AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words),
docs AS (
    SELECT r.review_id, r.category, r.review_text,
           list_filter(regexp_split_to_array(lower(coalesce(r.review_text, '')), '{pattern}'),
                       lambda t: t <> '') AS tokens
    FROM {source} r),
doc_terms AS (
    SELECT d.review_id, d.category, d.review_text, d.tokens,
           list_filter(d.tokens, lambda t: NOT list_contains(s.words, t)) AS terms
    FROM docs d, stop_list s)"""


def _ranking(pattern: str, counting: str, k: int = 75) -> str:
    doc = counting == "document"
    pair_terms = "list_distinct(terms)" if doc else "terms"
    sign = "+" if doc else "-"
    return f"""
WITH {_terms_cte(pattern)},
lab AS (SELECT * FROM doc_terms WHERE category IS NOT NULL),
pairs AS (SELECT term, category, count(*) AS a
          FROM (SELECT category, unnest({pair_terms}) AS term FROM lab) GROUP BY term, category),
cats AS (SELECT category, count(*) AS c FROM lab GROUP BY category),
total AS (SELECT count(*) AS n FROM lab),
term_sum AS (SELECT term, sum(a) AS t FROM pairs GROUP BY term),
cells AS (
    SELECT p.term, p.category, p.a AS n11_count, total.n::DOUBLE AS n,
           p.a::DOUBLE AS n11, (term_sum.t - p.a)::DOUBLE AS n10,
           (cats.c - p.a)::DOUBLE AS n01, (total.n - term_sum.t - cats.c {sign} p.a)::DOUBLE AS n00
    FROM pairs p JOIN term_sum USING (term) JOIN cats USING (category), total),
scored AS (
    SELECT term, category, n11_count,
           CASE WHEN (n11 + n10) * (n01 + n00) * (n11 + n01) * (n10 + n00) <> 0
                THEN n * ((n11 * n00 - n10 * n01) * (n11 * n00 - n10 * n01))
                     / ((n11 + n10) * (n01 + n00) * (n11 + n01) * (n10 + n00)) END AS chi2
    FROM cells),
ranked AS (
    SELECT category, term, chi2,
           row_number() OVER (PARTITION BY category ORDER BY round(chi2, 6) DESC, term ASC) AS rank
    FROM scored WHERE chi2 IS NOT NULL)
SELECT category, rank::INTEGER AS rank, term, chi2 FROM ranked WHERE rank <= {k}"""


CORPUS_DOCUMENTS_SQL = """
SELECT review_id AS doc_id, coalesce(review_text, '') AS text, category FROM reviews"""

STOP_WORD_LIST_SQL = "SELECT DISTINCT word FROM stop_words"

REVIEW_TOKENS_SQL = f"WITH {_terms_cte(WORD_PATTERN)} SELECT review_id, tokens FROM doc_terms"

REVIEW_TERMS_SQL = f"""WITH {_terms_cte(WORD_PATTERN)}
SELECT review_id, category, terms, len(tokens)::INTEGER AS n_tokens, len(terms)::INTEGER AS n_terms
FROM doc_terms"""

TERM_OCCURRENCES_SQL = f"""WITH {_terms_cte(WORD_PATTERN)}
SELECT review_id, category, (generate_subscripts(terms, 1) - 1)::INTEGER AS position,
       unnest(terms) AS term
FROM doc_terms"""

CORPUS_SIZE_SQL = """
SELECT count(category) AS n_documents, count(*) - count(category) AS n_unlabelled,
       count(*) AS n_rows
FROM reviews"""

CATEGORY_SIZES_SQL = """
SELECT category, count(*) AS n_documents,
       count(*) / sum(count(*)) OVER () AS share
FROM reviews WHERE category IS NOT NULL GROUP BY category"""

TERM_TOTALS_SQL = f"""WITH {_terms_cte(WORD_PATTERN)},
occ AS (SELECT unnest(terms) AS term FROM doc_terms),
pres AS (SELECT unnest(list_distinct(terms)) AS term FROM doc_terms)
SELECT o.term, o.occurrences, p.documents
FROM (SELECT term, count(*) AS occurrences FROM occ GROUP BY term) o
JOIN (SELECT term, count(*) AS documents FROM pres GROUP BY term) p USING (term)"""

TERM_CATEGORY_COUNTS_SQL = f"""WITH {_terms_cte(WORD_PATTERN)},
lab AS (SELECT * FROM doc_terms WHERE category IS NOT NULL),
occ AS (SELECT category, unnest(terms) AS term FROM lab),
pres AS (SELECT category, unnest(list_distinct(terms)) AS term FROM lab)
SELECT p.term, p.category, p.documents, o.occurrences
FROM (SELECT term, category, count(*) AS occurrences FROM occ GROUP BY ALL) o
JOIN (SELECT term, category, count(*) AS documents FROM pres GROUP BY ALL) p
  USING (term, category)"""

_DOCUMENT_CELLS = f"""WITH {_terms_cte(WORD_PATTERN)},
lab AS (SELECT * FROM doc_terms WHERE category IS NOT NULL),
pairs AS (SELECT term, category, count(*) AS a
          FROM (SELECT category, unnest(list_distinct(terms)) AS term FROM lab) GROUP BY ALL),
cats AS (SELECT category, count(*) AS c FROM lab GROUP BY category),
total AS (SELECT count(*) AS n FROM lab),
term_sum AS (SELECT term, sum(a) AS t FROM pairs GROUP BY term),
cells AS (
    SELECT p.term, p.category, total.n AS n, p.a AS n11, term_sum.t - p.a AS n10,
           cats.c - p.a AS n01, total.n - term_sum.t - cats.c + p.a AS n00
    FROM pairs p JOIN term_sum USING (term) JOIN cats USING (category), total)"""

TERM_CATEGORY_CONTINGENCY_SQL = f"""{_DOCUMENT_CELLS}
SELECT term, category, n11::BIGINT AS n11, n10::BIGINT AS n10, n01::BIGINT AS n01,
       n00::BIGINT AS n00
FROM cells"""

TERM_CATEGORY_CHI_SQUARE_SQL = f"""{_DOCUMENT_CELLS},
d AS (SELECT term, category, n11 AS n11_count, n::DOUBLE AS n, n11::DOUBLE AS n11,
             n10::DOUBLE AS n10, n01::DOUBLE AS n01, n00::DOUBLE AS n00 FROM cells)
SELECT term, category, n11_count::BIGINT AS n11,
       CASE WHEN (n11 + n10) * (n01 + n00) * (n11 + n01) * (n10 + n00) <> 0
            THEN n * ((n11 * n00 - n10 * n01) * (n11 * n00 - n10 * n01))
                 / ((n11 + n10) * (n01 + n00) * (n11 + n01) * (n10 + n00)) END AS chi2
FROM d"""

RANK_CATEGORY_TERMS_SQL = _ranking(WORD_PATTERN, "document")

RANK_CATEGORY_TERMS_AS_CODED_SQL = _ranking(WORD_PATTERN, "occurrence")

RANK_CATEGORY_TERMS_LINE_SPLIT_SQL = _ranking(LINE_BREAK_PATTERN, "document")

MERGED_TERM_DICTIONARY_SQL = f"""WITH r AS ({RANK_CATEGORY_TERMS_SQL})
SELECT term, count(DISTINCT category)::INTEGER AS n_categories FROM r GROUP BY term"""

CATEGORY_TERM_REPORT_SQL = f"""WITH r AS ({RANK_CATEGORY_TERMS_SQL}),
cat_lines AS (
    SELECT 0 AS section, category AS key,
           category || ' ' || string_agg(term || ':' || printf('%.6f', chi2), ' ' ORDER BY rank) AS line
    FROM r GROUP BY category),
dict_line AS (
    SELECT 1 AS section, NULL AS key,
           coalesce(string_agg(term, ' ' ORDER BY term), '') AS line
    FROM (SELECT DISTINCT term FROM r)),
all_lines AS (SELECT * FROM cat_lines UNION ALL SELECT * FROM dict_line)
SELECT (row_number() OVER (ORDER BY section, key NULLS LAST))::INTEGER AS line_no, line
FROM all_lines"""

STREAM_CATEGORY_TERM_COUNTS_SQL = f"""WITH c AS ({TERM_CATEGORY_COUNTS_SQL})
SELECT category, term, documents, occurrences FROM c"""
