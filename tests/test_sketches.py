"""Approximate per-category sketches checked against exact brute force."""

import bisect
from collections import defaultdict

from textlens.plans import term_ranking
from textlens.plans.common import review_terms_table


def _exact(spark, tables):
    rows = review_terms_table(spark, tables).where("category IS NOT NULL").select("category", "terms").collect()
    terms, lengths = defaultdict(set), defaultdict(list)
    for r in rows:
        terms[r["category"]].update(r["terms"])
        lengths[r["category"]].append(len(r["terms"]))
    return terms, lengths


def test_distinct_terms_within_five_percent(spark, sf001):
    terms, lengths = _exact(spark, sf001)
    for r in term_ranking.approx_distinct_terms_per_category(spark, sf001).collect():
        exact = len(terms[r["category"]])
        assert abs(r["distinct_terms"] - exact) <= 0.05 * max(exact, 1)
        assert r["n_documents"] == len(lengths[r["category"]])


def test_length_quantiles_have_close_ranks(spark, sf001):
    _, lengths = _exact(spark, sf001)
    for r in term_ranking.review_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["category"]])
        n = len(values)
        assert r["n_documents"] == n and r["max_terms"] == values[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            # Some position holding the value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
