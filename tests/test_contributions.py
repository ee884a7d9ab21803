"""What each category adds to a feature's chi-square statistic."""

from collections import Counter

import pytest

from textlens.operators.terms import labelled
from textlens.plans import feature_selection as FS
from textlens.plans.common import review_terms_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_selected_terms_by_category_equal_brute_force(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = [(r.category, Counter(r.terms)) for r in labelled(review_terms_table(spark, tables)).collect()]
    sizes = Counter(c for c, _ in rows)
    got = FS.per_category_selected_terms(spark, tables).collect()
    assert {r.term for r in got} == {r.term for r in FS.select_vocabulary_terms(spark, tables).collect()}
    statistic = {r.term: r.statistic for r in FS.feature_chi_square_scores(spark, tables).collect()}
    for r in got:
        cells = Counter((counts.get(r.term, 0), c) for c, counts in rows)
        levels = Counter()
        for (level, _), n in cells.items():
            levels[level] += n
        parts = {c: sum((cells[level, c] - n * size / len(rows)) ** 2 / (n * size / len(rows)) for level, n in levels.items())
                 for c, size in sizes.items()}
        if 0 not in levels:
            parts = dict.fromkeys(parts, 0.0)
        best = min(parts, key=lambda c: (-round(parts[c], 6), c))
        assert abs(r.contribution - parts[best]) < 1e-6 * max(1, parts[best]), r
        assert abs(r.statistic - sum(parts.values())) < 1e-6 * max(1, r.statistic) and abs(r.statistic - statistic[r.term]) < 1e-6 * max(1, r.statistic)
        near = sorted(parts.values())[-2:]
        if near[-1] - near[0] > 1e-5:
            assert r.category == best
        elif near[-1] < 1e-7:
            assert r.category is None
