"""Chi-square term association on a hand-made corpus with known answers.

The review texts are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from textlens.operators import association as assoc
from textlens.operators.terms import with_terms

STOP = ["the", "a", "and"]
CORPUS = [
    (1, "audio", "The bass, BASS and treble!"),
    (2, "audio", "bass-cable 3m"),
    (3, "audio", "A great treble"),
    (4, "garden", "great hose/nozzle"),
    (5, "garden", "Hose: 20€"),
    (6, "garden", "the 42"),
    (7, "toys", "great puzzle"),
    (8, "toys", "puzzle_cable"),
]
# (category, term): (chi2 with document counts, chi2 with occurrence counts)
EXPECTED = {
    ("audio", "bass"): (4.444444, 8.0),
    ("audio", "treble"): (4.444444, 2.666667),
    ("audio", "m"): (1.904762, 1.6),
    ("audio", "cable"): (0.177778, 0.0),
    ("audio", "great"): (0.035556, 0.888889),
    ("garden", "hose"): (4.444444, 2.666667),
    ("garden", "nozzle"): (1.904762, 1.6),
    ("garden", "great"): (0.035556, 0.888889),
    ("toys", "puzzle"): (8.0, 8.0),
    ("toys", "cable"): (0.888889, 0.5),
    ("toys", "great"): (0.177778, 0.0),
}


def _corpus(spark, rows=CORPUS):
    df = spark.createDataFrame(rows, "review_id long, category string, review_text string")
    return with_terms(df, STOP)


@pytest.mark.parametrize("counting,pos", [("document", 0), ("occurrence", 1)])
def test_chi_square_matches_hand_computed_values(spark, counting, pos):
    scores = assoc.chi_square_scores(_corpus(spark), counting).collect()
    got = {(r["category"], r["term"]): r["chi2"] for r in scores}
    assert set(got) == set(EXPECTED)
    for key, values in EXPECTED.items():
        assert got[key] == pytest.approx(values[pos], abs=1e-6), key


def test_document_cells_are_non_negative_and_sum_to_n(spark):
    cells = assoc.contingency(_corpus(spark), "document").collect()
    for r in cells:
        assert min(r["n11"], r["n10"], r["n01"], r["n00"]) >= 0
        assert r["n11"] + r["n10"] + r["n01"] + r["n00"] == 8


def test_ranking_breaks_ties_by_term(spark):
    ranked = assoc.top_terms(assoc.chi_square_scores(_corpus(spark)), k=2).orderBy("category", "rank")
    rows = [(r["category"], r["rank"], r["term"]) for r in ranked.collect()]
    assert rows[:2] == [("audio", 1, "bass"), ("audio", 2, "treble")]
    assert ("toys", 1, "puzzle") in rows


def test_ranking_is_stable_under_repartitioning(spark):
    base = _corpus(spark)
    a = assoc.top_terms(assoc.chi_square_scores(base)).collect()
    b = assoc.top_terms(assoc.chi_square_scores(base.repartition(5))).collect()
    assert sorted(a) == sorted(b)


def test_single_category_gives_no_ranking(spark):
    rows = [(1, "only", "alpha beta"), (2, "only", "beta")]
    scores = assoc.chi_square_scores(_corpus(spark, rows)).collect()
    assert all(r["chi2"] is None for r in scores)
    assert assoc.top_terms(assoc.chi_square_scores(_corpus(spark, rows))).count() == 0


def test_term_in_every_document_has_null_score(spark):
    rows = [(1, "x", "common alpha"), (2, "y", "common beta"), (3, "y", "common")]
    scores = {r["term"]: r["chi2"] for r in assoc.chi_square_scores(_corpus(spark, rows)).collect()}
    assert scores["common"] is None and scores["alpha"] is not None


def test_occurrence_mode_can_be_negative(spark):
    # N = 8 rows, one of category x holding a term three times, no other use.
    rows = [(1, "x", "zeta zeta zeta")] + [(i, "y", "other") for i in range(2, 9)]
    cells = assoc.chi_square_scores(_corpus(spark, rows), "occurrence")
    r = cells.where((F.col("term") == "zeta")).collect()[0]
    assert (r["a"], r["T"], r["C"], r["N"]) == (3, 3, 1, 8)
    assert r["chi2"] == pytest.approx(-24.0)


def test_occurrence_mode_zero_denominator_is_null(spark):
    rows = [(1, "x", "solo"), (2, "x", ""), (3, "y", "")]
    r = assoc.chi_square_scores(_corpus(spark, rows), "occurrence").collect()[0]
    assert (r["a"], r["T"], r["C"], r["N"]) == (1, 1, 2, 3)
    assert r["chi2"] is None


def test_null_text_and_null_category(spark):
    rows = [(1, "x", None), (2, "x", "alpha"), (3, None, "alpha beta"), (4, "y", "beta")]
    cells = {(r["category"], r["term"]): r for r in assoc.contingency(_corpus(spark, rows)).collect()}
    # Null text still counts in N and C; the null-category row counts nowhere.
    assert cells[("x", "alpha")]["C"] == 2 and cells[("x", "alpha")]["N"] == 3
    assert all(k[0] is not None for k in cells)


def test_report_lines(spark):
    ranked = assoc.top_terms(assoc.chi_square_scores(_corpus(spark)), k=2)
    lines = [r["line"] for r in assoc.report_lines(ranked).orderBy("line_no").collect()]
    assert lines[0] == "audio bass:4.444444 treble:4.444444"
    assert lines[-1] == " ".join(sorted({"bass", "treble", "hose", "nozzle", "puzzle", "cable"}))
