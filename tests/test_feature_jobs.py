"""The feature and selection jobs, compared with plain Python over the same term lists."""

import math
from collections import Counter
from types import SimpleNamespace

import pytest

from textlens.plans import feature_selection as jobs
from textlens.plans.common import review_terms_table

from sql_check import assert_rows
from test_features import murmur3_32


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(spark, data_root, request):
    tables = f"{data_root}/{request.param}"
    every = review_terms_table(spark, tables).collect()
    rows = [r for r in every if r.category is not None]
    vocabulary = {r.term: r for r in jobs.fit_review_featurizer(spark, tables).collect()}
    selected = {r.term for r in jobs.select_vocabulary_terms(spark, tables).collect()}
    return SimpleNamespace(tables=tables, every=every, rows=rows, vocabulary=vocabulary, selected=selected)


def weights(corpus, row):
    """``(term, TF-IDF weight)`` of the selected terms in a row."""
    return [(t, n * corpus.vocabulary[t].idf) for t, n in Counter(row.terms).items() if t in corpus.selected]


def test_document_profile(spark, corpus):
    want = [(r.review_id, r.category, r.n_tokens, len(r.terms), len(set(r.terms) & set(corpus.vocabulary)), len(set(r.terms) & corpus.selected))
            for r in corpus.rows]
    assert_rows(jobs.document_profile(spark, corpus.tables).collect(), want)


def test_document_top_features(spark, corpus):
    want = []
    for r in corpus.rows:
        ordered = sorted((-w, corpus.vocabulary[t].term_index, t) for t, w in weights(corpus, r))
        want += [(r.review_id, rank, index, t, -w) for rank, (w, index, t) in enumerate(ordered, 1)]
    assert_rows(jobs.document_top_features(spark, corpus.tables).collect(), want)


def test_selected_normalized_features(spark, corpus):
    want = []
    for r in corpus.rows:
        found = weights(corpus, r)
        norm = math.sqrt(sum(w * w for _, w in found)) or 1.0
        want += [(r.review_id, t, w / norm) for t, w in found]
    assert_rows(jobs.selected_normalized_features(spark, corpus.tables).collect(), want)


def test_selection_sizes_and_overlap(spark, corpus):
    size = len(corpus.vocabulary)
    assert [tuple(r) for r in jobs.selection_summary(spark, corpus.tables).collect()] == [(size, min(2000, size), len(corpus.selected))]
    scores = jobs.feature_chi_square_scores(spark, corpus.tables).collect()
    digits = lambda x: float(f"{x:.11e}")  # noise of summation beyond these
    by_p = [r.term for r in sorted(scores, key=lambda r: (digits(r.p_value), r.term_index))]
    by_statistic = [r.term for r in sorted(scores, key=lambda r: (-digits(r.statistic), r.term_index))]
    assert set(by_p[:2000]) == corpus.selected
    want = [(k, min(k, size), len(set(by_p[:k]) & set(by_statistic[:k]))) for k in (10, 2000)]
    assert_rows(jobs.selection_method_overlap(spark, corpus.tables).collect(), want)


def test_hashed_features(spark, corpus):
    bucket = {t: murmur3_32(t.encode()) % 262_144 for r in corpus.every for t in r.terms}
    shared = Counter(bucket.values())
    assert_rows(jobs.hashed_term_buckets(spark, corpus.tables).collect(), [(t, b, shared[b]) for t, b in bucket.items()])

    counts = [Counter(bucket[t] for t in r.terms) for r in corpus.rows]
    assert_rows(jobs.hashed_term_frequencies(spark, corpus.tables).collect(),
                [(r.review_id, b, n) for r, found in zip(corpus.rows, counts) for b, n in found.items()])
    present = Counter(b for found in counts for b in found)
    idf = {b: math.log((len(counts) + 1) / (n + 1)) for b, n in present.items()}
    assert_rows(jobs.hashed_tfidf(spark, corpus.tables).collect(),
                [(r.review_id, b, n * idf[b]) for r, found in zip(corpus.rows, counts) for b, n in found.items()])

    selected = {r.bucket for r in jobs.select_hashed_buckets(spark, corpus.tables).collect()}
    assert len(selected) == 2000
    want = []
    for r, found in zip(corpus.rows, counts):
        kept = [(-n * idf[b], b) for b, n in found.items() if b in selected]
        want.append((r.review_id, r.n_tokens, len(r.terms), len(found), len(kept), min(kept)[1] if kept else None))
    assert_rows(jobs.hashed_document_profile(spark, corpus.tables).collect(), want)


def test_labels_go_to_the_reviews_whatever_their_estimated_size(spark, tmp_path):
    reviews = [(i, f"word{i} plain", "xy"[i % 2]) for i in range(20)]
    spark.createDataFrame(reviews, "review_id long, review_text string, category string").write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, vectors = jobs._hashed_vectors(spark, str(tmp_path))
        assert "SortMergeJoin" not in vectors._jdf.queryExecution().executedPlan().toString()
        assert vectors.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def write_tables(spark, folder, reviews):
    spark.createDataFrame(reviews, "review_id long, review_text string, category string").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")


def test_top_features_count_only_the_selected_terms(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, [(1, "plain apple apple", "x"), (1, "plain fig", "y"), (2, "plain the", "y"), (2, "plain the", "y"), (3, None, None), (4, "plain apple", None)])
    sizes = []
    transform = jobs.FE.Featurizer.transform
    monkeypatch.setattr(jobs.FE.Featurizer, "transform", lambda self, df: sizes.append(self.size) or transform(self, df))
    monkeypatch.setattr(jobs._selection_slicer, "__defaults__", (2,))
    got = jobs.document_top_features(spark, str(tmp_path)).collect()
    assert sizes == [3, 2]  # to score all terms, and to rank the selected ones
    # "plain" is in every labelled row, so it tells nothing apart and weighs nothing
    assert_rows(got, [(1, 1, 1, "apple", 2 * math.log(5 / 2)), (1, 1, 2, "fig", math.log(5 / 2))])


def test_top_features_keep_terms_without_weight(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "plain apple apple", "x"), (1, "plain fig", "y"), (2, "plain the", "y"), (2, "plain the", "y"), (3, None, None)])
    assert_rows(jobs.document_top_features(spark, str(tmp_path)).collect(),
                [(1, 1, 1, "apple", 2 * math.log(5 / 2)), (1, 2, 0, "plain", 0.0), (1, 1, 2, "fig", math.log(5 / 2)), (1, 2, 0, "plain", 0.0),
                 (2, 1, 0, "plain", 0.0), (2, 1, 0, "plain", 0.0)])


@pytest.mark.parametrize("job", ["selection_method_overlap", "per_category_selected_terms"])
def test_vectors_are_taken_apart_once(spark, tmp_path, monkeypatch, job):
    write_tables(spark, tmp_path, [(1, "plain apple apple", "x"), (2, "plain fig", "y"), (2, "plain fig", "y"), (3, None, None)])
    read = []
    explode = jobs.SE.explode_vector
    monkeypatch.setattr(jobs.SE, "explode_vector", lambda *a: read.append(a[1]) or explode(*a))
    assert getattr(jobs, job)(spark, str(tmp_path)).count() == {"selection_method_overlap": 2, "per_category_selected_terms": 3}[job]
    assert read == ["tfidf"]
