import math
import struct

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.operators import features as FE
from textlens.operators import selection as SE
from textlens.operators.terms import term_totals, with_terms


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86_32, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_term_buckets_match_reference_murmur3(spark):
    words = ["a", "ab", "abc", "abcd", "abcde", "été", "x<y>z", "line\nbreak", "😀", "amp"]
    df = spark.createDataFrame([(words,)], "terms array<string>")
    got = {r["term"]: r["bucket"] for r in FE.term_buckets(df, 262144).collect()}
    for w in words:
        assert got[w] == murmur3_32(w.encode("utf-8")) % 262144


def _space(spark):
    rows = [(1, "a", "apple apple pear"), (2, "a", "apple fig"), (3, "b", "pear pear pear"),
            (4, "b", "fig"), (5, "b", ""), (6, None, "apple kiwi")]
    df = spark.createDataFrame(rows, "review_id long, category string, review_text string")
    return with_terms(df, [])


def test_vocabulary_order_and_idf(spark):
    vocab = FE.vocabulary(_space(spark)).orderBy("term_index").collect()
    # Labelled rows only: apple 3, pear 4, fig 2; kiwi appears only unlabelled.
    assert [(r["term"], r["occurrences"], r["doc_freq"]) for r in vocab] == [
        ("pear", 4, 2), ("apple", 3, 2), ("fig", 2, 2)]
    assert vocab[0]["idf"] == pytest.approx(math.log(6 / 3))


def test_vocabulary_size_cap_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(1, "a", "zz yy xx")], "review_id long, category string, review_text string")
    vocab = FE.vocabulary(with_terms(df, []), size=2).orderBy("term_index").collect()
    assert [r["term"] for r in vocab] == ["xx", "yy"]


def test_tfidf_long_form_is_count_times_idf(spark):
    space = _space(spark)
    vocab = FE.vocabulary(space)
    feat = FE.Featurizer.from_vocabulary(vocab)
    rows = FE.document_tfidf(space, vocab, feat).collect()
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    got = {(r["review_id"], r["term"]): r["weight"] for r in rows}
    assert got[(1, "apple")] == pytest.approx(2 * idf["apple"])
    assert got[(3, "pear")] == pytest.approx(3 * idf["pear"])
    assert all(k[0] != 6 for k in got)


def test_normalized_rows_have_unit_norm(spark):
    space = _space(spark)
    vocab = FE.vocabulary(space)
    feat = FE.Featurizer.from_vocabulary(vocab)
    rows = FE.normalized_tfidf(space, vocab, feat).groupBy("review_id").agg(
        F.sum(F.abs("weight_l1")).alias("l1"), F.sum(F.col("weight_l2") ** 2).alias("l2")).collect()
    for r in rows:
        assert r["l1"] == pytest.approx(1.0) and r["l2"] == pytest.approx(1.0)


def test_sparse_statistic_matches_mllib_test(spark):
    space = _space(spark)
    vocab = FE.vocabulary(space)
    feat = FE.Featurizer.from_vocabulary(vocab)
    labels = FE.label_index(space)
    vectors = feat.transform(space.where(F.col("category").isNotNull()).join(labels, "category"))
    ours = {r["index"]: r for r in SE.chi_square_statistics(vectors, "tf", "label").collect()}
    theirs = {r["index"]: r for r in SE.chi_square_test_scores(vectors, "tf", "label").collect()}
    assert set(ours) == set(theirs)
    for i in ours:
        assert ours[i]["statistic"] == pytest.approx(theirs[i]["statistic"])
        assert ours[i]["dof"] == theirs[i]["dof"]


def test_selection_keeps_everything_when_k_exceeds_candidates(spark):
    scores = spark.createDataFrame([(0, 1.0, 1, 0.5), (1, 2.0, 1, 0.5), (2, 0.0, 0, 1.0)],
                                   "index int, statistic double, dof int, p_value double")
    kept = SE.top_features(scores, 10, "p_value").orderBy("rank").collect()
    assert [r["index"] for r in kept] == [0, 1, 2]
    kept = SE.top_features(scores, 2, "statistic").orderBy("rank").collect()
    assert [r["index"] for r in kept] == [1, 0]


def test_p_value_selection_matches_mllib_selector(spark, sf0001):
    from pyspark.ml.feature import UnivariateFeatureSelector
    from textlens.plans import feature_selection as fs
    space = fs.feature_space(spark, sf0001)
    vectors = space.vectors()
    for k in (10, 200):
        ours = {r["term"] for r in fs.selected_terms(space, k).collect()}
        selector = UnivariateFeatureSelector(featuresCol="tfidf", labelCol="label",
                                             selectionMode="numTopFeatures")
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(k)
        model = selector.fit(vectors)
        theirs = {space.featurizer.terms[i] for i in model.selectedFeatures}
        assert ours == theirs, k


def test_p_values_match_mllib_test(spark, sf0001):
    from textlens.plans import feature_selection as fs
    space = fs.feature_space(spark, sf0001)
    vectors = space.vectors()
    ours = {r["index"]: r for r in SE.chi_square_scores(vectors).collect()}
    theirs = {r["index"]: r for r in SE.chi_square_test_scores(vectors).collect()}
    assert set(ours) == set(theirs)
    for i, r in theirs.items():
        assert ours[i]["dof"] == r["dof"]
        assert ours[i]["p_value"] == pytest.approx(r["p_value"], rel=1e-9, abs=1e-300)
        assert (ours[i]["p_value"] == 0) == (r["p_value"] == 0)


def test_totals_read_each_text_once(spark):
    rows = spark.createDataFrame([("a", ["x", "y", "x"]), ("a", ["x"]), (None, []), (None, None), (None, ["y"])], "category string, terms array<string>")
    totals = term_totals(rows, ["category"])
    assert {tuple(r) for r in totals.collect()} == {("a", "x", 3, 2), ("a", "y", 1, 1), (None, "y", 1, 1)}
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_vocabulary_counts_terms_once(spark):
    rows = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", ["x", "z"]), ("b", ["z", "y", "z"])], "category string, terms array<string>")
    found = FE.vocabulary(rows, 2)
    assert [r["term"] for r in found.orderBy("term_index").collect()] == ["x", "z"]
    chosen = found.orderBy("term_index")
    chosen.collect()
    assert "ReusedExchange" in chosen._jdf.queryExecution().executedPlan().toString()

def test_contributions_and_statistics_can_share_their_sums(spark):
    rows = spark.createDataFrame([(0.0, Vectors.sparse(3, [0, 1], [1.0, 2.0])), (1.0, Vectors.sparse(3, [0], [2.0])), (1.0, Vectors.sparse(3, [], []))],
                                 T.StructType([T.StructField("label", T.DoubleType()), T.StructField("tf", VectorUDT())]))
    parts = SE.label_parts(rows)
    theirs = {r["index"]: r for r in SE.chi_square_test_scores(rows, "tf").collect()}
    got = {r["index"]: r for r in SE.chi_square_statistics(rows, parts=parts).collect()}
    assert set(got) == {0, 1} and all(got[i]["statistic"] == pytest.approx(theirs[i]["statistic"]) and got[i]["dof"] == theirs[i]["dof"] for i in got)
    added = SE.category_contributions(rows, {0.0: 1, 1.0: 2}, "tf", parts=parts).groupBy("index").agg(F.sum("contribution")).collect()
    assert {i: pytest.approx(x) for i, x in added} == {i: r["statistic"] for i, r in got.items()}
