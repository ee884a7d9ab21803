import numpy as np
import pytest

import corpus_pipeline
from textlens.llm import packing


def test_every_stage_keeps_clean_documents_and_columns(spark, tmp_path, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        if name != "packing":
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.select("doc_id").distinct().count() >= 0.9 * docs.count()
        docs = kept if name != "packing" else docs
    assert kept.count() > docs.count()
    encoding = packing.byte_level_encoding(packing.default_tokenizer_file())
    tokens = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(kept).collect()}
    read = {}
    for r in kept.drop("tokens").orderBy("doc_id", "piece").collect():
        read.setdefault(r.doc_id, []).extend(tokens[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert {i: encoding.decode(ids[:-1]) for i, ids in read.items()} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_empty_and_odd_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "these words are the text of a page " * 5
    odd = spark.createDataFrame([(None, text, None, None, None), (2, None, "en", "a", 0), (2, text, "en", "a", 1), (2, text, "en", "a", 1), (3, "", "de", None, 0)], schema)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, "").collect()
        assert stage(spark, odd.limit(0), "").collect() == []
    assert corpus_pipeline.drop_near_duplicates(spark, odd, "").count() == 2


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(i, f"plain words of page {i}", None) for i in range(20)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_identified_languages(spark, docs, "").count() == 20


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"page {i}") for i in range(9)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/tables/documents.parquet")
    calls = []

    def first(spark, docs, tables_dir):
        calls.append("first")
        return docs.where("doc_id > 2")

    def second(spark, docs, tables_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs.where("doc_id < 7")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, f"{tmp_path}/tables", f"{tmp_path}/run")
    assert corpus_pipeline.run(spark, f"{tmp_path}/tables", f"{tmp_path}/run").count() == 4
    assert calls == ["first", "second", "second"]
    assert corpus_pipeline.run(spark, f"{tmp_path}/tables").count() == 4
    assert calls[3:] == ["first", "second"]
