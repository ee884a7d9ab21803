"""Readers of raw files; the records below are made up for the test."""

import json

from textlens.sources.tables import read_json_corpus, read_stop_word_file


def test_json_corpus_reader(spark, tmp_path):
    folder = tmp_path / "json"
    folder.mkdir()
    (folder / "a.json").write_text("\n".join(json.dumps(r) for r in [
        {"reviewText": "Great bass", "category": "Audio", "extra": 1},
        {"reviewText": None, "category": "Toys"},
        {"category": "Toys"},
    ]) + "\n")
    (folder / "b.json").write_text(json.dumps({"reviewText": "hose", "category": None}) + "\n")
    rows = read_json_corpus(spark, str(folder)).collect()
    assert sorted(((r["text"], r["category"]) for r in rows), key=str) == sorted(
        [("Great bass", "Audio"), ("", "Toys"), ("", "Toys"), ("hose", None)], key=str)
    assert len({r["doc_id"] for r in rows}) == 4


def test_stop_word_file_reader(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("the\na\nthe\n\nand\n")
    words = sorted(r["word"] for r in read_stop_word_file(spark, str(path)).collect())
    assert words == ["a", "and", "the"]
