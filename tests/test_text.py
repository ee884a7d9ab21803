
from textlens.functions.text import (LINE_BREAK_DELIMITERS, WORD_DELIMITERS, delimiter_pattern,
                                     remove_stop_words, tokenize)


def _tokens(spark, texts, delimiters=WORD_DELIMITERS):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", tokenize("text", delimiters).alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


def test_edge_case_tokens(spark):
    got = _tokens(spark, ["don't", "mp3player", "x<y>z", "x\\y", "x^y", "ÉTÉ", "20€", "mk3", None, "",
                          "   ", "The bass, BASS and treble!", "bass-cable 3m", "puzzle_cable"])
    assert got == [["don", "t"], ["mp", "player"], ["x<y>z"], ["x\\y"], ["x^y"], ["été"], [], ["mk"],
                   [], [], [], ["the", "bass", "bass", "and", "treble"], ["bass", "cable", "m"],
                   ["puzzle", "cable"]]


def test_line_breaks_are_not_delimiters_by_default(spark):
    assert _tokens(spark, ["one\ntwo"]) == [["one\ntwo"]]
    assert _tokens(spark, ["one\ntwo\r\nthree"], LINE_BREAK_DELIMITERS) == [["one", "two", "three"]]


def test_every_delimiter_splits(spark):
    text = "a" + "a".join(WORD_DELIMITERS) + "a"
    assert _tokens(spark, [text]) == [["a"] * (len(WORD_DELIMITERS) + 1)]


def test_pattern_escapes_every_character():
    pattern = delimiter_pattern(["]", "\\", "^", "-"])
    assert pattern == "[\\x{5d}\\x{5c}\\x{5e}\\x{2d}]+"


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "bass", "a", "bass", "The"],)], "t array<string>")
    out = df.select(remove_stop_words("t", ["the", "a", "and"]).alias("x")).collect()[0]["x"]
    assert out == ["bass", "bass", "The"]


def test_stop_words_empty_list_is_identity(spark):
    df = spark.createDataFrame([(["x", "y"],)], "t array<string>")
    assert df.select(remove_stop_words("t", []).alias("x")).collect()[0]["x"] == ["x", "y"]


def test_no_python_in_tokenizer_plan(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(tokenize("text").alias("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
