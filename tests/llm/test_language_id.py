import numpy as np
from pyspark.sql import functions as F

from textlens.llm import language_id as li


def test_codewords_are_far_apart():
    for count in (1, 2, 4, 7, 20):
        codes = li.codewords(count)
        assert codes.shape[0] == count
        for i in range(count):
            for j in range(i):
                assert 2 * (codes[i] != codes[j]).sum() >= codes.shape[1]


def test_one_wrong_bit_is_corrected():
    codes = li.codewords(4)
    model = li.LanguageModel(list("abcd"), codes, None, None, np.ones(codes.shape[1]))
    for i, code in enumerate(codes):
        for bit in range(len(code)):
            margins = 4 * code.copy()
            margins[bit] *= -0.9
            assert li.decode(model, margins[None])[0][0] == i


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 1
    model = li.fit_language_model(docs.where(~held_out), per_language=100)
    right = (docs.where(held_out & F.col("lang").isNotNull())
             .select((li.language(model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("r")).agg(F.avg("r")).first()[0])
    assert right > 0.97


def test_texts_without_letters_and_unknown_languages(spark):
    docs = spark.createDataFrame([("der die und", "de", 1), ("the and of", "en", 2), ("the of and", "en", 3), (None, "en", 4), ("x", None, 5)],
                                 "text string, lang string, score int")
    texts = spark.createDataFrame([(None,), ("",), (" 12² _!",), ("the of",), ("the of " * 200_000,)], "text string")
    model = li.fit_language_model(docs)
    got = [r.p for r in texts.select(li.language(model, F.col("text")).alias("p")).collect()]
    assert [p.lang for p in got] == ["und", "und", "und", "en", "en"]
    assert all(0 <= p.score <= 1 for p in got)
    nothing = li.fit_language_model(docs.limit(0))
    assert {r.p.lang for r in texts.select(li.language(nothing, F.col("text")).alias("p")).collect()} == {"und"}


def test_copies_and_many_languages_hide_none(spark):
    # made-up languages: each has three words of its own
    rows = [(" ".join([f"{chr(97 + n % 26)}{chr(97 + n // 26)}{v}r"] * 3 + [f"w{v}"]), f"l{n:03d}") for n in range(120) for v in "aeiou"]
    rows += [(" ".join(["zzyxq"] * (i % 3 + 1)), "copied") for i in range(30_000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = li.fit_language_model(docs, per_language=5)
    assert len(model.languages) == 121
    found = docs.distinct().select((li.language(model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("right"))
    assert found.agg(F.avg("right")).first()[0] > 0.9
