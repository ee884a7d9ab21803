import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm import merge_dropout, token_counts

TEXTS = [None, "", " ", "  two  spaces ", "a ▁ sign ▁x", "line\n\nbreaks\tand tabs", "é😀\x00 ٣ ß", "<s> </s> <0x0A>", "word " * 3000, "ab" * 40_000]


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_without_dropout_it_is_the_models_own_encoding(model_file):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [t for t in TEXTS if t is not None and "▁" not in t]
    for text, ids in zip(texts, merge_dropout.encode(texts, merge_dropout.vocabulary(model_file), 0.0, 3)):
        assert ids.tolist() == model.encode(text)


def test_all_agendas_together_equal_one_by_one(model_file):
    known, rng = merge_dropout.vocabulary(model_file), random.Random(2)
    words = ["".join(rng.choices("thearingo ß", k=rng.randrange(1, 45))) for _ in range(400)]
    keys = np.array([rng.getrandbits(64) for _ in words], dtype=np.uint64)
    found = merge_dropout.segment_all(words, known, 0.25, keys)
    for i, word in enumerate(words):
        ids = found.pieces[found.starts[i]:found.starts[i] + found.sizes[i]]
        assert ids.tolist() == merge_dropout.segment(word, known, 0.25, int(keys[i]))


def test_segmentations_vary_and_decode_to_the_text(spark, model_file):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    runs = []
    for seed in (0, 0, 1):
        ids = merge_dropout.encoded(F.col("text"), model_file, dropout=0.3, seed=seed)
        rows = docs.select("text", ids.alias("ids")).withColumn("back", merge_dropout.decoded(F.col("ids"), model_file)).collect()
        assert all(r.back == r.text for r in rows)
        runs.append([r.ids for r in rows])
        both = docs.select(merge_dropout.round_trip(F.col("text"), model_file, dropout=0.3, seed=seed).alias("b")).select("b.*").collect()
        assert [r.piece_ids for r in both] == runs[-1] and all(r.lossless for r in both)
    assert runs[0] == runs[1] != runs[2]
    assert docs.limit(0).select(merge_dropout.encoded(F.col("text"), model_file)).count() == 0


def test_every_occurrence_has_a_segmentation_of_its_own(model_file):
    known = merge_dropout.vocabulary(model_file)
    # one merge makes " a" + "t", so a tenth of its occurrences must be split, wherever they stand
    for word in ("at", "in", "on", "he"):
        ids = merge_dropout.encode([f"{word} " * 5000], known, 0.1, 0)[0]
        assert len(set(ids.tolist())) > 2 and 0.05 < (len(ids) - 5001) / 5000 < 0.35
    words = merge_dropout.encode(["international " * 3000], known, 0.1, 0)[0]
    text = merge_dropout.decode(words, known)
    forms = {tuple(merge_dropout.encode(["international"], known, 0.1, 0, [str(i)])[0].tolist()) for i in range(300)}
    assert text == "international " * 3000 and len(forms) > 8


def test_shared_results_equal_those_of_each_key(model_file):
    known, rng = merge_dropout.vocabulary(model_file), random.Random(5)
    words = [rng.choice(["the", "nation", "ß☃x", "a" * 40, "reading"]) for _ in range(500)]
    keys = np.array([rng.getrandbits(64) for _ in words], dtype=np.uint64)
    found = merge_dropout.segment_all(words, known, 0.0, keys)
    skipping = set(merge_dropout._skipping(np.arange(len(words)), keys, found, np.uint64(int(0.1 * 2**32))).tolist())
    for i, word in enumerate(words):
        if i not in skipping:
            assert merge_dropout.segment(word, known, 0.1, int(keys[i])) == merge_dropout.segment(word, known)
    assert 0 < len(skipping) < len(words)


def best_count(word, scores, unknown):
    """Every segmentation of a short word, without a trie."""
    if not word:
        return 0.0, 0
    options = [(unknown + best_count(word[1:], scores, unknown)[0], -len(word[0].encode()) + best_count(word[1:], scores, unknown)[1])]
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            rest = best_count(word[end:], scores, unknown)
            options.append((scores[word[:end]] + rest[0], rest[1] - 1))
    return max(options)


def test_token_counts_match_all_segmentations():
    scores = {p: -float(n) for p, n in {"a": 3, "b": 4, "ab": 5, "ba": 4, "aba": 8, "bab": 7, "abab": 9, "▁a": 2, "▁": 3}.items()}
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abab▁é", k=rng.randrange(1, 9))) for _ in range(300)})
    counts = token_counts.count_tokens(words, scores, 4, -20.0)
    assert counts == {w: -best_count(w, scores, -20.0)[1] for w in words}


def test_token_counts_of_odd_texts(spark, model_file):
    scores = token_counts.piece_scores(model_file)
    assert math.isclose(sum(map(math.exp, scores.values())), 1)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, "the", " the", " the the"])], "i int, text string")
    got = {r.i: r.n for r in docs.select("i", token_counts.token_count(F.col("text"), model_file, words_per_trie=2).alias("n")).collect()}
    assert got[0] == got[1] == 0 and got[11] == 1 and got[12] == 2 and got[9] > 1000
