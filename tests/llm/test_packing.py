import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm import packing

TEXTS = [None, "", "hello world", "hello world", "<|endoftext|> stays special", "naïve café ٣ 😀\n\n  x", "long text, " * 2000, "word " * 1023, "a" * 50_000]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer_file()


def test_round_trip_through_sequences(spark, tokenizer_file):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = {i: [*encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, place string")
    placed = packing.packed_documents(docs, tokenizer_file).cache()
    tokens = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(placed).collect()}
    assert all(len(t) <= 1024 for t in tokens.values())
    read = {i: [] for i in expected}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert r.start == len(read[r.doc_id]) and (r.piece == 0 or r.length == 1024)
        read[r.doc_id] += tokens[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert read == expected
    assert sum(map(len, tokens.values())) == sum(map(len, expected.values()))


def test_pack_is_gapless_and_tight(spark):
    sizes = np.random.default_rng(4).integers(1, 1025, 4000).tolist()
    pieces = spark.createDataFrame([(None, s, s) for s in sizes], "sequence string, size int, length long")
    placed = packing.pack(pieces, 1)
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    used = filled.agg(F.count("*"), F.sum("n"), F.max("n"), F.sum((F.col("n") != F.col("end")).cast("int"))).first()
    assert used[1] == sum(sizes) and used[2] <= 1024 and used[3] == 0
    assert used[0] <= 1.03 * max(sum(sizes) / 1024, sum(s > 512 for s in sizes))
    assert packing.pack(pieces.limit(0), 1).count() == 0


def test_rule_takes_the_smallest_sum_of_squares():
    rng = np.random.default_rng(8)
    state = packing.OpenSequences(12)
    for size in rng.integers(1, 13, 300):
        before = state.counts.copy()
        options = []
        for gap in [*(g for g in range(size, 12) if before[g]), 12]:
            after = before.copy()
            after[gap] -= gap < 12
            after[gap - size] += gap > size
            options.append((after**2).sum())
        state.place(int(size))
        assert (state.counts**2).sum() == min(options)
