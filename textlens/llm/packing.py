"""Token sequences of a fixed length, filled with documents by sum-of-squares packing."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# the split pattern of the byte-level vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_file: str):
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, loaded into
    ``tiktoken``: the same ids several times faster."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    # printable bytes stand for themselves, the others for the code points from 256
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_length: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, tokens)``: each document's ids, ended by ``end_id``.

    Only documents longer than a sequence are cut; their first piece takes the
    remainder and all others fill a sequence. A null text counts as empty. ``tokens``
    holds little-endian unsigned 32-bit ids. ``tokenizer_file`` must be readable on the executors.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level_encoding(tokenizer_file).encode
        for frame in frames:
            for at in range(0, len(frame), 500):  # pieces of a few hundred documents in memory at a time
                rows = []
                for doc_id, text in zip(frame["doc_id"].array[at:at + 500], frame["text"].array[at:at + 500]):
                    ids = np.array([*encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                    cuts = [0, *range((len(ids) - 1) % sequence_length + 1, len(ids) + 1, sequence_length)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    # ids travel as text, so that null ids and long numbers survive pandas
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.mapInPandas(pieces, "doc_id string, piece int, start long, length long, tokens binary")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


class OpenSequences:
    """Sequences with room left, by gap, and the sum-of-squares rule over their counts."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece: where the squared counts of open
        sequences per gap become smallest, in ties in the smallest gap."""
        full = self.capacity
        # taking a sequence from gap g to g - size changes the sum by 2 (n[g - size] - n[g] + 1)
        change = 2 * (self.counts[:full + 1 - size] - self.counts[size:] + 1)
        change[0] = 1 - 2 * self.counts[size]
        change[self.counts[size:] == 0] = np.iinfo(np.int64).max
        change[full - size] = 2 * self.counts[full - size] + 1 if size < full else 0
        return self._take(size, size + int(change.argmin()))

    def place_tightly(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece in the smallest gap that holds it."""
        gaps = np.flatnonzero(self.counts[size:])
        return self._take(size, size + int(gaps[0]) if len(gaps) else self.capacity)

    def _take(self, size: int, gap: int) -> tuple[int, int]:
        if gap == self.capacity:
            sequence, self.made = self.made, self.made + 1
        else:
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        if gap > size:
            self.by_gap[gap - size].append(sequence)
            self.counts[gap - size] += 1
        return sequence, self.capacity - gap


def place_all(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence and offset of each piece, given longest first.

    Sum-of-squares packing fills most sequences to the brim. What lies in
    those that are still open at the end is placed once more, in the tightest gaps.
    """
    first = OpenSequences(capacity)
    spots = np.array([first.place(int(s)) for s in sizes], dtype=np.int64).reshape(-1, 2)
    filled = np.bincount(spots[:, 0], weights=sizes, minlength=first.made)
    again = np.flatnonzero(filled[spots[:, 0]] < capacity)
    rest = OpenSequences(capacity)
    rest.made = first.made
    for i in again:
        spots[i] = rest.place_tightly(int(sizes[i]))
    return spots


def pack(pieces: DataFrame, groups: int, length_col: str = "length", sequence_length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is gapless from 0.

    Pieces are dealt evenly over ``groups`` tasks, each of which packs its own,
    longest first. A group holds its rows in memory, so give it some 100,000
    pieces without their tokens, or fewer with them.
    Lengths must be between 1 and ``sequence_length``.
    """

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if not held:
            return
        frame = pd.concat(held, ignore_index=True)
        # the same order on every attempt of the task
        frame = frame.sort_values([length_col, "place"], ascending=[False, True])
        spots = place_all(frame[length_col].to_numpy(), sequence_length)
        frame["sequence_id"] = spots[:, 0] + frame["task"] * 2**32
        frame["offset"] = spots[:, 1]
        frame = frame.drop(columns=["place", "task"])
        for at in range(0, len(frame), 10_000):  # rows may carry tokens, which are copied on their way out
            yield frame.iloc[at:at + 10_000]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = (pieces.withColumn("place", F.xxhash64(*pieces.columns)).repartition(groups, "place")
             .withColumn("task", F.spark_partition_id().cast("long")))
    return dealt.mapInPandas(packed, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     sequence_length: int = 1024, end_id: int = 2, per_group: int = 16_000_000) -> DataFrame:
    """Each piece of each document with its place: ``(doc_id, piece, start, length, tokens, sequence_id, offset)``.

    One row per piece; repeated rows are packed as often as they occur.
    :func:`sequences` joins the rows to whole sequences. A group packs about
    ``per_group`` bytes of text and holds their tokens in memory.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, sequence_length, end_id)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return pack(pieces, 1 + size // per_group, "length", sequence_length)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, tokens)``: the sequences to train on, from the rows of :func:`packed_documents`."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["tokens"]))
    return packed.groupBy("sequence_id").agg(in_order.alias("parts")).select("sequence_id", joined.alias("tokens"))


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
