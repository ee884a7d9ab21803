"""Token counts under a unigram model, with one forward pass per shared word beginning."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, functions as F

SPACE = "▁"
# spaces belong to the word that follows them
_PRE_TOKEN = re.compile(r" *[^ ]+| +")


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary.

    Its pieces stand in order of their frequency; by Zipf's law the piece of
    rank r has a probability in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


def count_tokens(pre_tokens: Iterable[str], scores: dict[str, float], longest: int, unknown: float) -> dict[str, int]:
    """Tokens in the most probable segmentation of each distinct pre-token.

    The pre-tokens form a trie. Each node is computed once from the nodes above
    it: the best score of any segmentation that ends there and its number of
    tokens. So words share the work for their common beginnings, and a word's
    count is the one stored at its last node. A character in no piece costs
    ``unknown`` and takes one token per UTF-8 byte. Ties go to fewer tokens.
    """
    # a node: its children by character, best score, token count
    root: tuple[dict, float, int] = ({}, 0.0, 0)
    counts = {}
    for word in pre_tokens:
        path, at = [root], 0
        while at < len(word) and (child := path[-1][0].get(word[at])):
            path.append(child)
            at += 1
        while at < len(word):
            at += 1
            _, score, count = path[at - 1]
            best, tokens = score + unknown, count + len(word[at - 1].encode())
            for start in range(max(0, at - longest), at):
                if (piece := scores.get(word[start:at])) is not None:
                    _, score, count = path[start]
                    if score + piece > best or score + piece == best and count < tokens:
                        best, tokens = score + piece, count + 1
            node: tuple[dict, float, int] = ({}, best, tokens)
            path[-1][0][word[at - 1]] = node
            path.append(node)
        counts[word] = path[-1][2]
    return counts


def token_count(text: Column, model_file: str, words_per_trie: int = 50_000) -> Column:
    """Number of tokens of the whole text; 0 for null and empty texts.

    Every batch of rows builds tries of its distinct pre-tokens in alphabetical
    order, each of at most ``words_per_trie``, so memory stays bounded.
    ``model_file`` must be readable on the executors.
    """
    loaded: dict[str, dict[str, float]] = {}

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not loaded:
            loaded["scores"] = piece_scores(model_file)
        scores = loaded["scores"]
        longest, unknown = max(map(len, scores)), min(scores.values()) - 10
        split = [[] if t is None else _PRE_TOKEN.findall(t) for t in texts]
        distinct = sorted({w for found in split for w in found})
        counts: dict[str, int] = {}
        for at in range(0, len(distinct), words_per_trie):
            written = {w: w.replace(" ", SPACE) for w in distinct[at:at + words_per_trie]}
            found = count_tokens(written.values(), scores, longest, unknown)
            counts |= {w: found[form] for w, form in written.items()}
        return pd.Series([sum(map(counts.__getitem__, found)) for found in split], dtype="int64")

    return count(text)
