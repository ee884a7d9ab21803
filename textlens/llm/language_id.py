"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary n-gram classifier per bit
predicts it from a text; the language whose codeword loses least wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from textlens.session import broadcast_if_small

BUCKETS = 4096
UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_ENTRY = np.dtype([("bucket", "<u2"), ("value", "<f4")])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1), and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def codewords(count: int) -> np.ndarray:
    """``count`` codewords of a Hadamard code: any two differ in at least half of their bits."""
    order = 8
    while order <= count:
        order *= 2
    return np.array([[1 - 2 * ((i & j).bit_count() & 1) for j in range(1, order)] for i in range(1, count + 1)],
                    dtype=np.float32).reshape(count, order - 1)


def _features(text: str | None) -> np.ndarray | None:
    """Unit vector of the square roots of hashed trigram counts over the letters
    of the whole text; None if it has no letter."""
    letters = _NO_LETTERS.sub(" ", text.lower()) if text else ""
    if not any(map(str.isalpha, letters)):
        return None
    raw = np.frombuffer(f" {letters.strip()} ".encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(raw) - 2, 1 << 20):
        b = raw[at:at + (1 << 20) + 2].astype(np.uint32)
        grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(grams, minlength=BUCKETS)
    root = np.sqrt(counts).astype(np.float32)
    return root / np.linalg.norm(root)


def training_sample(labelled: DataFrame, text_col: str, language_col: str, per_language: int) -> DataFrame:
    """At most ``per_language`` distinct texts of each language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).dropna()
    place = F.xxhash64("text")
    # twice the share of distinct texts that is needed, as they are estimated and hashes scatter
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(place).alias("texts"))
    share = F.least(F.lit(1.0), 2.0 * per_language / F.col("texts"))
    some = (rows.join(broadcast_if_small(sizes), "lang").where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20))
            .select("text", "lang").dropDuplicates(["lang", "text"]))
    order = Window.partitionBy("lang").orderBy(place, "text")
    return some.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")


class SparseRows:
    """Feature vectors by their non-zero entries; a block of them at a time is written out in full."""

    def __init__(self, packed: list[bytes], block: int = 1024):
        rows = [np.frombuffer(p, dtype=_ENTRY) for p in packed]
        self.blocks = []
        for at in range(0, len(rows), block):
            part = rows[at:at + block]
            self.blocks.append((slice(at, at + len(part)), np.repeat(np.arange(len(part)), [len(r) for r in part]), np.concatenate(part)))

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray]]:
        for rows, number, entries in self.blocks:
            full = np.zeros((rows.stop - rows.start, BUCKETS), dtype=np.float32)
            full[number, entries["bucket"]] = entries["value"]
            yield rows, full


def fit_language_model(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                       per_language: int = 800, steps: int = 150) -> LanguageModel:
    """Train on at most ``per_language`` distinct texts of every language in ``labelled``.

    Rows with a null text or language are ignored. Without any usable row the
    model knows no language.
    """

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        def packed(text: str) -> bytes | None:
            if (x := _features(text)) is None:
                return None
            entries = np.zeros(np.count_nonzero(x), dtype=_ENTRY)
            entries["bucket"] = np.flatnonzero(x)
            entries["value"] = x[entries["bucket"]]
            return entries.tobytes()
        return texts.map(packed)

    sample = (training_sample(labelled, text_col, language_col, per_language)
              .select("lang", vector("text").alias("x")).dropna().toPandas().sort_values(["lang", "x"]))
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    bits = codes.shape[1]
    weights, bias = np.zeros((BUCKETS, bits), np.float32), np.zeros(bits, np.float32)
    if not languages:
        return LanguageModel([], codes, weights, bias, np.ones(bits, np.float32))
    rows = SparseRows(list(sample["x"]))
    label = np.searchsorted(languages, sample["lang"])
    y = codes[label]
    balance = (len(label) / len(languages) / np.bincount(label))[label, None].astype(np.float32)
    speed, pace = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):  # logistic regression of all bits at once, by gradient descent with momentum
        speed, pace = 0.9 * speed - 1e-5 * weights, 0.9 * pace
        for at, x in rows:
            pull = balance[at] * y[at] / (1 + np.exp(np.clip(y[at] * (x @ weights + bias), -30, 30))) / len(y)
            speed += x.T @ pull
            pace += pull.sum(axis=0)
        weights, bias = weights + 20 * speed, bias + 2 * pace
    right = sum((np.sign(x @ weights + bias) == y[at]).sum(axis=0) for at, x in rows) / len(y)
    return LanguageModel(languages, codes, weights, bias, (2 * right - 1).clip(0.05).astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword, its probability and its lead over the runner-up, for rows of classifier outputs.

    The distance to a codeword is the logistic loss of its bits, each weighted
    by how far its classifier can be trusted.
    """
    loss = (np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * model.trust).sum(axis=2)
    best = loss.argmin(axis=1)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    ranked = np.sort(loss, axis=1)
    lead = ranked[:, 1] - ranked[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
    return best, 1 / share.sum(axis=1), lead


def language(model: LanguageModel, text: Column, least_lead: float = 0.2) -> Column:
    """Struct ``(lang, score, ambiguous)`` of a text column.

    A null text and one without a letter are ``und`` with score 0, and so is
    every text if the model knows no language. ``ambiguous`` is true if the
    runner-up's loss is within ``least_lead`` of the winner's.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
        outputs = [None if not model.languages or (x := _features(t)) is None else x @ model.weights + model.bias
                   for t in texts]
        known = [i for i, m in enumerate(outputs) if m is not None]
        if known:
            best, score, lead = decode(model, np.stack([outputs[i] for i in known]))
            out.loc[known, "lang"] = np.array(model.languages, dtype=object)[best]
            out.loc[known, "score"] = score.astype(float).clip(0, 1)
            out.loc[known, "ambiguous"] = lead < least_lead
        return out

    return predicted(text)
