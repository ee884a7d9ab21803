"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from textlens.llm.components import connected_components, saved
from textlens.llm.copies import remaining_rows

BITS = 64


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, text_key)``: the 64-bit SimHash of every whole text, and a hash that tells texts apart.

    Texts are lower-cased in A-Z and cut at ASCII white space. Every shingle
    of ``shingle_words`` words, repeats included, votes with its XXH64 (seed
    42); a bit is 1 if it is set in over half of the hashes. A shorter text is
    one shingle; a null, empty or blank one has fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        import xxhash

        digest = xxhash.xxh64_intdigest

        def one(text: bytes | None) -> int:
            words = text.lower().split() if text else []
            if not words:
                return 0
            joined = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
            hashes = np.array([digest(s, 42) for s in map(b" ".join, zip(*joined))], dtype="<u8")
            ones = np.zeros(BITS, dtype=np.int64)
            for at in range(0, len(hashes), 1 << 16):  # a very long text needs no more memory than a block
                ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.uint32)
            return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

        return texts.map(one, na_action=None).astype("int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col).cast("binary")).alias("fingerprint"),
                       F.xxhash64(text_col).alias("text_key"))


def reference_fingerprints(count: int) -> list[int]:
    """Walsh patterns: bit j of pattern i is the parity of ``i & j``. Any two
    differ in half of their bits, so their distances tell different things."""
    return [sum(((i & j).bit_count() & 1) << j for j in range(BITS)) for i in range(1, count + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _band_masks(max_distance: int, rows: int) -> list[int]:
    """Masks that cover each choice of the bands on which a near pair agrees.

    With ``n`` bands a pair within the limit agrees on at least
    ``n - max_distance`` of them. More rows get more bands, so that the agreeing
    bits stay selective; the pairs found are the same for any number.
    """
    count = max_distance + 2
    while count < BITS and BITS * (count - max_distance) / count < math.log2(max(rows, 2)) + 1:
        count += 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, count - max_distance)]


def fingerprint_links(prints: DataFrame, max_distance: int = 4, references: int = 16,
                      crowd: int = 2000) -> DataFrame:
    """``(a, b)``: links that join the same fingerprints as all pairs within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``. The pivot table holds
    each fingerprint's Hamming distances to the reference fingerprints. By the
    triangle inequality two fingerprints are at least as far apart as any of
    these distances differ, so a pair whose largest difference exceeds the
    limit is discarded; the rest is verified bit by bit.

    Distances of 64-bit hashes crowd around 32, so they can't say which rows
    should meet. Rows meet where they agree on enough bands of bits, which is
    true of every pair within the limit. Where over ``crowd`` fingerprints
    meet, pairs would grow with the square of their number; those are linked
    through shared midpoints instead (:func:`_midpoint_links`).
    """
    masks = _band_masks(max_distance, prints.count())
    pivots = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(r)))).cast("tinyint")
              for r in reference_fingerprints(references)]
    table = prints.select("fingerprint", F.array(*pivots).alias("pivots")).select(
        "fingerprint", "pivots",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("band", "bits"))
    crowded = saved(table.groupBy("band", "bits").count().where(F.col("count") > crowd).select("band", "bits"))
    if crowded.isEmpty():
        return _near_pairs(table, masks, max_distance, references)
    members = table.join(crowded, ["band", "bits"], "left_semi").select("fingerprint").distinct()
    rest = table.join(crowded, ["band", "bits"], "left_anti")
    return _near_pairs(rest, masks, max_distance, references).union(_midpoint_links(members, max_distance))


def _near_pairs(table: DataFrame, masks: list[int], max_distance: int, references: int) -> DataFrame:
    a, b = table.alias("a"), table.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_shared = F.lit(None)
    for i, m in reversed(list(enumerate(masks))):
        first_shared = F.when(apart.bitwiseAND(F.lit(_signed(m))) == 0, i).otherwise(first_shared)
    near = (F.col("a.band") == F.col("b.band")) & (F.col("a.bits") == F.col("b.bits")) \
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    for i in range(references):
        near &= F.abs(F.col("a.pivots")[i] - F.col("b.pivots")[i]) <= max_distance
    near &= (F.bit_count(apart) <= max_distance) & (first_shared == F.col("a.band"))
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _midpoint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links of dense groups without their pairs.

    Two fingerprints are within the limit exactly when some 64-bit value lies
    within half of it (rounded down) of one and half (rounded up) of the
    other. Each fingerprint visits all values around it, and those that meet
    at a value hang on the smallest of the closer ones. A value has a bounded
    number of neighbours, so no group can grow with the data.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [sum(1 << b for b in bits) for r in range(far + 1) for bits in combinations(range(BITS), r)]
    steps = F.array(*[F.lit(_signed(f)) for f in flips])
    around = prints.select("fingerprint", F.explode(steps).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= near).alias("close"))
    hub = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    return (around.select("fingerprint", hub.alias("hub")).where("hub <> fingerprint").distinct()
            .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``(doc_id, fingerprint, text_key, first)`` for each row; ``first`` is the ``(doc_id, fingerprint, text_key)``
    of its group's row with the smallest id."""
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "text_key")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(own).alias("own")))
    nodes = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = nodes.join(distinct, "fingerprint")
    groups = nodes.join(linked.groupBy("component").agg(F.min("own").alias("lowest")), "component").select("fingerprint", "lowest")
    labels = distinct.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "own").alias("first"))
    return prints.join(saved(labels), "fingerprint", "left")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that can be reached over
    links. Repeated rows stay repeated. A row without an id belongs to the
    group of its text; a group without any id has a null ``component_id``.
    ``fingerprint`` is the signed 64-bit value.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Different texts with the same id are different
    rows. A row without an id stays if no row of its group has one.
    """
    rows = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("fingerprint") == F.col("first.fingerprint")) \
        & (F.col("text_key") == F.col("first.text_key"))
    return remaining_rows(docs, rows.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), stays.alias("stays")),
                          F.col(id_col), F.xxhash64(text_col))


def fingerprint_hex(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
