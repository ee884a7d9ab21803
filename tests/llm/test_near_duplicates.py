import random

import pytest
import xxhash
from pyspark.sql import functions as F

from textlens.llm import near_duplicates as nd
from textlens.llm.components import connected_components


def brute_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(items, linked):
    lowest = {a: a for a in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_groups_match_brute_force_on_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n\t ", "One two", "one TWO", "one two three four", "Éa éa b c d", " x y z a b c"]
    for _ in range(25):
        edited = list(base)
        edited[rng.randrange(300)] = "changed"
        texts.append(" ".join(edited))
    rows = [(i * 3, t, "src") for i, t in enumerate(texts)] + [(3, "", "src"), (None, "One two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = nd.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {i: brute_fingerprint(t) for i, t, _ in rows if i is not None}
    lowest = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint & (2**64 - 1) == prints[r.doc_id]
            assert r.component_id == lowest[r.doc_id]
        else:
            assert r.component_id == lowest[9]
    assert len({r.component_id for r in got}) > 3


@pytest.mark.parametrize("distance", [3, 4])
def test_crowded_fingerprints_get_the_same_groups(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = brute_components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    for crowd in (1, 2000):
        links = nd.fingerprint_links(prints, distance, crowd=crowd)
        got = {v: v for v in signed} | {r.node: r.component for r in connected_components(links).collect()}
        assert got == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(docs).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, None), (3, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_hexadecimal_form(spark):
    row = spark.range(1).select(nd.fingerprint_hex(F.lit(-1)).alias("a"), nd.fingerprint_hex(F.lit(10)).alias("b")).first()
    assert row == ("f" * 16, "0" * 15 + "a")


def test_one_row_of_each_group_stays_even_if_ids_clash(spark):
    one, other = "a page about the weather in spring " * 4, "how to build a boat from oak planks " * 4
    rows = [(5, one, "a"), (5, other, "b"), (7, one.upper(), "c"), (8, other, "d"), (8, other, "d"), (9, "short", "e"), (9, "short", "e"), (None, "alone", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = nd.one_per_group(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted({rows[i] for i in (0, 1, 5, 7)}, key=str)
