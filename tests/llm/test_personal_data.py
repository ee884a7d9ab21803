"""All personal data in these tests is made up."""
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from textlens.llm import personal_data as pd_

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(number[::-1])]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


PARTS = st.sampled_from(["4111 1111 1111 1111", "4703443633947811", "+1 (389) 555-5010", "10.0.255.1", "256.1.1.1", "a.b@c.de",
                         "@", ".", "-", " ", "+", "x", "_", "7", "00", "1.2.3.4.5", "é", "\n", "(", ")", "٣", "%@b.c"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_base_rules_equal_their_patterns(text):
    assert pd_.base_spans(text) == plain_spans(text)
    base, spans = pd_.all_spans(text, pd_.train())
    assert set(base) <= set(spans)
    added = [(s, e) for k, s, e in spans if (k, s, e) not in base]
    assert all(e <= s2 or e2 <= s for s, e in added for _, s2, e2 in base)


def test_field_finds_new_spellings_and_leaves_numbers_alone():
    found = missed = false = 0
    for text, spans in pd_.written_examples(400, seed=77):
        base, every = pd_.all_spans(text, pd_.train())
        found += bool(spans) and set(spans) <= set(every)
        missed += bool(spans) and not set(spans) <= set(every)
        false += not spans and len(every) > len(base)
    assert found > 8 * missed and false <= 4


def test_short_addresses_and_capital_words_are_found():
    for kind, written in [("email", "jane.doe [AT] example.com"), ("email", "jane.doe(At)example [DOT] com"), ("ip", "10[.]0[.]0[.]5"),
                          ("ip", "8[.]8[.]8[.]8"), ("ip", "8 [dot] 8 [dot] 4 [dot] 4"), ("ip", "192[.]168[.]0[.]1"), ("ip", "1(.)1(.)1(.)1")]:
        for text in (written, f"write to {written} today", f"see {written}, or ask\n"):
            at = text.index(written)
            assert pd_.all_spans(text, pd_.train())[1] == [(kind, at, at + len(written))], text
    for text in ("chapters 1, 2, 3, 4", "[1] [2] [3] [4]", "look [AT] that thing", "300[.]400[.]500[.]600"):
        assert pd_.all_spans(text, pd_.train())[1] == [], text


def test_best_cut_beats_every_other_cut():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(30):
        count = 6
        segments = [(i, j, ()) for i in range(count) for j in range(i + 1, min(i + 3, count) + 1)]
        scores = rng.normal(size=(len(segments), 4))
        value = {s[:2]: row.max() for s, row in zip(segments, scores)}
        choices = (c for n in range(count + 1) for c in itertools.combinations(value, n)
                   if all(a[1] <= b[0] or b[1] <= a[0] for a, b in itertools.combinations(c, 2)))
        best = max(sum(value[s] for s in c) for c in choices)
        assert abs(sum(value[i, j] for i, j, _ in pd_.best_segments(count, segments, scores)) - best) < 1e-9


def test_very_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a1" * 150_000, "a@" * 100_000, "1.2." * 80_000, "+1 " * 100_000, "x" * 300_000 + "@y.z"):
        pd_.all_spans(text, pd_.train())


def test_columns_for_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "to a.b@c.de and a.b@c.de"), (4, "call +1 (389) 555-5010")]
    docs = spark.createDataFrame(rows, "base long, text string")
    got = docs.select("base", pd_.personal_data(F.col("text")).alias("f"), pd_.redacted(F.col("text")).alias("r"))
    got = got.select("base", pd_.span_list(F.col("f.spans")).alias("s"), pd_.kind_count(F.col("f.base"), "email").alias("n"), "r").collect()
    assert [tuple(r) for r in got] == [(1, "", 0, None), (1, "", 0, None), (2, "", 0, ""),
                                       (None, "email:3:11,email:16:24", 2, "to <email> and <email>"),
                                       (4, "phone:5:22", 0, "call <phone>")]
    assert docs.limit(0).select(pd_.personal_data(F.col("text"))).count() == 0
