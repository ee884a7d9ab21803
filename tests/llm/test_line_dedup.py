import hashlib
from collections import defaultdict

from textlens.llm import line_dedup


def brute(rows, min_sites):
    sites, texts = defaultdict(set), defaultdict(set)
    for text, source in rows:
        for line in (text or "").split("\n"):
            if line.strip(" \t\r") and source is not None:
                sites[line.strip(" \t\r")].add(source)
                texts[line.strip(" \t\r")].add(text)
    common = {x for x in sites if min(len(sites[x]), len(texts[x])) >= min_sites}
    out = []
    for text, source in rows:
        lines = [] if text is None else text.split("\n")
        own = [x for x in lines if x.strip(" \t\r") not in common]
        out.append((text if text is None else "\n".join(own), source, len(lines) - len(own)))
    return sorted(out, key=repr)


def test_cuts_lines_by_distinct_sites(spark):
    rows = [(f"own words of page {i} that nobody else has\n  shared line {i % 3}\t\nfooter", f"s{i % 7}") for i in range(40)]
    rows += [("footer", "s1"), ("footer\nfooter", "s2"), (None, "s3"), ("", "s4"), ("\n\n", None), ("footer\n" + "long text " * 30_000, None)]
    rows += [("only here\n" * 3 + "a page of its own", "s5")] * 3
    docs = spark.createDataFrame(rows, "text string, source string")
    for min_sites in (3, 7, 8):
        got = sorted([tuple(r) for r in line_dedup.remove_boilerplate(docs, min_sites=min_sites).collect()], key=repr)
        assert got == brute(rows, min_sites)


def test_pages_are_cleaned_and_copied_articles_stay(spark):
    menu, article = "home | products | about us | contact", "an article that\nmany sites copy"
    rows = [(f"{menu}\nown {i}\n{menu}", f"s{i}") for i in range(4)] + [(article, f"s{i}") for i in range(4)] + [(menu, "s9")]
    rows += [(f"{menu}\nfetched twice", "s8")] * 2
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "text string, source string"), min_sites=3).collect()
    assert sorted((r.text, r.lines_removed) for r in got) == sorted([(f"own {i}", 2) for i in range(4)] + [(article, 0)] * 4 + [("", 1)] + [("fetched twice", 1)] * 2)


def test_exact_counts_near_the_threshold(spark):
    sizes = (190, 199, 200, 201, 215)
    by_site = [(f"line {n}\npage {i}", f"site {i % n}") for n in sizes for i in range(300)]
    by_text = [(f"words {n}\npage {i % n}", f"site {i}") for n in sizes for i in range(300)]
    found = line_dedup.boilerplate_lines(spark.createDataFrame(by_site + by_text, "text string, source string"), min_sites=200)
    names = {hashlib.md5(f"{word} {n}".encode()).digest() for word in ("line", "words") for n in (200, 201, 215)}
    names |= {hashlib.md5(f"page {i}".encode()).digest() for i in range(300)}
    assert {bytes(r.line) for r in found.collect()} <= names
    assert found.join(spark.createDataFrame([(bytearray(x),) for x in names], "line binary"), "line").count() == 6


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("a\nlong enough text to stay", "x", "k", 1)], "text string, source string, line string, own int")
    got = line_dedup.remove_boilerplate(docs, min_sites=2)
    assert got.columns == [*docs.columns, "lines_removed"] and got.first().own == 1
    assert line_dedup.remove_boilerplate(got, min_sites=2).columns == got.columns
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0
