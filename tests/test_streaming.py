"""Streaming jobs resume after a stop without losing or repeating rows.

The review rows below are made up for the test.
"""

from textlens.operators.terms import term_category_counts, with_terms
from textlens.sources.tables import REVIEWS_SCHEMA
from textlens.streaming import jobs


def _reviews(spark, rows):
    import datetime as dt
    t = dt.datetime(2012, 1, 1)
    full = [(i, "R1", "P1", None, [0, 0], text, 5.0, None, t, t, cat) for i, text, cat in rows]
    return spark.createDataFrame(full, REVIEWS_SCHEMA)


def test_term_counts_resume_after_restart(spark, tmp_path):
    tables = str(tmp_path / "tables")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tables}/stop_words.parquet")
    first = [(1, "Apple pie and the apple", "Food"), (2, "pear", "Food"), (3, None, "Toys")]
    second = [(4, "apple robot", "Toys"), (5, "pear pear", None), (4, "apple robot", "Toys")]
    _reviews(spark, first).coalesce(1).write.mode("append").parquet(f"{tables}/reviews.parquet")
    part1 = jobs.stream_category_term_counts(spark, tables)
    assert {(r["category"], r["term"]): r["documents"] for r in part1.collect()}[("Food", "apple")] == 1
    # A new file arrives after the stop; the restarted stream reads only it.
    _reviews(spark, second).coalesce(1).write.mode("append").parquet(f"{tables}/reviews.parquet")
    final = jobs.stream_category_term_counts(spark, tables)
    again = jobs.stream_category_term_counts(spark, tables)
    batch = term_category_counts(with_terms(_reviews(spark, first + second), ["the"]))
    want = sorted(batch.select("category", "term", "documents", "occurrences").collect())
    assert sorted(final.collect()) == want
    assert sorted(again.collect()) == want


def test_ranking_stream_equals_batch_ranking(spark, tmp_path):
    from textlens.plans import term_ranking
    tables = str(tmp_path / "tables")
    spark.createDataFrame([("a",)], "word string").write.parquet(f"{tables}/stop_words.parquet")
    rows = [(i, f"w{i % 3} x{i % 5} common", "c" + str(i % 2)) for i in range(20)]
    _reviews(spark, rows[:10]).coalesce(1).write.mode("append").parquet(f"{tables}/reviews.parquet")
    _reviews(spark, rows[10:]).coalesce(1).write.mode("append").parquet(f"{tables}/reviews.parquet")
    streamed = jobs.stream_rank_category_terms(spark, tables)
    batch = term_ranking.rank_category_terms(spark, tables)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_current_reviews_do_not_depend_on_batches(spark, tmp_path, monkeypatch):
    import datetime as dt
    import random

    from textlens.streaming import merged_table
    monkeypatch.setattr(merged_table, "WHOLE_EVERY", 3)
    t = [dt.datetime(2012, 1, day) for day in (1, 2, 3)]
    arrivals = [(1, t[0], "first", "A"), (1, t[2], None, None), (1, t[1], "second", "A"), (2, t[0], "b", "A"), (2, t[0], "b", "B"),
                (2, t[0], "a", "C"), (3, t[0], None, "Z"), (3, t[0], "", None), (4, t[0], "same", "A"), (4, t[0], "same", "A")]
    want = [(1, t[2], None, None, 3), (2, t[0], "b", "B", 3), (3, t[0], "", None, 2), (4, t[0], "same", "A", 2)]
    for seed in (1, 2):
        tables = str(tmp_path / f"tables{seed}")
        random.Random(seed).shuffle(arrivals)
        for start in range(0, len(arrivals), 2):
            rows = [(i, "R", "P", None, None, text, None, None, None, at, c) for i, at, text, c in arrivals[start:start + 2]]
            spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/reviews.parquet")
            if start == 4:
                assert sum(r.n_arrivals for r in jobs.stream_current_reviews(spark, tables).collect()) == 6
        for _ in range(2):  # a restart without new files changes nothing
            assert sorted(map(tuple, jobs.stream_current_reviews(spark, tables).collect())) == want


def test_a_repeated_batch_counts_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from textlens.streaming.merged_table import WHOLE_EVERY, MergedTable
    table = MergedTable(spark, str(tmp_path / "t"), ["k"], {"n": F.sum})
    for batch_id in (WHOLE_EVERY - 2, WHOLE_EVERY - 1, WHOLE_EVERY - 1, WHOLE_EVERY, WHOLE_EVERY):
        table.add(spark.createDataFrame([("a", 1), (None, 2), ("a", 1)], "k string, n long"), batch_id)
    assert sorted(map(tuple, table.read().collect()), key=repr) == [("a", 6), (None, 6)]


def test_waiting_files_share_a_batch_up_to_its_size(spark, tmp_path):
    from textlens.sources.tables import SCHEMAS
    from textlens.streaming.sources import stream_parquet
    path = str(tmp_path / "reviews.parquet")
    for i in range(4):
        _reviews(spark, [(i, "pear", "Food")]).coalesce(1).write.mode("append").parquet(path)
    for bound, want in (({}, [4]), ({"max_bytes_per_trigger": 1}, [1, 1, 1, 1])):
        sizes = []
        stream = stream_parquet(spark, path, SCHEMAS["reviews"], **bound)
        jobs._run(stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())), str(tmp_path / f"checkpoint{len(want)}"))
        assert sizes == want
