"""Removal of boilerplate: lines that appear on many distinct sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from textlens.llm.components import saved
from textlens.session import broadcast_if_small


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _line_keys(text: Column) -> Column:
    """Digests of a text's lines without the space around them; blank lines have none."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r"))), lambda line: line != "")
    return F.transform(lines, _digest)


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      min_sites: int = 10, sketch_error: float = 0.1) -> DataFrame:
    """``line``: digests of the lines found on at least ``min_sites`` distinct sites, in as many distinct texts.

    The second condition tells boilerplate from an article that many sites
    copy: its lines are on many sites too, but all in the same text.

    Each line has HyperLogLog sketches of its sites and texts, merged map-side
    before the shuffle, so a line that a third of all documents share costs one
    row per task. Where an estimate lies within ``sketch_error`` of the
    threshold, that number is counted exactly. Rows with a null site or text
    don't count.
    """
    text, counted = F.col(text_col), ("site", "page")
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.md5(text).alias("page"),
                        F.explode(F.array_distinct(_line_keys(text))).alias("line")).where("site is not null")
    spread = saved(lines.groupBy("line").agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, 12)).alias(c) for c in counted])
                   .where(F.least(*counted) >= min_sites * (1 - sketch_error)))
    close = [(F.col(c) <= min_sites * (1 + sketch_error)).alias(f"{c}_close") for c in counted]
    near = spread.select("line", *close).where("site_close or page_close")
    values = [F.when(F.col(f"{c}_close"), F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))) for c in counted]
    too_few = (lines.join(broadcast_if_small(near), "line").select("line", F.explode(F.array_compact(F.array(*values))).alias("one"))
               .distinct().groupBy("line", "one.kind").count().where(F.col("count") < min_sites))
    return spread.select("line").join(too_few, "line", "left_anti")


def remove_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from their texts, and ``lines_removed``.

    Every document loses all its boilerplate, even if nothing else is on it and
    however often the same page was fetched. An article that many sites copy
    stays whole, for the removal of duplicates to judge. Null and empty texts
    stay as they are, repeated rows stay repeated, and all other columns are
    kept, except that an earlier ``lines_removed`` is replaced.
    """
    common = saved(boilerplate_lines(docs, site_col, text_col, min_sites))
    # by text rather than by document: copies are looked up once, and rows need no key
    found = (docs.select(_digest(F.col(text_col)).alias("text_key"), F.explode(_line_keys(F.col(text_col))).alias("line"))
             .join(broadcast_if_small(common), "line").groupBy("text_key").agg(F.collect_set("line").alias("common_lines")))
    rows = docs.select(F.struct("*").alias("row"), _digest(F.col(text_col)).alias("text_key"))
    text, has_common = F.col("row").getField(text_col), F.col("common_lines").isNotNull()
    lines = F.split(text, "\n")
    own = F.filter(lines, lambda line: ~F.array_contains("common_lines", _digest(F.trim(line, F.lit(" \t\r")))))
    return (rows.join(saved(found), "text_key", "left").withColumn("own", F.when(has_common, own))
            .select(*[(F.when(has_common, F.array_join("own", "\n")).otherwise(text) if c == text_col else F.col("row").getField(c)).alias(c)
                      for c in docs.columns if c != "lines_removed"],
                    F.when(has_common, F.size(lines) - F.size("own")).otherwise(0).alias("lines_removed")))
