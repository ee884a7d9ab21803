"""Small text outputs: reports and term lists written as one ordered file."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_ordered_lines(lines: DataFrame, path: str, order_by: str, text: str = "line") -> str:
    """Write ``text`` values, ordered by ``order_by``, as one text file.

    For bounded outputs only (a report with one line per category, a list
    of k selected terms): the lines are gathered into a single task so the
    file comes out in order. Overwrites ``path``.
    """
    (lines.select(order_by, text)
     .repartition(1)
     .sortWithinPartitions(order_by)
     .select(text)
     .write.mode("overwrite").text(path))
    return path
