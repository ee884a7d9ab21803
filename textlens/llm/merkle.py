"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows of a group (a source, say) are the leaves of a tree in the order of their
ids; every run of 16 neighbours has a parent, and so on up to the group's root.
The group roots are the leaves of the dataset's tree. With its proof, a row can
be checked against the published root without reading any other row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from textlens.llm.components import saved
from textlens.session import broadcast_if_small

RUN = 16
# nodes of a window: whole runs, so that no large group has to fit into one task
BLOCK = RUN ** 3


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in UTF-8 bytes, a colon and the text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def hex_digest(*digests: Column) -> Column:
    """SHA-256, in lower-case hexadecimal digits, of the joined hexadecimal digits of binary digests."""
    return F.sha2(F.lower(F.hex(F.concat(*digests))), 256)


def _in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``pos``, the place in its ``tree`` from 0, and ``size``, the tree's number of nodes.

    Rows are range-partitioned and sorted; each partition counts its rows of a
    tree, and only these counts are summed up. So one tree may hold any share of
    all rows.
    """
    row = F.monotonically_increasing_id()  # partition and place in it
    ranged = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row))
    part = F.shiftright("row", 33).alias("part")
    counts = ranged.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = saved(counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")))
    return (ranged.withColumn("part", part).join(broadcast_if_small(starts), ["tree", "part"])
            .withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests of their siblings to the ``left`` and ``right``,
    and on the first child of each run the ``parent``."""
    window = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("pos") + slot)
    near = nodes.select("*", *[F.lag("node", i).over(window).alias(f"lag{i}") for i in range(1, RUN)],
                        *[F.lead("node", i).over(window).alias(f"lead{i}") for i in range(1, RUN)])
    left = F.concat(*[F.when(slot >= i, F.col(f"lag{i}")).otherwise(F.lit(b"")) for i in range(RUN - 1, 0, -1)])
    right = F.concat(*[F.when(slot + i < length, F.col(f"lead{i}")).otherwise(F.lit(b"")) for i in range(1, RUN)])
    found = near.select(*nodes.columns, left.alias("left"), right.alias("right"))
    return found.withColumn("parent", F.when(slot == 0, F.unhex(hex_digest(F.col("node"), F.col("right")))))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees from the leaves up, where nodes have siblings, and
    the trees' roots as ``(tree, node, height)``."""
    level, levels, roots = leaves, [], []
    while True:
        roots.append(level.where("size = 1").select("tree", "node", F.lit(len(levels)).alias("height")))
        if (level.agg(F.max("size")).first()[0] or 1) == 1:
            return levels, saved(reduce(DataFrame.union, roots))
        levels.append(saved(_with_siblings(level.where("size > 1"))))
        level = levels[-1].where("parent is not null").select(
            "tree", F.col("parent").alias("node"), F.floor(F.col("pos") / RUN).alias("pos"), F.ceil(F.col("size") / RUN).alias("size"))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, pos, path, ...)`` for all leaves.

    ``above`` has a row for each tree: its ``height``, the ``path`` from its root
    on, and whatever else its leaves are to know. A path lists the siblings of
    each level.
    """
    tops = above.withColumn("pos", F.lit(0).cast("long"))
    known = tops.where(F.col("height") == len(levels))
    for height in range(len(levels) - 1, -1, -1):
        own = levels[height].select("tree", "pos", F.floor(F.col("pos") / RUN).alias("run"), F.array(F.struct("left", "right")).alias("step"))
        own = own.join(known.withColumnRenamed("pos", "run"), ["tree", "run"]).withColumn("path", F.concat("step", "path"))
        known = own.select(*tops.columns).union(tops.where(F.col("height") == height))
    return known


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings on the way from the leaf to the root.

    ``leaf_col`` holds binary digests. Groups are ordered bytewise, a null group
    first. Rows with equal ids are ordered by their leaves, so the root doesn't
    depend on how the rows are stored. No rows give no root. Column names of
    ``rows`` other than the three new ones may be any.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(order_col).alias("id"), F.col(leaf_col).alias("node"), F.struct("*").alias("record"),
                               F.monotonically_increasing_id().alias("copy")))
    leaves = saved(_in_order(leaves, ["id", "node", "copy"]))
    levels, subroots = _levels(leaves.select("tree", "node", "pos", "size"))
    groups = saved(_in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", "height"), ["group"]))
    top, root = _levels(groups.select("tree", "node", "pos", "size"))
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    above = _paths(top, root.select("tree", "height", nothing.alias("path"), F.col("node").alias("root"))).drop("height")
    above = groups.join(above, ["tree", "pos"]).select(F.col("group").alias("tree"), "height", "path", "root", F.col("node").alias("subroot"))
    return leaves.join(_paths(levels, saved(above)), ["tree", "pos"]).select("record.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by its ``path``; another leaf leads elsewhere."""
    return F.aggregate(path, leaf, lambda node, step: F.unhex(hex_digest(step["left"], node, step["right"])))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf's level up and from left to right."""
    joined = F.array_join(F.transform(path, lambda step: F.lower(F.hex(F.concat(step["left"], step["right"])))), "")
    return F.sha2(joined, 256)


def audited(rows: DataFrame, fields: list[str], received: dict[str, str], group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The manifest of ``rows`` over their ``fields``, and whether a received copy of each row agrees with it.

    ``received`` names the columns with the received values of those fields that
    came back from elsewhere. Returns ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``, digests as lower-case hexadecimal
    digits: ``folded_root`` is the root that the received copy leads to with the
    row's own siblings, and ``verified`` tells whether it is the manifest's root.
    """
    own = record_digest(*[F.col(f) for f in fields])
    copy = record_digest(*[F.col(received.get(f, f)) for f in fields])
    leaves = rows.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"), own.alias("leaf"), copy.alias("received"))
    proved = with_proofs(leaves, "group", "doc_id", "leaf").withColumn("folded_root", folded(F.col("received"), F.col("path")))
    text = {c: F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root", "folded_root")}
    return proved.select("doc_id", text["leaf"], text["subroot"], text["root"], proof_digest(F.col("path")).alias("proof_sha256"),
                         text["folded_root"], (F.col("folded_root") == F.col("root")).alias("verified"))
