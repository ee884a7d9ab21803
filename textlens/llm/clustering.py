"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For any vector x, centroid c and pivots p and q,
``d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|``. The pivots
never move, so a vector's distances to them are computed once and kept beside
it; in each round the inequality gives lower bounds for all centroids, and only
those that may still be nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from textlens.llm.components import saved

# squared distances of 64 such components stay below 2^63
LARGEST = 1 << 27
# relative error allowed for distances and bounds in double precision, far above the true one
SLACK = 1e-12


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly ``dimensions`` components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


@dataclass(frozen=True)
class Pivots:
    """Fixed reference vectors, the pairs of them that give bounds, and the distance of each pair."""

    vectors: np.ndarray
    pairs: np.ndarray
    apart: np.ndarray

    @classmethod
    def among(cls, vectors: np.ndarray, count: int) -> Pivots:
        """``count`` of ``vectors`` that lie far from each other, in neighbouring pairs."""
        chosen = [0] if len(vectors) else []
        while len(chosen) < min(count, len(vectors)):
            nearest = distances(vectors, vectors[chosen]).min(axis=1)
            if nearest.max() == 0:
                break
            chosen.append(int(nearest.argmax()))
        pairs = np.array([(i, j) for i in range(len(chosen)) for j in {(i + 1) % len(chosen), (i + 2) % len(chosen)} if i < j],
                         dtype=int).reshape(-1, 2)
        own = vectors[chosen]
        return cls(own, pairs, distances(own, own)[pairs[:, 0], pairs[:, 1]])


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of two integer arrays, pair by pair."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of ``a`` and the few rows of ``b``."""
    return np.sqrt(np.stack([squared(a, row[None]) for row in b], axis=1).astype(float)) if len(b) else np.zeros((len(a), 0))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each vector's nearest centroid (in ties the smaller number),
    and how many distances that took."""
    centre = distances(centroids, pivots.vectors)
    bounds = np.zeros((len(vectors), len(centroids)))
    for (p, q), apart in zip(pivots.pairs, pivots.apart):
        one, other = np.outer(to_pivots[:, p], centre[:, q]), np.outer(to_pivots[:, q], centre[:, p])
        # rounded down by more than the error of the two products
        np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
    best = bounds.argmin(axis=1)
    least = squared(vectors, centroids[best])
    computed = len(vectors)
    open_ = bounds * (1 - SLACK) <= np.sqrt(least.astype(float))[:, None] * (1 + SLACK)
    open_[np.arange(len(best)), best] = False
    for number in range(len(centroids)):
        rows = np.flatnonzero(open_[:, number])
        rows = rows[bounds[rows, number] * (1 - SLACK) <= np.sqrt(least[rows].astype(float)) * (1 + SLACK)]
        found = squared(vectors[rows], centroids[number][None])
        computed += len(rows)
        closer = (found < least[rows]) | ((found == least[rows]) & (number < best[rows]))
        best[rows[closer]], least[rows[closer]] = number, found[closer]
    return best, least, computed


def _matrix(column: pd.Series, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), width)


def clustered(vectors: DataFrame, start: list[list[int]], rounds: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
              pivots: int = 8) -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` for each row of ``vectors``, and the final centroids.

    ``vector_col`` holds arrays of whole numbers, all as long as the ``start``
    centroids. Each round assigns every vector to the nearest centroid, the one
    with the smaller number in ties, and moves each centroid that has vectors to
    their mean, rounded down in every component; then vectors are assigned once
    more. ``distance`` is squared. Repeated rows count as often as they occur.
    Without ``start`` centroids there are no rows. Components beyond 2^27 stop
    the job, as distances would no longer fit.

    Only sums per cluster reach the driver.
    """
    size = len(start[0]) if start else 0
    centroids = np.array(start, dtype=np.int64).reshape(len(start), size)
    fixed = Pivots.among(centroids, pivots)

    def prepared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.array(frame["vector"].tolist(), dtype=np.int64).reshape(len(frame), size)
            if len(rows) and np.abs(rows).max() > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}")
            near = distances(rows, fixed.vectors)
            yield pd.DataFrame({"id": frame["id"], "vector": [r.tobytes() for r in rows.astype("<i4")], "to_pivots": [r.tobytes() for r in near]})

    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).cast("string").alias("id"), F.col(vector_col).alias("vector")).where(F.lit(bool(start)))
    table = saved(rows.mapInPandas(prepared, "id string, vector binary, to_pivots binary"))

    def assigned(frame: pd.DataFrame, current: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(frame["vector"], "<i4", size).astype(np.int64)
        return own, *nearest_centroids(own, _matrix(frame["to_pivots"], "<f8", len(fixed.vectors)), current, fixed)[:2]

    columns = [f"s{i}" for i in range(size)]
    for _ in range(rounds if start else 0):
        def summed(frames: Iterator[pd.DataFrame], current: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            counts, sums = np.zeros(len(current), np.int64), np.zeros_like(current)
            for frame in frames:
                own, best, _ = assigned(frame, current)
                counts += np.bincount(best, minlength=len(current))
                np.add.at(sums, best, own)
            yield pd.DataFrame(sums, columns=columns).assign(cluster=range(len(current)), n=counts)

        parts = table.mapInPandas(summed, ", ".join(f"{c} long" for c in columns) + ", cluster int, n long")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).where("n > 0")
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row["cluster"]] = [row[c] // row["n"] for c in columns]

    def last(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            _, best, least = assigned(frame, centroids)
            yield pd.DataFrame({"id": frame["id"], "cluster": best.astype(np.int32), "distance": least})

    found = table.mapInPandas(last, "id string, cluster int, distance long")
    return found.select(F.col("id").cast(kind).alias("vec_id"), "cluster", "distance"), centroids.tolist()
