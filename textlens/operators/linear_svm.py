"""Many linear SVMs over the same rows, trained together.

A grid search fits one hinge-loss SVM per category and setting. They all read
the same vectors, so each pass over the training rows sums the losses and
gradients of all of them, and one job per pass replaces one per model. The
objective is that of MLlib's ``LinearSVC``: mean hinge loss plus half of
``reg_param`` times the squared coefficients of (if asked for) standardised
features, with a free intercept.

Rows stay on the executors. The driver holds the coefficients and the last few
steps of each model, bounded by features, categories and settings.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F

# Rows that are multiplied together, and their entries at a time: what a product
# of so many entries needs stays in a core's cache.
CHUNK_ROWS, BLOCK_ENTRIES = 5000, 1 << 12
# Coefficients that are trained at a time; wider problems take several runs. The
# driver keeps some thirty numbers for each, as the last steps of all models count.
COEFFICIENTS_AT_ONCE = 600_000
# Sums are added up on the executors in slices of so many numbers, unless all tasks' together are few.
SLICE, FEW = 1 << 17, 1 << 18


@dataclass(frozen=True)
class Sums:
    """Entries of a sparse matrix, ready to be multiplied with a table.

    Rows with equally many entries lie side by side in blocks, so that one call
    multiplies a block and the work grows with the entries alone.
    """

    rows: np.ndarray
    blocks: list[tuple[int, int]]
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Sums:
        rows, own, entries = np.unique(row, return_inverse=True, return_counts=True)
        order, blocks = np.lexsort((row, entries[own])), []
        for size, n in zip(*(x.tolist() for x in np.unique(entries, return_counts=True))):
            most = max(1, BLOCK_ENTRIES // size)
            blocks += [(size, min(most, n - at)) for at in range(0, n, most)]
        return cls(rows[np.argsort(entries, kind="stable")].astype(np.int32), blocks, column[order].astype(np.int32), value[order])

    def add(self, table: np.ndarray, out: np.ndarray) -> None:
        """Add the product with ``table`` to ``out``."""
        first = start = 0
        for size, n in self.blocks:
            last, end = first + n, start + n * size
            found = table.take(self.column[start:end], axis=0).reshape(n, size, table.shape[1])
            out[self.rows[first:last]] += np.matmul(self.value[start:end].reshape(n, 1, size), found)[:, 0]
            first, start = last, end

    def owners(self) -> np.ndarray:
        """The row of each entry."""
        sizes, rows = np.array(self.blocks, int).reshape(-1, 2).T
        return np.repeat(self.rows, np.repeat(sizes, rows))


@dataclass(frozen=True)
class Chunk:
    """A few rows: labels (-1 if unknown), how many rows each stands for, and their vectors' entries by row and by feature.

    Entries by feature are multiplied by the number of rows.
    """

    labels: np.ndarray
    counts: np.ndarray
    by_row: Sums
    by_feature: Sums

    def margins(self, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.tile(offsets, (len(self.labels), 1))
        self.by_row.add(weights, out)
        return out


@dataclass(frozen=True)
class LinearModel:
    """Coefficients (categories by features) and intercepts of one SVM per category."""

    coefficients: np.ndarray
    intercepts: np.ndarray


def chunks(rows: DataFrame, features: str, label: str, partitions: int, grouped: bool = False) -> RDD:
    """Labels and sparse vectors of ``rows`` as cached chunks in ``partitions`` parts.

    With ``grouped``, rows with the same label and vector become one that counts
    for all of them, in as many parts as their size asks for. That is for vectors
    of few features, which take few different values however many rows there are.
    """

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
        for frame in frames:
            for at in range(0, len(frame), CHUNK_ROWS):
                part = frame.iloc[at:at + CHUNK_ROWS]
                sizes = [len(x) for x in part["i"]]
                row, feature = np.repeat(np.arange(len(part)), sizes), np.concatenate(list(part["i"])).astype(np.int64)
                value, counts = np.concatenate(list(part["v"])).astype(float), part["n"].to_numpy(float)
                yield Chunk(part["label"].to_numpy(np.int64), counts, Sums.of(row, feature, value), Sums.of(feature, row, value * counts[row]))

    def pickled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in packed(frames):
            yield pd.DataFrame({"chunk": [pickle.dumps(chunk)]})

    def read(row) -> Chunk:
        return pickle.loads(row["chunk"])

    vector = F.unwrap_udt(features)
    table = rows.select(F.coalesce(F.col(label).cast("int"), F.lit(-1)).alias("label"), vector["indices"].alias("i"), vector["values"].alias("v"))
    if grouped:
        table = table.groupBy("label", "i", "v").agg(F.count(F.lit(1)).alias("n"))
    else:
        table = table.withColumn("n", F.lit(1)).repartition(partitions)
    return table.mapInPandas(pickled, "chunk binary").rdd.map(read).persist(StorageLevel.MEMORY_AND_DISK)


def _total(parts: RDD, size: int, summed: Callable[[Iterable[Chunk]], tuple]) -> tuple:
    """Sum over all tasks of the arrays, some ``size`` numbers, that ``summed`` makes of a task's chunks.

    What the driver gets is bounded by ``size``, however many tasks there are.
    """
    def sliced(own: Iterable[Chunk]) -> Iterator[tuple]:
        for n, array in enumerate(summed(own)):
            for at in range(0, array.size, SLICE):
                yield (n, at), (array.shape, array.reshape(-1)[at:at + SLICE])

    sums = parts.mapPartitions(sliced)
    if parts.getNumPartitions() > 1 and parts.getNumPartitions() * size > FEW:
        sums = sums.reduceByKey(lambda a, b: (a[0], a[1] + b[1]), min(parts.getNumPartitions(), parts.context.defaultParallelism))
    totals = {}
    for (n, at), (shape, values) in sums.collect():
        totals.setdefault(n, np.zeros(shape, values.dtype)).reshape(-1)[at:at + SLICE] += values
    return tuple(totals[n] for n in sorted(totals))


def moments(parts: RDD, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and mean and sample standard deviation of each feature."""
    def summed(own: Iterable[Chunk]) -> tuple:
        n, first, second = np.zeros(1, int), np.zeros(width), np.zeros(width)
        for chunk in own:
            n += int(chunk.counts.sum())
            entries = chunk.by_row
            value = entries.value * chunk.counts[entries.owners()]
            first += np.bincount(entries.column, value, width)
            second += np.bincount(entries.column, value * entries.value, width)
        return n, first, second

    (n,), first, second = _total(parts, 2 * width, summed)
    if not n:
        raise ValueError("there are no rows to train on")
    mean = first / n
    return int(n), mean, np.sqrt(np.maximum(second - n * mean ** 2, 0) / max(n - 1, 1))


class Descent:
    """L-BFGS over many functions at once, each with its own steps.

    ``trial`` holds the points to evaluate next; ``advance`` takes their values
    and gradients. Steps must satisfy the weak Wolfe conditions, which also
    lead through the kinks of the hinge loss. ``reached[limit]`` holds each
    function's point after ``limit`` steps, or where it stopped before.
    """

    def __init__(self, count: int, size: int, limits: Sequence[int], memory: int = 10, tolerance: float = 1e-5):
        self.x, self.trial = np.zeros((count, size)), np.zeros((count, size))
        self.value, self.gradient = np.full(count, np.inf), np.zeros((count, size))
        self.direction = np.zeros((count, size))
        self.moves, self.turns = np.zeros((memory, count, size)), np.zeros((memory, count, size))
        self.weight = np.zeros((memory, count))
        self.low, self.high, self.step = np.zeros(count), np.full(count, np.inf), np.ones(count)
        self.tries = np.zeros(count, int)
        self.steps, self.active = np.zeros(count, int), np.ones(count, bool)
        self.past = np.full((memory, count), np.inf)
        self.limits, self.tolerance = sorted(limits), tolerance
        self.reached = {limit: np.zeros((count, size)) for limit in self.limits}

    def advance(self, value: np.ndarray, gradient: np.ndarray) -> None:
        slope = (self.direction * self.gradient).sum(axis=1)
        with np.errstate(invalid="ignore"):
            high = value > self.value + 1e-4 * self.step * slope
        flat = ~high & ((self.direction * gradient).sum(axis=1) < 0.9 * slope)
        first = np.isinf(self.value)
        self.tries += 1
        tried = self.tries >= 5  # at a kink no step may have the wanted slope; a lower point will do
        taken = self.active & (first | (~high & (~flat | tried)))
        self._keep(taken & ~first, value, gradient)
        self.x[taken], self.value[taken], self.gradient[taken] = self.trial[taken], value[taken], gradient[taken]
        # a search that finds no lower point starts again downhill, and ends the descent if it did so already
        stuck = self.active & ~taken & high & (self.tries >= 12)
        self.active &= ~(stuck & (self.weight == 0).all(axis=0))
        self.weight[:, stuck] = 0
        self.high = np.where(self.active & high, self.step, self.high)
        self.low = np.where(self.active & flat & ~taken, self.step, self.low)
        self.step = np.where(np.isfinite(self.high), (self.low + self.high) / 2, 2 * self.low)
        turn = taken | stuck
        self._turn(np.flatnonzero(turn & self.active))
        self.trial = np.where(self.active[:, None], self.x + self.step[:, None] * self.direction, self.x)

    def _keep(self, taken: np.ndarray, value: np.ndarray, gradient: np.ndarray) -> None:
        rows = np.flatnonzero(taken)
        move, turn = self.trial[rows] - self.x[rows], gradient[rows] - self.gradient[rows]
        product = (move * turn).sum(axis=1)
        slot = self.steps[rows] % len(self.weight)
        self.moves[slot, rows], self.turns[slot, rows] = move, turn
        self.weight[slot, rows] = np.where(product > 1e-300, 1 / np.maximum(product, 1e-300), 0)
        self.steps[rows] += 1
        for limit in self.limits:
            now = rows[self.steps[rows] <= limit]
            self.reached[limit][now] = self.trial[now]
        # the slot still holds the value of a few steps ago
        done = (self.past[slot, rows] - value[rows] < self.tolerance * np.abs(value[rows])) | (self.steps[rows] >= self.limits[-1])
        self.past[slot, rows] = value[rows]
        self.active[rows[done]] = False

    def _turn(self, rows: np.ndarray) -> None:
        """New directions: the gradient, corrected by what the last steps told about its change."""
        pull, shares = self.gradient[rows].copy(), []
        length = np.sqrt((pull ** 2).sum(axis=1))
        slots = [(self.steps[rows] - i) % len(self.weight) for i in range(1, len(self.weight) + 1)]  # latest first
        for slot in slots:
            shares.append(self.weight[slot, rows] * np.einsum("ij,ij->i", self.moves[slot, rows], pull))
            pull -= shares[-1][:, None] * self.turns[slot, rows]
        last, turn = self.weight[slots[0], rows], self.turns[slots[0], rows]
        bend = last * np.einsum("ij,ij->i", turn, turn)
        pull /= np.maximum(np.where(last > 0, bend, length), 1e-300)[:, None]
        for slot, share in zip(reversed(slots), reversed(shares)):
            back = self.weight[slot, rows] * np.einsum("ij,ij->i", self.turns[slot, rows], pull)
            pull += (share - back)[:, None] * self.moves[slot, rows]
        self.direction[rows] = -pull
        self.low[rows], self.high[rows], self.step[rows], self.tries[rows] = 0, np.inf, 1, 0


def fit(parts: RDD, width: int, categories: int, settings: Sequence[tuple[float, bool]],
        limits: Sequence[int]) -> tuple[dict[tuple[float, bool, int], LinearModel], dict[int, float]]:
    """One model per ``(reg_param, standardization)`` setting and iteration limit, and the seconds until all of a limit were ready.

    All settings share each pass over ``parts``, and the models of a lower
    limit are the states that those of the highest one pass through.
    """
    n, mean, spread = moments(parts, width)
    inverse = np.divide(1.0, spread, out=np.zeros(width), where=spread > 0)
    every = [(c, reg, standard) for reg, standard in settings for c in range(categories)]
    at_once = max(1, COEFFICIENTS_AT_ONCE // (width + 1))
    seconds = dict.fromkeys(limits, 0.0)
    out = {(*setting, limit): LinearModel(np.zeros((categories, width)), np.zeros(categories)) for setting in settings for limit in limits}
    for start in range(0, len(every), at_once):
        models = every[start:start + at_once]
        found, took = _fit_together(parts, n, mean, inverse, models, limits)
        for limit in limits:
            seconds[limit] += took[limit]
            for (category, reg, standard), x in zip(models, found[limit]):
                model, own = out[reg, standard, limit], x[:-1] * (inverse if standard else inverse > 0)
                model.coefficients[category], model.intercepts[category] = own, x[-1] - own @ mean
    return out, seconds


def _fit_together(parts: RDD, n: int, mean: np.ndarray, inverse: np.ndarray, models: list[tuple],
                  limits: Sequence[int]) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    context = parts.context
    target = np.array([c for c, *_ in models])
    penalty = np.array([[reg] for _, reg, _ in models])
    scale = np.array([inverse if standard else inverse > 0 for *_, standard in models], dtype=float)  # constant features have no part
    descent, started, seconds = Descent(len(models), len(mean) + 1, limits), time.monotonic(), {}
    while descent.active.any():
        live = np.flatnonzero(descent.active)
        x = descent.trial[live]
        coefficients = x[:, :-1] * scale[live]
        sent = context.broadcast((np.ascontiguousarray(coefficients.T), x[:, -1] - coefficients @ mean, target[live]))

        def summed(own: Iterable[Chunk]) -> tuple:
            weights, offsets, category = sent.value
            loss, pulls, gradient = np.zeros(len(offsets)), np.zeros(len(offsets)), np.zeros(weights.shape)
            for chunk in own:
                labels, own = np.unique(chunk.labels, return_inverse=True)
                side = np.where(labels[:, None] == category, -1.0, 1.0).take(own, axis=0)
                short = np.maximum(1 + side * chunk.margins(weights, offsets), 0)
                pull = side * (short > 0)
                loss += chunk.counts @ short
                pulls += chunk.counts @ pull
                chunk.by_feature.add(pull, gradient)
            return loss, pulls, gradient

        loss, pull, gradient = _total(parts, coefficients.size, summed)
        gradient = gradient.T
        sent.destroy()
        value, slope = np.full(len(models), np.inf), np.zeros(descent.x.shape)
        value[live] = loss / n + 0.5 * (penalty[live] * x[:, :-1] ** 2).sum(axis=1)
        slope[live, :-1] = (gradient - pull[:, None] * mean) * scale[live] / n + penalty[live] * x[:, :-1]
        slope[live, -1] = pull / n
        descent.advance(value, slope)
        for limit in limits:
            if limit not in seconds and not (descent.active & (descent.steps < limit)).any():
                seconds[limit] = time.monotonic() - started
    return descent.reached, seconds


def confusion(parts: RDD, model: LinearModel) -> np.ndarray:
    """Rows per true and predicted label; the last row counts those of unknown categories."""
    size = len(model.intercepts)
    sent = parts.context.broadcast(model)

    def summed(own: Iterable[Chunk]) -> tuple:
        weights, counts = np.ascontiguousarray(sent.value.coefficients.T), np.zeros((size + 1) * size, int)
        for chunk in own:
            margins = chunk.margins(weights, sent.value.intercepts)
            true = np.where(chunk.labels < 0, size, chunk.labels)
            counts += np.bincount(true * size + margins.argmax(axis=1), chunk.counts, len(counts)).astype(int)
        return (counts,)

    (counts,) = _total(parts, size * (size + 1), summed)
    sent.destroy()
    return counts.reshape(size + 1, size)


def weighted_f1(counts: np.ndarray) -> float | None:
    """Support-weighted F1 of a table of :func:`confusion`; None without rows."""
    if not counts.sum():
        return None
    size = counts.shape[1]
    support, predicted = counts.sum(axis=1)[:size], counts.sum(axis=0)
    f1 = 2 * np.diag(counts) / np.maximum(support + predicted, 1)
    return float((support * f1).sum() / counts.sum())
