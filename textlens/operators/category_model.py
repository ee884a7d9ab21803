"""A trained category classifier as a table of terms, and what it predicts.

The model is one row per term it knows: its IDF weight and a coefficient for
each category. Up to a bounded size it goes to the reviews, and each one is
scored where it lies. The terms of a larger model are joined with the reviews'.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import with_term_counts
from textlens.operators.features import counting_model
from textlens.operators.linear_svm import LinearModel

# A table of terms up to this size goes to every executor; a larger one is joined by term.
BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class CategoryModel:
    """``terms``: ``(term, idf, coefficients)``. ``categories``: names by label. ``norm``: 1, 2, or None for plain TF-IDF."""

    terms: DataFrame
    categories: list[str]
    intercepts: list[float]
    norm: int | None
    size: int

    @classmethod
    def of(cls, spark: SparkSession, terms: Sequence[str], idf: Sequence[float], categories: Sequence[str], norm: int | None,
           linear: LinearModel) -> CategoryModel:
        flat = pa.array(np.ascontiguousarray(linear.coefficients.T, dtype=float).reshape(-1))
        each = pa.ListArray.from_arrays(pa.array(np.arange(len(terms) + 1) * len(categories), pa.int32()), flat)
        columns = {"term": pa.array(list(terms), pa.string()), "idf": pa.array(idf, pa.float64()), "coefficients": each}
        table = spark.createDataFrame(pa.table(columns), "term string, idf double, coefficients array<double>")
        return cls(table, list(categories), linear.intercepts.tolist(), norm, len(terms))

    def save(self, path: str) -> dict:
        """Write the terms to ``path``; with the returned facts, :meth:`load` reads the model back."""
        self.terms.write.parquet(path)
        return {"path": path, "categories": self.categories, "intercepts": self.intercepts, "norm": self.norm, "size": self.size}

    @classmethod
    def load(cls, spark: SparkSession, facts: dict) -> CategoryModel:
        terms = spark.read.schema("term string, idf double, coefficients array<double>").parquet(facts["path"])
        return cls(terms, facts["categories"], facts["intercepts"], facts["norm"], facts["size"])

    def term_values(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One row per known term of each of ``rows``: ``(row, *keys, term, value, coefficients)``.

        ``value`` is the TF-IDF weight before normalisation. Rows without a
        known term keep one row with nulls. ``row`` tells rows apart within one
        result.
        """
        counted = with_term_counts(rows.select(*keys, "terms") if "terms" not in keys else rows.select(*keys))
        numbered = counted.withColumn("row", F.monotonically_increasing_id())  # before terms get rows of their own
        entries = numbered.select("row", *keys, F.explode_outer("term_counts").alias("entry"))
        entries = entries.select("row", *keys, F.col("entry.term").alias("term"), F.col("entry.n").alias("n"))
        known = self.terms.select(F.col("term").alias("known"), "idf", "coefficients")
        return (entries.join(F.broadcast(known) if self._small else known, F.col("term") == F.col("known"), "left")
                .select("row", *keys, F.col("known").alias("term"), (F.col("n") * F.col("idf")).alias("value"), "coefficients"))

    @property
    def _small(self) -> bool:
        return self.size * (60 + 8 * len(self.categories)) <= BROADCAST_BYTES

    @cached_property
    def _scorer(self) -> tuple:
        """The vectoriser of the known terms, and a function from its vectors to norms and margins."""
        known = self.terms.toPandas()
        idf, intercepts, norm = known["idf"].to_numpy(float), np.array(self.intercepts, float), self.norm
        coefficients = np.array(known["coefficients"].tolist(), float).reshape(len(known), len(intercepts))

        @F.pandas_udf("length double, margins array<double>")
        def scored(indices: pd.Series, counts: pd.Series) -> pd.DataFrame:
            n = len(indices)
            row, term = np.repeat(np.arange(n), indices.map(len)), np.concatenate([*indices, []]).astype(np.int64)
            value = np.concatenate([*counts, []]) * idf[term] if len(term) else np.zeros(0)
            length = np.ones(n) if norm is None else np.bincount(row, np.abs(value) ** norm, n) ** (1 / norm)
            sums = np.stack([np.bincount(row, value * own[term], n) for own in coefficients.T] or [np.zeros(n)], axis=1)
            margins = np.divide(sums, length[:, None], out=np.zeros(sums.shape), where=length[:, None] > 0)[:, :len(intercepts)] + intercepts
            return pd.DataFrame({"length": length, "margins": list(margins)})

        return counting_model(known["term"].tolist(), "_terms", "_counts"), scored

    def margins(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``(*keys, length, margins)``: each category's margin for rows with ``terms``, and the vector's norm."""
        if not self._small:
            sums = self.term_values(rows, keys).groupBy("row", *keys).agg(*self._sums())
            return sums.select(*keys, "length", self._margins().alias("margins"))
        vectoriser, scored = self._scorer
        terms = F.coalesce("terms", F.array().cast("array<string>")).alias("_terms")
        counts = F.unwrap_udt("_counts")
        found = vectoriser.transform(rows.select(*keys, terms)).select(*keys, scored(counts["indices"], counts["values"]).alias("_found"))
        return found.select(*keys, "_found.length", "_found.margins")

    def _sums(self) -> list[Column]:
        """Aggregates over a row's terms: the norm of its vector, and value times coefficient for each category."""
        length = {None: F.max(F.lit(1.0)), 1: F.sum(F.abs("value")), 2: F.sqrt(F.sum(F.col("value") ** 2))}[self.norm]
        return [length.alias("length")] + [F.sum(F.col("value") * F.get("coefficients", F.lit(c))).alias(f"sum{c}")
                                           for c in range(len(self.categories))]

    def _margins(self) -> Column:
        return F.array(*[F.lit(b) + F.coalesce(F.when(F.col("length") > 0, F.col(f"sum{c}") / F.col("length")), F.lit(0.0))
                         for c, b in enumerate(self.intercepts)])

    def predict(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``(*keys, prediction, predicted_category)``, one row for each of ``rows``, which have ``terms``.

        The largest margin wins, in ties that of the more frequent category.
        """
        return self._decided(self.margins(rows, keys)).select(*keys, "prediction", "predicted_category")

    def compare(self, rows: DataFrame, keys: Sequence[str], category: str = "category") -> DataFrame:
        """``(*keys, predicted_category, margin_gap)``: how far the largest margin is above that of the row's own category.

        The gap is null for categories that the model doesn't know.
        """
        own = F.array_position(F.array(*[F.lit(c) for c in self.categories]), F.col(category)).cast("int")
        gap = F.array_max("margins") - F.get("margins", own - 1)
        return self._decided(self.margins(rows, keys)).select(*keys, "predicted_category", gap.alias("margin_gap"))

    def _decided(self, margins: DataFrame) -> DataFrame:
        best = F.array_max(F.transform("margins", lambda m, i: F.struct(m.alias("margin"), (-i).alias("label"))))
        label = (-best["label"]).cast("int")
        names = F.array(*[F.lit(c) for c in self.categories])
        return margins.withColumn("prediction", label.cast("double")).withColumn("predicted_category", F.element_at(names, label + 1))

    def explain_errors(self, rows: DataFrame, keys: Sequence[str], category: str = "category") -> DataFrame:
        """For each of ``rows`` with a wrong prediction, how far each known term pulls towards it.

        Returns ``(*keys, predicted_category, margin_gap, term, pull)``. Pulls add
        up to the gap between the two margins, less the difference of their
        intercepts. Rows of a category that the model doesn't know are left out.
        """
        label = F.array_position(F.array(*[F.lit(c) for c in self.categories]), F.col(category)).cast("int")
        found = self._decided(self.margins(rows.where(label > 0), list(dict.fromkeys([*keys, category, "terms"])))).withColumn("own", label)
        missed = found.where((F.col("prediction") + 1 != F.col("own")) & (F.col("length") > 0))
        facts = ["prediction", "predicted_category", "own", "length", "margins"]
        wrong = self.term_values(missed, [*keys, *facts]).where(F.col("term").isNotNull())
        other = F.col("prediction").cast("int") + 1

        def lead(values: str) -> Column:
            return F.element_at(values, other) - F.element_at(values, F.col("own"))

        return wrong.select(*keys, "predicted_category", lead("margins").alias("margin_gap"), "term",
                            (F.col("value") / F.col("length") * lead("coefficients")).alias("pull"))
