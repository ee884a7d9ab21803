"""A vocabulary estimator with a deterministic term order.

MLlib's ``CountVectorizer`` orders terms by count but leaves ties in
whatever order the partitions deliver them, so term indices can change
between runs. ``SortedVocabulary`` breaks ties by term and returns a stock
``CountVectorizerModel``, so fitted pipelines save and load without custom
code, and each fit inside cross-validation learns its own vocabulary.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.operators.features import DEFAULT_VOCABULARY_SIZE, most_frequent


class SortedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Vocabulary of the ``vocabSize`` most frequent terms, ties by term."""

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum number of terms kept",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "terms", outputCol: str = "tf",
                 vocabSize: int = DEFAULT_VOCABULARY_SIZE):
        super().__init__()
        self._setDefault(vocabSize=DEFAULT_VOCABULARY_SIZE)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        size = self.getOrDefault(self.vocabSize)
        totals = (dataset.select(F.explode(self.getInputCol()).alias("term"))
                  .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
        top = most_frequent(totals, size, count="n").collect()
        terms = [r["term"] for r in top] or [""]
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol())
