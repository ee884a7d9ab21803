"""textlens: labelled-text analytics on Spark.

Term statistics, per-category chi-square term ranking, TF-IDF features,
chi-square feature selection and multiclass linear-SVM classification of
review text, written as Spark DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
