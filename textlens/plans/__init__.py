"""End-to-end jobs over a folder of review tables.

Each public job function takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that save models, reports or logs write them under the
folder named by ``spark.checkpoint.dir``.
"""
