"""Batch jobs. Each job function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``. The DataFrame-level
transforms the jobs are made of are exported next to them for reuse on other
inputs and on streams.
"""
