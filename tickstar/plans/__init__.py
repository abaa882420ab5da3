"""Entry points that connect batch jobs and reports to storage.

Functions that take ``(spark, data_dir)`` read each input table from ``<data_dir>/<table>.parquet``.
Those that write output do so under ``work_dir`` (by default a new directory under ``spark.checkpoint.dir``),
then read it back and return it.
"""
