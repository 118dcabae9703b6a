"""Predefined jobs that run on a directory of Parquet extracts or a warehouse's landing tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that report on
a single year or month also take ``year`` or ``period``. Jobs that write tables use a new
warehouse under ``spark.checkpoint.dir`` and return the data read back from it.

If the result of a job ``name`` can be expressed in SQL, the adjacent ``NAME_SQL`` constant holds
the equivalent DuckDB query. The tests run both and compare the results.
"""
