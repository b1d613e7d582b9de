"""Expose each job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that need to persist data write
to a new directory under ``spark.checkpoint.dir`` and return the result read back from it.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
