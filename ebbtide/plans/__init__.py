"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The queries apply the library's jobs and operators to the tables defined in ``tables`` and write their output
under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the
tests use as an independent reference implementation.
"""
