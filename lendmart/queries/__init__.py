"""Predefined queries over a directory containing one Parquet table per feed.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data do so in a new
scratch directory. The ``*_sql`` modules define equivalent DuckDB SQL, which the tests use as a reference.
"""
