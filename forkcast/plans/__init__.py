"""Batch queries over the site's tables.

Each query takes a SparkSession and the raw data directory, and returns a DataFrame. Queries that
write tables also take an ``output_dir``, which defaults to a new path under the shared checkpoint
directory.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding PySpark module.
The SQL is written for clarity rather than speed, and the tests validate the queries against it.
"""
