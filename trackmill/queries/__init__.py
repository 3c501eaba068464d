"""Predefined queries over a directory containing the four catalogue tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
an ``output`` directory, which defaults to a new directory in shared storage.

Each query module has a matching ``*_sql`` module with the equivalent DuckDB SQL. The tests
check that both return the same results.
"""
