"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

Queries that write output use a fresh scratch folder and return the written data. The ``*_SQL`` constants
are equivalent DuckDB queries, which the tests use as the reference for each query's results.
"""
