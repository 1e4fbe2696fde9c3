"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each ``_sql`` module reimplements the queries of its corresponding Spark module in plain DuckDB SQL,
which the tests use as a reference for the Spark results.
"""
