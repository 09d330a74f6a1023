"""Batch jobs.

Each module provides DataFrame transformations, which hold the logic, and query entry points taking
``(spark, data_dir)``, which read the input tables from a directory and apply them. A sibling ``*_sql`` module
defines equivalent queries in DuckDB SQL, so that tests can verify the results against a second engine.
"""
