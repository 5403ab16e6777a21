"""Predefined queries over a directory of the standard tables, each taking (spark, data_dir).

A query binds an operator or a job to its input tables and settings. Queries that write output use
a fresh scratch warehouse, so they are safe to rerun. Each query module has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
