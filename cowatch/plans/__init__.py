"""Predefined queries over a data directory, each a function of (spark, data_dir).

A data directory contains the tables in `cowatch.sources.tables.TABLE_SCHEMAS`. Queries write any
intermediate output under `spark.checkpoint.dir`; to choose the location, call the underlying job
directly. The `*_sql` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
