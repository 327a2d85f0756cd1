"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Each query with an exactly specified result has a matching ``<NAME>_SQL`` constant: a reference
implementation in plain DuckDB SQL, not optimized for scale, that the tests compare it against.
Queries that write data use a new directory under ``spark.checkpoint.dir``.
"""
