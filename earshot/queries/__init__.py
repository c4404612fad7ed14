"""Predefined queries: functions that take ``(spark, folder)`` and read a folder of Parquet tables.

See ``sources.tables`` for the table definitions. Queries that write files or state use a new
folder under ``spark.checkpoint.dir`` unless ``output`` is provided.

Most modules have a companion ``*_sql`` module with equivalent DuckDB SQL. The library never runs
that SQL; the tests use it as a reference to validate query results.
"""
