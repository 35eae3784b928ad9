"""Predefined queries: functions of ``(spark, data_dir)`` over a folder of Parquet tables.

Each query runs library operators with the standard settings. Queries never modify ``data_dir``; those that
need to write use a working copy under the shared scratch folder. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use to compute the expected results.
"""
