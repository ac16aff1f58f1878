"""Predefined queries and jobs that wire sources, operators and sinks together.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that publish
output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB
SQL, which the tests use as a reference implementation.
"""
