"""Predefined queries that run the library's jobs against a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. The directory is
treated as read-only: jobs that write use a scratch warehouse. Each ``_SQL`` constant is an
independent DuckDB reference implementation of the preceding query, used to verify it in tests.
"""
