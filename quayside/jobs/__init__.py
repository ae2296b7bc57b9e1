"""Data jobs for a network of measuring stations, built on the rest of the library.

Functions named ``*_feed`` define a load from a given landing directory into a given table, for a
scheduler to run. Functions that take ``(spark, data_dir)`` read the network's archive, a directory
of Parquet tables. They either report on it or replay it through a feed to rebuild the feed's table.

Each ``*_sql`` module provides equivalent DuckDB queries that the tests use as a reference.
"""
