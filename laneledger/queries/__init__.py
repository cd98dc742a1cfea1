"""Predefined queries over a folder of feed tables, using the default rules.

Each query takes a session and the folder, which contains Parquet tables
(`sources.tables.FeedTables`) or loaded exports (`plans.loading.FeedStore`), and returns a
DataFrame. Queries that also save tables take an `output` folder, which defaults to a new folder in
the session's shared storage.

Each `*_SQL` constant is a DuckDB reference implementation of the query above it, over views named
after the tables. It shares no logic with the Spark code, and the tests require both to return the
same rows.
"""
