"""Predefined queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries only select tables and parameters; the logic is in the operators, models and plans they
call. Those that write data take an optional output folder, defaulting to a work folder that exists
for the application's lifetime. Catalog tables are persisted in Spark's warehouse instead.
"""
