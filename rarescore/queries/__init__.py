"""Predefined queries over a folder of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take an
``output`` folder, which must not exist yet and defaults to a new one in the shared scratch space.

Constants ending in ``_SQL`` are independent reference implementations in DuckDB SQL. The tests
compare each query's result against its reference.
"""
