"""Predefined analytical queries over a landing directory. Each is a function of (spark, data_dir).

Queries that run a job use a temporary ``Desk`` and return the data the job wrote to it.

Where SQL can express it, a query is paired with a reference implementation in DuckDB SQL. The SQL
is written for clarity rather than scale, and the tests check that both give the same results.
"""
