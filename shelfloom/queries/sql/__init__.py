"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

Each query constant is named after its Spark counterpart in the matching module of the parent package.
The SQL favors readability over scalability. Tests use it to validate the Spark results; no job runs it.
"""
