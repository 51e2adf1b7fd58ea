"""Reference implementations that compute each query's expected rows in plain Python, without library code.

Module and function names mirror those in `shelfloom.queries`. Rows are dicts and may contain keys
beyond the query's output columns.
"""
