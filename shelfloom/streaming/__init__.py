"""Incremental jobs. Each run processes the available input, updates its tables and exits.

Spark replays a micro-batch if a run stops before committing it. Every write here is therefore
idempotent: either an insert-if-absent or an upsert by key.
"""
