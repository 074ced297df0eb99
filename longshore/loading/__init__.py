"""Warehouse table loading and maintenance: reject handling, JSON ingestion, incremental loads."""
