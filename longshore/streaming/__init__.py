"""Micro-batch ingestion with commits that are idempotent across replays and restarts."""
