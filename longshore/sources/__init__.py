"""Readers for Parquet tables, COPY text and message topics."""
