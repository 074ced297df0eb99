"""End-to-end jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each load job writes to its own warehouse in the shared work directory and returns the data read
back from it. Each module has a companion ``*_sql`` module with equivalent DuckDB queries, which
the tests use for expected results.
"""
