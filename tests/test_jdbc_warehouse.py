"""Tests for the JDBC warehouse, using an embedded Derby database."""

from contextlib import closing
from datetime import date, timedelta

import pytest

from longshore import open_warehouse


def test_commit_statements_use_query_timeout(spark, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path};create=true"
    with closing(
        open_warehouse(spark, url, timeout=timedelta(seconds=7))._open()
    ) as connection:
        assert connection._statement.getQueryTimeout() == 7
