"""Factory that selects a warehouse implementation from a URL or path."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import SparkSession

from longshore.names import DEFAULT_NAMESPACE
from longshore.session import get_settings_by_prefix
from longshore.sinks.copy_connection import DEFAULT_TIMEOUT
from longshore.warehouses.base import Warehouse
from longshore.warehouses.database import DatabaseWarehouse, psycopg_connections
from longshore.warehouses.jdbc import JdbcWarehouse
from longshore.warehouses.parquet import ParquetWarehouse

# Session settings under this prefix, such as user and password, become connection options.
CONNECTION_SETTINGS_PREFIX = "spark.longshore.connection."


def open_warehouse(
    spark: SparkSession,
    url: str,
    namespace: str = DEFAULT_NAMESPACE,
    timeout: timedelta = DEFAULT_TIMEOUT,
    max_connections: int | None = None,
) -> Warehouse:
    """Open a warehouse using COPY for ``postgresql://``, inserts for ``jdbc:``, or Parquet for a path.

    ``timeout`` applies per partition attempt for COPY and per statement for JDBC. Without
    ``max_connections``, a load opens one connection per concurrently running task.
    """
    options = get_settings_by_prefix(spark, CONNECTION_SETTINGS_PREFIX)
    if url.startswith(("postgresql://", "postgres://")):
        connection_factory = psycopg_connections(url, **options)
        return DatabaseWarehouse(
            spark, connection_factory, namespace, timeout, max_connections
        )
    if url.startswith("jdbc:"):
        options.setdefault("queryTimeout", str(math.ceil(timeout.total_seconds())))
        if max_connections:
            options["numPartitions"] = str(max_connections)
        return JdbcWarehouse(spark, url, namespace, **options)
    return ParquetWarehouse(spark, url, namespace)
