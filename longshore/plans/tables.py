"""Jobs that define tables and storage layouts, then load data to demonstrate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.database_sql import create_table_sql, to_warehouse_type
from longshore.errors import ConstraintError
from longshore.frames import aggregate_to_rows, create_report_df
from longshore.layout import PARTITION_NAME, Layout, calendar_ranges
from longshore.loading.ranges import (
    find_months_to_split,
    overwrite_range_partition,
    split_default_partition,
)
from longshore.names import TableName
from longshore.operators.conform import with_defaults
from longshore.operators.segments import SEGMENT_ID
from longshore.plans.common import (
    PLANNED_SEGMENTS,
    STORED_SEGMENTS,
    amount_total,
    control_totals,
    union_with_labels,
    create_warehouse,
    row_count,
    split_at_extract,
    create_warehouse_with_empty_table,
    create_warehouse_with_rows,
)
from longshore.sources.tables import read_table
from longshore.table_rules import TableRules
from longshore.warehouses.base import bulk_append
from longshore.warehouses.parquet import BUCKET_NO

_MONTHLY_LAYOUT = Layout(
    partition_by="posted_at",
    ranges=calendar_ranges([date(2025, month, 1) for month in range(1, 8)], "p%Y_%m"),
)


def create_table_from_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load an all-types table with two type overrides; a repeated create is a no-op.

    The equivalent database DDL is saved next to the table. Returns each column's warehouse type and
    non-null count.
    """
    source_df = read_table(spark, data_dir, "typed_rows")
    overrides = {"c_short": "INTEGER", "c_decimal": "NUMERIC(18,4)"}
    warehouse = create_warehouse(spark)
    ddl = create_table_sql("typed_rows", source_df.schema, column_types=overrides)
    (warehouse.root / "typed_rows.sql").write_text(ddl)
    warehouse.create_table("typed_rows", source_df.schema, column_types=overrides)
    warehouse.append(source_df, "typed_rows")
    warehouse.create_table("typed_rows", source_df.schema)

    loaded_df = warehouse.read("typed_rows")
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(to_warehouse_type(field.dataType)).alias("ddl_type"),
            F.count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(loaded_df.schema, start=1)
    )
    return aggregate_to_rows(loaded_df, column_stats)


def create_table_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone a table's definition and load the clone with rows that rely on a column default."""
    columns = ["account_id", "account_name", "branch"]
    accounts_df = read_table(spark, data_dir, "accounts").select(columns)
    updates_df = read_table(spark, data_dir, "account_updates").select(
        "account_name", "account_id"
    )
    warehouse = create_warehouse(spark)
    warehouse.create_table(
        "original", with_defaults(accounts_df.schema, branch="'unassigned'")
    )
    warehouse.append(accounts_df, "original")
    warehouse.create_table_like("clone", "original")
    warehouse.append(updates_df, "clone")
    return union_with_labels(
        {name: warehouse.read(name) for name in ("original", "clone")}
    )


def constrained_clone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone a table with its constraints and report the outcomes of valid and invalid loads."""
    accounts_df = read_table(spark, data_dir, "accounts")
    schema = accounts_df.select(
        "account_id", "account_name", "parent_id", "branch"
    ).schema
    rules = TableRules(
        "account_id", "account_name", ['"parent_id" <> "account_id"'], ["parent_id"]
    )
    warehouse = create_warehouse(spark)
    schema_with_defaults = with_defaults(schema, branch="'unassigned'")
    warehouse.create_table("original", schema_with_defaults, Layout(rules=rules))
    warehouse.create_table_like("clone", "original")

    source_df = accounts_df.select("account_id", "account_name", "parent_id")
    named_df = source_df.filter(F.col("account_name").isNotNull())
    valid_df = named_df.filter(~F.col("parent_id").eqNullSafe(F.col("account_id")))
    null_name_df = source_df.filter(F.col("account_name").isNull())
    loads = {
        "nameless": null_name_df,
        "named": named_df,
        "valid": valid_df,
        "again": valid_df,
    }
    report = []
    for name, df in loads.items():
        try:
            outcome = "loaded" if warehouse.load(df, "clone").rows_loaded else "empty"
        except ConstraintError as error:
            outcome = error.kind
        has_default = F.col("branch") == "unassigned"
        totals_df = warehouse.read("clone").agg(row_count(), F.count_if(has_default))
        report.append((name, df.count(), outcome, *totals_df.first()))
    report_schema = """
        load_name string, rows_offered long, outcome string, clone_rows long, defaulted_rows long
    """
    return create_report_df(spark, report, report_schema)


def drop_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a table with a new schema, leaving a same-named table in another namespace intact."""
    stored_df = read_table(spark, data_dir, "stored_postings")
    tables = [TableName(namespace, "postings") for namespace in ("public", "archive")]
    warehouse = create_warehouse(spark)
    for table in tables:
        bulk_append(stored_df, warehouse, table.name, table.namespace)
    report = []

    def record_table_states(phase: str) -> None:
        for table in tables:
            if warehouse.table_exists(table):
                df = warehouse.read(table)
                state = (True, len(df.columns), *control_totals(df))
            else:
                state = (False, 0, 0, 0)
            report.append((phase, table.namespace, *state))

    record_table_states("before")
    warehouse.drop_table("postings")
    warehouse.drop_table("postings")
    record_table_states("dropped")
    bulk_append(read_table(spark, data_dir, "postings"), warehouse, "postings")
    record_table_states("reloaded")
    report_schema = """
        phase string, namespace_name string, table_exists boolean, column_count int,
        row_count long, amount_total decimal(22,2)
    """
    return create_report_df(spark, report, report_schema)


def hash_distributed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append twice to a table bucketed by two columns and return each row's bucket number."""
    postings_df = read_table(spark, data_dir, "postings")
    warehouse = create_warehouse_with_empty_table(
        "postings", postings_df, Layout("account_id,branch", buckets=24)
    )
    for batch_df in split_at_extract(postings_df, first_new=4):
        warehouse.append(batch_df, "postings")
    return warehouse.read_placed("postings").select(
        "posting_id", "account_id", "branch", BUCKET_NO
    )


def append_only_columnar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches to a columnar table and return the table totals after each one.

    Each read is a snapshot of the loads committed so far; later loads never modify existing files.
    """
    postings_df = read_table(spark, data_dir, "postings")
    initial_df, remaining_df = split_at_extract(postings_df, first_new=3)
    warehouse = create_warehouse_with_empty_table(
        "postings", postings_df, Layout(append_only=True)
    )
    memo_bytes = F.coalesce(F.sum(F.octet_length("memo")), F.lit(0)).alias("memo_bytes")
    totals = {}
    for load_no, batch_df in enumerate(
        [initial_df, *split_at_extract(remaining_df, first_new=5)], start=1
    ):
        warehouse.append(batch_df, "postings")
        totals[load_no] = warehouse.read("postings").agg(
            row_count(), amount_total(), memo_bytes
        )
    return union_with_labels(totals, "load_no")


def range_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition postings by month, with a default partition for null or out-of-range timestamps."""
    postings_df = read_table(spark, data_dir, "postings")
    warehouse = create_warehouse_with_rows("postings", postings_df, _MONTHLY_LAYOUT)
    partitioned_df = warehouse.read_placed("postings")
    return partitioned_df.select(PARTITION_NAME, "posting_id", "posted_at", "amount")


def range_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the March partition of the stored postings with a corrected extract."""
    columns = ["posting_id", "account_id", "branch", "posted_at", "amount", "memo"]
    stored_df = read_table(spark, data_dir, "stored_postings").select(columns)
    warehouse = create_warehouse_with_rows(
        "postings", stored_df.withColumn("reloaded", F.lit(False)), _MONTHLY_LAYOUT
    )
    march_df = read_table(spark, data_dir, "postings").filter(
        "posted_at >= TIMESTAMP_NTZ '2025-03-01' AND posted_at < TIMESTAMP_NTZ '2025-04-01'"
    )
    extract_df = march_df.select(*columns, F.lit(True).alias("reloaded"))
    overwrite_range_partition(extract_df, warehouse, "postings", "p2025_03")
    return warehouse.read_placed("postings").select(PARTITION_NAME, *extract_df.columns)


def default_partition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split high-volume months out of the default partition, then load the remaining rows."""
    initial_df, new_df = split_at_extract(
        read_table(spark, data_dir, "postings"), first_new=5
    )
    warehouse = create_warehouse_with_rows(
        "postings", initial_df, Layout(partition_by="posted_at")
    )
    split_default_partition(
        warehouse,
        "postings",
        find_months_to_split(warehouse, "postings", min_share=0.01),
    )
    warehouse.load(new_df, "postings")
    partitioned_df = warehouse.read_placed("postings")
    return partitioned_df.select(
        PARTITION_NAME, "posting_id", "posted_at", "amount", "extract_no"
    )


def range_segment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by year, distribute by customer, and summarize by partition and segment."""
    layout = Layout(
        distributed_by="o_custkey",
        segments=STORED_SEGMENTS,
        append_only=True,
        partition_by="o_orderdate",
        ranges=calendar_ranges([date(year, 1, 1) for year in range(1995, 2002)], "p%Y"),
    )
    warehouse = create_warehouse_with_rows(
        "orders", read_table(spark, data_dir, "orders"), layout
    )
    grouped = warehouse.read_placed("orders").groupBy(PARTITION_NAME, SEGMENT_ID)
    key = F.col("o_orderkey")
    return grouped.agg(
        row_count(), F.min(key).alias("first_key"), F.max(key).alias("last_key")
    )


def colocated_join_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-locate accounts and postings by distribution key and total each account in its segment.

    Postings are aggregated before the join, reducing each hot key to a single row.
    """
    dfs = {name: read_table(spark, data_dir, name) for name in ("accounts", "postings")}
    warehouse = create_warehouse(spark)
    for name, df in dfs.items():
        warehouse.create_table(
            name, df.schema, Layout("account_id", segments=PLANNED_SEGMENTS)
        )
    warehouse.load_together(dfs)

    join_keys = ["account_id", SEGMENT_ID]
    totals_df = (
        warehouse.read_placed("postings")
        .groupBy(join_keys)
        .agg(row_count(), amount_total())
    )
    joined_df = warehouse.read_placed("accounts").join(totals_df, join_keys, "left")
    return joined_df.select(
        *join_keys,
        F.coalesce("row_count", F.lit(0)).alias("posting_count"),
        F.coalesce("amount_total", F.lit(0)).alias("amount_total"),
    )
