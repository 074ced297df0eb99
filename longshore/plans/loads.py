"""Standard load jobs: direct, staged, multi-table and validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import create_report_df
from longshore.loading.quarantine import load_with_quarantine, read_rejects
from longshore.operators.conform import (
    FAILED_COLUMN,
    ORIGINAL,
    conform,
    conform_and_validate,
    with_defaults,
)
from longshore.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    validate_constraints,
)
from longshore.operators.load_waves import READY, assign_waves
from longshore.operators.screening import REASON
from longshore.operators.skew import lookup_join, split_skewed_partitions
from longshore.plans.common import (
    union_with_labels,
    create_warehouse,
    row_count,
    split_at_extract,
    create_warehouse_with_empty_table,
    create_warehouse_with_rows,
)
from longshore.sources.tables import read_table
from longshore.warehouses.base import bulk_append


def events_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and commit all events, then return the loaded row count and total per event type.

    Values are summed as exact decimals, so the totals don't depend on the order of the rows.
    """
    events = read_table(spark, data_dir, "events")
    warehouse = create_warehouse_with_empty_table("events", events)
    warehouse.stage(events, "events").commit()
    total = F.sum(F.col("value").try_cast("decimal(18,2)")).alias("total")
    return warehouse.read("events").groupBy("event_type").agg(row_count(), total)


def bulk_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table for the line items and append them directly; return the table."""
    warehouse = create_warehouse(spark)
    bulk_append(read_table(spark, data_dir, "lineitem"), warehouse, "lineitem")
    return warehouse.read("lineitem")


def staged_load_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest extracts to a live table through staging. The commit is idempotent."""
    existing_df, new_df = split_at_extract(
        read_table(spark, data_dir, "postings"), first_new=5
    )
    warehouse = create_warehouse_with_rows("postings", existing_df)
    load = warehouse.stage(new_df, "postings")
    load.commit()
    load.commit()
    return warehouse.read("postings")


def chain_commit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit accounts and their postings atomically, so that readers see both or neither."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("accounts", "postings")
    }
    warehouse = create_warehouse(spark)
    for name, df in tables.items():
        warehouse.create_table(name, df.schema)
    warehouse.load_together(tables)
    accounts, postings = warehouse.snapshot("accounts", "postings")
    return union_with_labels(
        {
            "accounts": accounts.select("account_id", "account_name"),
            "postings": postings.select("account_id", "posting_id", "amount"),
        }
    )


def order_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically publish a line item fact table and its monthly summary; return the summary.

    The summary is computed from the staged facts, so the joins run once and the tables match.
    """
    customers = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_mktsegment"
    )
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate"
    )
    enriched_orders = lookup_join(orders, customers, ["o_custkey"]).drop("o_custkey")
    facts = lookup_join(
        read_table(spark, data_dir, "lineitem"), enriched_orders, ["l_orderkey"]
    )

    warehouse = create_warehouse_with_empty_table("order_facts", facts)
    staged_facts = warehouse.stage(facts, "order_facts")
    month = F.trunc(F.col("o_orderdate").cast("date"), "month").alias("order_month")
    summary = (
        warehouse.read_staged(staged_facts)
        .groupBy(month, F.col("c_mktsegment").alias("market_segment"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_extendedprice").alias("price_total"),
        )
    )
    warehouse.create_table("order_months", summary.schema)
    warehouse.commit(staged_facts, warehouse.stage(summary, "order_months"))
    return warehouse.read("order_months")


def concurrent_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep three loads staged for one table concurrently; commit two and abort the third."""
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "account_id", "amount"
    )
    amount = F.col("amount")
    load_name = (
        F.when(amount > 0, "credits").when(amount < 0, "debits").otherwise("blanks")
    )
    labeled_df = postings.select(load_name.alias("load_name"), "*")
    warehouse = create_warehouse_with_empty_table("postings", labeled_df)
    credits, debits, blanks = (
        warehouse.stage(
            labeled_df.filter(F.col("load_name") == name), "postings", load_id=name
        )
        for name in ("credits", "debits", "blanks")
    )
    debits.commit()
    blanks.abort()
    credits.commit()
    return warehouse.read("postings")


def empty_load_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that an empty load records no commit and that empty partitions don't affect a load."""
    postings = read_table(spark, data_dir, "postings")
    has_null_key = F.col("account_id").isNull()
    loads = {
        "empty": postings.filter(F.lit(False)),
        # A union preserves the partitions of both inputs; the second input's are all empty.
        "sparse": postings.filter(has_null_key).union(
            postings.filter(F.col("posting_id").isNull())
        ),
        "rest": postings.filter(~has_null_key),
    }
    warehouse = create_warehouse_with_empty_table("postings", postings)
    report = []
    for name, df in loads.items():
        result = warehouse.load(df, "postings")
        counts_after = (
            warehouse.read("postings").count(),
            warehouse.ledger.commit_count(),
        )
        report.append((name, result.rows_sent, result.rows_loaded, *counts_after))
    schema = """
        load_name string, rows_sent long, rows_loaded long, target_rows long, commit_count long
    """
    return create_report_df(spark, report, schema)


def partition_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings from 200 partitions and save the sent and loaded row counts for each."""
    num_partitions = 200
    postings = read_table(spark, data_dir, "postings")
    partition_no = F.coalesce(
        F.pmod("account_id", F.lit(num_partitions)), F.lit(0)
    ).cast("int")
    balanced_df, source_partitions = split_skewed_partitions(
        postings, partition_no, num_partitions
    )
    warehouse = create_warehouse_with_empty_table("postings", postings)
    result = warehouse.append(balanced_df, "postings", per_partition=True)
    stats_rows = (
        (partition_id, stats.rows_sent, stats.rows_loaded, stats.task_seconds)
        for partition_id, stats in result.by_owner(source_partitions).items()
    )
    schema = "partition_no int, rows_sent long, rows_loaded long, task_seconds double"
    bulk_append(
        create_report_df(spark, stats_rows, schema), warehouse, "postings_load_stats"
    )
    return warehouse.read("postings_load_stats").drop("task_seconds")


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feed of string values into a typed table, quarantining rows that fail to cast.

    Returns the loaded rows, and the rejected ones with their first failing column.
    """
    ddl = """
        update_id bigint, account_id bigint, account_name string, credit_limit decimal(12,2),
        opened_on date, is_active boolean, tier string
    """
    warehouse = create_warehouse(spark)
    warehouse.create_table(
        "updates", with_defaults(StructType.fromDDL(ddl), tier="'basic'")
    )
    schema = warehouse.schema("updates")
    feed = read_table(spark, data_dir, "account_updates")
    load_with_quarantine(
        conform_and_validate(feed, schema, drop_unknown=True), warehouse, "updates"
    )

    loaded_df = warehouse.read("updates").withColumn(
        FAILED_COLUMN, F.lit(None).cast("string")
    )
    rejected_df = conform(read_rejects(warehouse, "updates"), schema, drop_unknown=True)
    return loaded_df.unionByName(rejected_df.drop(ORIGINAL))


def constraint_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all postings, publish those that meet the table's constraints, quarantine the rest."""
    postings = read_table(spark, data_dir, "postings")
    constraints = [
        NotNull("account_id", "null_account"),
        NotNull("amount", "null_amount"),
        ForeignKey(
            "account_id", read_table(spark, data_dir, "accounts"), "unknown_account"
        ),
        Unique("posting_id", "duplicate"),
    ]
    warehouse = create_warehouse_with_empty_table("postings", postings)
    raw_load = warehouse.stage(postings, "postings")
    try:
        validated_rows = validate_constraints(
            warehouse.read_staged(raw_load), constraints
        )
        load_with_quarantine(validated_rows, warehouse, "postings")
    finally:
        raw_load.abort()
    loaded_df = warehouse.read("postings").withColumn(REASON, F.lit("loaded"))
    results_df = loaded_df.unionByName(read_rejects(warehouse, "postings"))
    return results_df.select(
        "posting_id", "account_id", "amount", F.col(REASON).alias("verdict")
    )


def parent_first_load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts partitioned by load wave, parents first; reject orphans and cycles."""
    accounts = read_table(spark, data_dir, "accounts")
    waves = assign_waves(accounts, "account_id", "parent_id")
    joined_df = accounts.join(waves, "account_id")
    is_ready = F.col("status") == READY

    warehouse = create_warehouse(spark)
    ready_df = joined_df.filter(is_ready).select(*accounts.columns, "wave_no")
    writer = ready_df.hint("rebalance", "wave_no").write.partitionBy("wave_no")
    writer.parquet(f"{warehouse.root}/waves")
    invalid_df = joined_df.filter(~is_ready).select(
        *accounts.columns, F.col("status").alias(REASON)
    )
    bulk_append(invalid_df, warehouse, "accounts_rejects")
    return waves
