"""Readers for the operational tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader declares the table's schema instead of inferring it, so a
drifting producer fails loudly and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

USAGE_METADATA = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("custom_tags", T.MapType(T.StringType(), T.StringType())),
])

BILLING_USAGE_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("workspace_id", T.LongType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("usage_type", T.StringType()),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_quantity", T.DoubleType()),
    T.StructField("usage_metadata", USAGE_METADATA),
])

JOB_RUNS_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_state", T.StringType()),
    T.StructField("result_state", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
])

WORKSPACES_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.LongType()),
    T.StructField("workspace_name", T.StringType()),
    T.StructField("cloud_region", T.StringType()),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

INVENTORY_EXPORTS_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CLUSTER_HISTORY_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("workspace_id", T.LongType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change", T.StringType()),
    T.StructField("node_type_id", T.StringType()),
    T.StructField("spark_version", T.StringType()),
    T.StructField("num_workers", T.IntegerType()),
    T.StructField("autoscale_min_workers", T.IntegerType()),
    T.StructField("autoscale_max_workers", T.IntegerType()),
    T.StructField("autotermination_minutes", T.IntegerType()),
])

JOB_CLUSTER_HOURS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("workspace_id", T.LongType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("usage_quantity", T.DoubleType()),
])

SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "billing_usage": BILLING_USAGE_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "workspaces": WORKSPACES_SCHEMA,
    "inventory_exports": INVENTORY_EXPORTS_SCHEMA,
    "cluster_history": CLUSTER_HISTORY_SCHEMA,
    "job_cluster_hours": JOB_CLUSTER_HOURS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def billing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_usage")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workspaces")


def inventory_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_exports")


def cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_history")


def job_cluster_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_cluster_hours")
