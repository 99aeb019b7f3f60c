"""Summaries, exit status, reading order and JSON documents of an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.timeparse import utc_text

SEVERITY_RANK = {"FAIL": 0, "WARN": 1, "OK": 2}


def _exit_code(fail, warn):
    return F.when(fail > 0, F.lit(3)).when(warn > 0, F.lit(2)).otherwise(F.lit(0)).cast("int")


def summary(findings: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per workspace: total, ok, warn, fail, environment and exit code (3 any FAIL, 2 any WARN, else 0)."""
    counts = findings.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "OK").alias("ok"),
        F.count_if(F.col("severity") == "WARN").alias("warn"),
        F.count_if(F.col("severity") == "FAIL").alias("fail"),
    )
    zero = F.lit(0).cast("long")
    return (workspaces.select("workspace_id", "dry_run").join(counts, "workspace_id", "left")
            .select("workspace_id",
                    F.coalesce("total", zero).alias("total"), F.coalesce("ok", zero).alias("ok"),
                    F.coalesce("warn", zero).alias("warn"), F.coalesce("fail", zero).alias("fail"),
                    F.when(F.col("dry_run"), "DRY-RUN").otherwise("REAL").alias("environment"))
            .withColumn("exit_code", _exit_code(F.col("fail"), F.col("warn"))))


def gate(summary_df: DataFrame) -> DataFrame:
    """One row: the worst exit code over workspaces (0 when there are none) and how many fail or warn."""
    return summary_df.agg(
        F.coalesce(F.max("exit_code"), F.lit(0)).cast("int").alias("exit_code"),
        F.count(F.lit(1)).alias("workspaces"),
        F.count_if(F.col("exit_code") == 3).alias("failing"),
        F.count_if(F.col("exit_code") == 2).alias("warning"),
    )


def severity_rank():
    return (F.when(F.col("severity") == "FAIL", 0).when(F.col("severity") == "WARN", 1).otherwise(2))


def by_severity(findings: DataFrame) -> DataFrame:
    """Findings ranked within each workspace: FAIL, WARN, OK, then check order, then emission order."""
    w = Window.partitionBy("workspace_id").orderBy(severity_rank(), "check_order", "emit_order")
    return findings.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "workspace_id", "rank", "check_name", "severity")


def fleet_overview(findings: DataFrame) -> DataFrame:
    """Per check: workspaces OK, WARN and FAIL, and the failing share."""
    return (findings.groupBy("check_name").agg(
        F.countDistinct(F.when(F.col("severity") == "OK", F.col("workspace_id"))).alias("ok"),
        F.countDistinct(F.when(F.col("severity") == "WARN", F.col("workspace_id"))).alias("warn"),
        F.countDistinct(F.when(F.col("severity") == "FAIL", F.col("workspace_id"))).alias("fail"),
    ).withColumn("fail_share", F.col("fail") / (F.col("ok") + F.col("warn") + F.col("fail"))))


def report_documents(findings: DataFrame, summary_df: DataFrame, now=None) -> DataFrame:
    """One JSON report per workspace: workspace_id, timestamp, environment, dry_run, findings, summary."""
    stamp = utc_text(now if now is not None else F.current_timestamp())
    items = findings.groupBy("workspace_id").agg(F.sort_array(F.collect_list(F.struct(
        "check_order", "emit_order", "check_name", "severity", "message", "details"))).alias("_items"))
    body = F.struct(
        F.col("workspace_id"),
        stamp.alias("timestamp"),
        F.col("environment"),
        (F.col("environment") == "DRY-RUN").alias("dry_run"),
        F.transform(F.coalesce(F.col("_items"), F.array()), lambda x: F.struct(
            x["check_name"].alias("check_name"), x["severity"].alias("severity"),
            x["message"].alias("message"), F.parse_json(x["details"]).alias("details"))).alias("findings"),
        F.struct("total", "ok", "warn", "fail").alias("summary"),
    )
    return (summary_df.join(items, "workspace_id", "left")
            .select("workspace_id", F.to_json(body).alias("document")))
