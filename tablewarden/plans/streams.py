"""Streaming jobs over a warehouse folder, run until the arrived files are done.

Outputs and checkpoints go to fresh folders under the shared scratch area;
each function returns the final result as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.session import workspace
from tablewarden.streaming import monitors, queries
from tablewarden.streaming.ingest import ingest_facts_to_end
from tablewarden.streaming.sinks import run_to_end


def _dirs(spark, name):
    base = workspace(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_fact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _dirs(spark, "fact_ingest")
    return ingest_facts_to_end(spark, folder, out, ck, "finance_facts*.parquet")


def streaming_row_group_health(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _dirs(spark, "row_group_health")
    run_to_end(monitors.row_group_health_stream(spark, folder, out, ck))
    return monitors.current_health(spark, out).select(
        "object_id", "partition", "row_count", "row_group_count", "deleted_row_count",
        "open_row_count", "compressed_rowgroup_count", "fragmentation_density")


def streaming_request_monitor(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _dirs(spark, "request_monitor")
    run_to_end(monitors.request_monitor_stream(spark, folder, out, ck))
    return monitors.window_counts(spark, out)


def streaming_command_status(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _dirs(spark, "command_status")
    run_to_end(monitors.command_status_stream(spark, folder, out, ck))
    return monitors.command_status(spark, out)


def streaming_running_queries(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _dirs(spark, "running_queries")
    run_to_end(queries.running_queries_stream(spark, folder, out, ck))
    return queries.running_queries(spark, out)
