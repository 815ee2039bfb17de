"""Workload jobs over a warehouse folder: requests, query history, commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import commands as cmd
from tablewarden.operators import query_store as qs
from tablewarden.operators import requests as req
from tablewarden.operators import usage
from tablewarden.session import workspace
from tablewarden.sources import event_log
from tablewarden.sources.tables import read_table, table_path

AS_OF = "2024-04-01 00:00:00"


def _req(spark, folder):
    return (read_table(spark, folder, "exec_requests"),
            read_table(spark, folder, "user_sessions"),
            read_table(spark, folder, "request_steps"))


def step_operation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return req.step_operation_summary(read_table(spark, folder, "request_steps"))


def step_command_summary(spark: SparkSession, folder: str) -> DataFrame:
    return req.step_command_summary(read_table(spark, folder, "request_steps"))


def request_report(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_report(*_req(spark, folder))


def active_requests(spark: SparkSession, folder: str) -> DataFrame:
    return req.active_requests(*_req(spark, folder))


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    return req.recent_requests(*_req(spark, folder))


def active_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return req.active_tasks(read_table(spark, folder, "request_steps"))


def session_workload_summary(spark: SparkSession, folder: str) -> DataFrame:
    return req.session_workload_summary(read_table(spark, folder, "user_sessions"),
                                        read_table(spark, folder, "exec_requests"))


def hourly_request_load(spark: SparkSession, folder: str) -> DataFrame:
    return req.hourly_request_load(read_table(spark, folder, "exec_requests"))


def request_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_duration_quantiles(read_table(spark, folder, "exec_requests"))


def fingerprint_queries(spark: SparkSession, folder: str) -> DataFrame:
    return req.fingerprint_queries(read_table(spark, folder, "exec_requests"))


def slow_request_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return req.slow_request_outliers(read_table(spark, folder, "exec_requests"))


def _stats(spark, folder):
    return qs.plan_runtime_stats(read_table(spark, folder, "query_catalog"),
                                 read_table(spark, folder, "query_plans"),
                                 read_table(spark, folder, "plan_runtime"))


def plan_runtime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _stats(spark, folder)


def slowest_queries(spark: SparkSession, folder: str) -> DataFrame:
    return qs.slowest_queries(_stats(spark, folder), AS_OF)


def latest_queries(spark: SparkSession, folder: str) -> DataFrame:
    return qs.latest_queries(_stats(spark, folder))


def multi_plan_queries(spark: SparkSession, folder: str) -> DataFrame:
    return qs.multi_plan_queries(_stats(spark, folder), AS_OF)


def plan_counts(spark: SparkSession, folder: str) -> DataFrame:
    return qs.plan_counts(read_table(spark, folder, "query_catalog"),
                          read_table(spark, folder, "query_plans"))


def plans_for_query(spark: SparkSession, folder: str) -> DataFrame:
    return qs.plans_for_query(_stats(spark, folder))


def queries_for_object(spark: SparkSession, folder: str,
                       name: str = "dbo.refresh_mart") -> DataFrame:
    return qs.queries_for_object(_stats(spark, folder), name)


def plan_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return qs.plan_regressions(_stats(spark, folder))


def runtime_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    return qs.runtime_trend_daily(read_table(spark, folder, "plan_runtime"))


def _log(spark, folder):
    return read_table(spark, folder, "command_log")


def command_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Fold the command log into a command table (upsert by run and seq) and
    return it, latest start first."""
    table = table or workspace(spark, "command_table")
    stored = cmd.upsert_commands(spark, _log(spark, folder), table)
    return stored.select(*cmd.HISTORY_COLUMNS).orderBy(F.col("start_time").desc(), "run_id", "seq")


def interrupted_commands(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.interrupted_commands(_log(spark, folder))


def maintenance_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.maintenance_run_summary(cmd.with_status(cmd.fold_events(_log(spark, folder))))


def command_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.command_duration_quantiles(cmd.with_status(cmd.fold_events(_log(spark, folder))))


def predict_command_duration(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.predict_command_duration(_log(spark, folder))


def request_queue_wait(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_queue_wait(read_table(spark, folder, "exec_requests"))


def data_movement_share(spark: SparkSession, folder: str) -> DataFrame:
    return req.data_movement_share(read_table(spark, folder, "request_steps"))


def _event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "event_log")).select(
        F.col("log_dir").alias("app_id"), F.col("line").alias("value"))


def read_query_log(spark: SparkSession, folder: str) -> DataFrame:
    """The request report of the applications whose event-log lines are in ``event_log``."""
    log = event_log.query_log(_event_lines(spark, folder))
    return req.request_report(log.requests, log.sessions, log.steps)


def running_tasks_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that run now, with their query, from the event-log lines in ``event_log``."""
    return event_log.running_tasks(_event_lines(spark, folder))


def query_report_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, duration, task time, shuffles and spills of every query in ``event_log``."""
    return event_log.query_report(_event_lines(spark, folder))


def workload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Queries that got slower, faster, new or rare in the last week."""
    return req.workload_changes(read_table(spark, folder, "exec_requests"), AS_OF)


def stage_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Slowest and usual task, shuffled bytes and spills of every stage in ``event_log``."""
    return event_log.stage_skew(_event_lines(spark, folder))


def table_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.table_usage(*[read_table(spark, folder, name) for name in
                               ("table_catalog", "exec_requests", "user_sessions", "row_groups")])


def maintenance_effect(spark: SparkSession, folder: str) -> DataFrame:
    return usage.maintenance_effect(cmd.with_status(cmd.fold_events(_log(spark, folder))),
                                    read_table(spark, folder, "exec_requests"))


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return usage.peak_concurrency(read_table(spark, folder, "exec_requests"), AS_OF)
