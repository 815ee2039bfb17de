"""Declared schemas of the warehouse metadata tables and the fact table.

Reading with a declared schema keeps column types stable across exports and
lets the Parquet scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampType()

FINANCE_FACTS = _s(("account_key", L), ("scenario_key", I),
                   ("department_group_key", I), ("date_key", I),
                   ("organization_key", L), ("amount", DecimalType(18, 2)),
                   ("entry_date", DateType()), ("lineage_key", L))

FACT_COLUMNS = [f.name for f in FINANCE_FACTS.fields]

TABLE_CATALOG = _s(("object_id", L), ("schema_name", S), ("table_name", S),
                   ("table_type", S), ("distribution_type", S),
                   ("distribution_column", S), ("partition_column", S),
                   ("location", S), ("column_names", ArrayType(S)),
                   ("created_at", TS))

ROW_GROUPS = _s(("object_id", L), ("schema_name", S), ("table_name", S),
                ("partition", S), ("distribution_id", I), ("file", S),
                ("group_index", I), ("state", I), ("total_rows", L),
                ("deleted_rows", L), ("bytes", L), ("file_bytes", L),
                ("snapshot_time", TS))

RECORDED_COUNTS = _s(("object_id", L), ("schema_name", S), ("table_name", S),
                     ("partition", S), ("row_count", L), ("recorded_at", TS))

STAT_CATALOG = _s(("object_id", L), ("schema_name", S), ("table_name", S),
                  ("stat_id", I), ("stat_name", S), ("auto_created", BooleanType()),
                  ("user_created", BooleanType()), ("filter_definition", S),
                  ("last_updated", TS), ("column_names", ArrayType(S)))

USER_SESSIONS = _s(("session_id", S), ("login_name", S), ("app_name", S),
                   ("client_id", S), ("sql_spid", I), ("login_time", TS))

EXEC_REQUESTS = _s(("request_id", S), ("session_id", S), ("command", S),
                   ("submit_time", TS), ("start_time", TS), ("end_time", TS),
                   ("total_elapsed_time", L), ("status", S), ("resource_class", S))

TASK = _s(("distribution_id", I), ("task_id", L), ("status", S))

REQUEST_STEPS = _s(("request_id", S), ("step_index", I), ("operation_type", S),
                   ("location_type", S), ("total_elapsed_time", L),
                   ("row_count", L), ("command", S), ("status", S),
                   ("tasks", ArrayType(TASK)))

QUERY_CATALOG = _s(("query_id", L), ("query_text_id", L), ("query_sql_text", S),
                   ("object_name", S), ("count_compiles", L),
                   ("last_execution_time", TS))

QUERY_PLANS = _s(("plan_id", L), ("query_id", L), ("query_plan", S),
                 ("last_execution_time", TS))

PLAN_RUNTIME = _s(("runtime_stats_id", L), ("plan_id", L), ("interval_start", TS),
                  ("execution_type", S), ("count_executions", L),
                  ("avg_duration", DoubleType()), ("min_duration", L),
                  ("max_duration", L))

COMMAND_LOG = _s(("run_id", S), ("seq", I), ("database_name", S),
                 ("schema_name", S), ("table_name", S), ("statistics_name", S),
                 ("partition", S), ("extended_info", S), ("command", S),
                 ("command_type", S), ("start_time", TS), ("end_time", TS),
                 ("error_number", I), ("error_message", S))

EVENT_LOG = _s(("log_dir", S), ("file_name", S), ("line_no", L), ("line", S))

TABLES = {
    "finance_facts": FINANCE_FACTS,
    "table_catalog": TABLE_CATALOG,
    "row_groups": ROW_GROUPS,
    "recorded_counts": RECORDED_COUNTS,
    "stat_catalog": STAT_CATALOG,
    "user_sessions": USER_SESSIONS,
    "exec_requests": EXEC_REQUESTS,
    "request_steps": REQUEST_STEPS,
    "query_catalog": QUERY_CATALOG,
    "query_plans": QUERY_PLANS,
    "plan_runtime": PLAN_RUNTIME,
    "command_log": COMMAND_LOG,
    "event_log": EVENT_LOG,
}
