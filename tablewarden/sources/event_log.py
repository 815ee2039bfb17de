"""Build session, request, step and task tables from Spark event logs.

An application is a session, a SQL execution is a request, a stage is a
step and a task is the work of one partition ("distribution"). Event-log
files (plain, or rolled and zstd-compressed) are read by executors, one file
per task; their JSON lines are parsed by Spark with an explicit schema and
joined by (application, id). A stage that writes shuffle data is labelled
``ShuffleMoveOperation`` and any other stage ``OnOperation``.
"""

from __future__ import annotations

import io
import os
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.frames import join_null_safe
from tablewarden.functions.ranking import lower_medians

# Suffixes the event-log writer adds for compression or to mark a live log.
_SUFFIXES = (".inprogress", ".zstd", ".zst", ".lz4", ".lzf", ".snappy")

#: Holds a line that isn't a whole JSON object, such as one cut off by a crash.
TORN = "_torn"
WHOLE_LINES = {"columnNameOfCorruptRecord": TORN}

TASK_SCHEMA = (
    f"{TORN} STRING, `Event` STRING, executionId BIGINT, description STRING, `Stage ID` BIGINT, "
    "`Stage Attempt ID` BIGINT, `Properties` MAP<STRING, STRING>, "
    "`Stage Info` STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: BIGINT>, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, `Launch Time`: BIGINT, `Executor ID`: STRING>")

TASK_END_SCHEMA = (
    f"{TORN} STRING, `Event` STRING, `Stage ID` BIGINT, `Stage Attempt ID` BIGINT, "
    "`Task Info` STRUCT<`Launch Time`: BIGINT, `Finish Time`: BIGINT, `Failed`: BOOLEAN>, "
    "`Task Metrics` STRUCT<`Disk Bytes Spilled`: BIGINT, "
    "`Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>>")

REPORT_SCHEMA = (
    f"{TORN} STRING, `Event` STRING, executionId BIGINT, description STRING, time BIGINT, errorMessage STRING, "
    "`Stage ID` BIGINT, `Stage Attempt ID` BIGINT, `Properties` MAP<STRING, STRING>, "
    "`Stage Info` STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: BIGINT>, "
    "`Task Info` STRUCT<`Launch Time`: BIGINT, `Finish Time`: BIGINT, `Failed`: BOOLEAN>, "
    "`Task Metrics` STRUCT<`Disk Bytes Spilled`: BIGINT, `Input Metrics`: STRUCT<`Bytes Read`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>>")

EVENT_SCHEMA = (
    f"{TORN} STRING, "
    "`Event` STRING, `App Name` STRING, `Timestamp` BIGINT, `User` STRING, "
    "executionId BIGINT, description STRING, time BIGINT, errorMessage STRING, "
    "`Job ID` BIGINT, `Stage IDs` ARRAY<INT>, `Properties` MAP<STRING, STRING>, "
    "`Stage ID` INT, "
    "`Stage Info` STRUCT<`Stage ID`: INT, `Stage Name`: STRING, `Number of Tasks`: INT, "
    "`Submission Time`: BIGINT, `Completion Time`: BIGINT, `Failure Reason`: STRING>, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, `Index`: INT, `Launch Time`: BIGINT, "
    "`Finish Time`: BIGINT, `Failed`: BOOLEAN, `Killed`: BOOLEAN>, "
    "`Task End Reason` STRUCT<`Reason`: STRING>, "
    "`Task Metrics` STRUCT<`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT, "
    "`Shuffle Records Written`: BIGINT>>")

SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"

STAGE_KEY = ["log_dir", "stage_id", "stage_attempt"]


class QueryLog(NamedTuple):
    sessions: DataFrame
    requests: DataFrame
    steps: DataFrame
    tasks: DataFrame


def app_id_of(path: str) -> str:
    """Application id from an event-log file name."""
    name = os.path.basename(path)
    for suffix in _SUFFIXES:
        if name.endswith(suffix):
            name = name[: -len(suffix)]
    for suffix in _SUFFIXES:
        if name.endswith(suffix):
            name = name[: -len(suffix)]
    return re.sub(r"^events_\d+_", "", name)


def _lines(batches):
    import zstandard
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            if re.search(r"\.(lz4|lzf|snappy)(\.inprogress)?$", path):
                raise ValueError(f"{path}: only plain and zstd event logs can be read")
            raw = bytes(content)
            if ".zst" in os.path.basename(path):
                raw = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw)).read()
            text = raw.decode("utf-8", errors="replace").splitlines()
            yield pd.DataFrame({"app_id": app_id_of(path), "value": text})


def event_lines(spark: SparkSession, path: str) -> DataFrame:
    """(app_id, value): every JSON line of every event-log file under ``path``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).filter(~F.col("path").rlike(r"/(\.|appstatus)[^/]*$"))
             .select("path", "content"))
    return files.mapInPandas(_lines, "app_id string, value string")


def _ms(col):
    return F.timestamp_millis(col)


def read_query_log(spark: SparkSession, path: str) -> QueryLog:
    """Session, request, step and task tables of the event logs under ``path``."""
    return query_log(event_lines(spark, path))


def query_log(lines: DataFrame) -> QueryLog:
    """Session, request, step and task tables of event lines (app_id, value).
    A line that isn't whole is left out."""
    ev = (lines
          .withColumn("e", F.from_json("value", EVENT_SCHEMA, WHOLE_LINES))
          .select("app_id", "e.*").filter(F.col(TORN).isNull()).checkpoint(eager=True))
    kind = F.col("Event")
    apps = ev.filter(kind == "SparkListenerApplicationStart").select(
        F.col("app_id").alias("session_id"), F.col("User").alias("login_name"),
        F.col("App Name").alias("app_name"), F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("int").alias("sql_spid"), _ms(F.col("Timestamp")).alias("login_time"))
    ended = ev.filter(kind == "SparkListenerApplicationEnd").select("app_id").distinct() \
        .withColumn("app_ended", F.lit(True))
    start = ev.filter(kind == SQL_START).select("app_id", "executionId", "description",
                                                F.col("time").alias("t0"))
    end = ev.filter(kind == SQL_END).select("app_id", "executionId", F.col("time").alias("t1"),
                                            "errorMessage")
    status = (F.when(F.col("t1").isNotNull() & F.coalesce(F.col("errorMessage"), F.lit("")).eqNullSafe(""),
                     "Completed")
              .when(F.col("t1").isNotNull(), "Failed")
              .when(F.coalesce(F.col("app_ended"), F.lit(False)), "Cancelled")
              .otherwise("Running"))
    request_id = F.concat_ws(":", F.col("app_id"), F.col("executionId").cast("string"))
    requests = (start.join(end, ["app_id", "executionId"], "left").join(ended, "app_id", "left")
                .select(request_id.alias("request_id"), F.col("app_id").alias("session_id"),
                        F.col("description").alias("command"), _ms(F.col("t0")).alias("submit_time"),
                        _ms(F.col("t0")).alias("start_time"), _ms(F.col("t1")).alias("end_time"),
                        F.coalesce(F.col("t1") - F.col("t0"), F.lit(0)).cast("long")
                        .alias("total_elapsed_time"),
                        status.alias("status"), F.lit(None).cast("string").alias("resource_class")))
    stage_exec = (ev.filter((kind == "SparkListenerJobStart")
                            & F.col("Properties")["spark.sql.execution.id"].isNotNull())
                  .select("app_id", F.col("Properties")["spark.sql.execution.id"].cast("long")
                          .alias("executionId"), F.explode("Stage IDs").alias("stage_id"))
                  .groupBy("app_id", "stage_id").agg(F.min("executionId").alias("executionId")))
    task_ends = ev.filter(kind == "SparkListenerTaskEnd")
    shuffle = task_ends.groupBy("app_id", F.col("Stage ID").alias("stage_id")).agg(
        F.sum(F.col("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written")).alias("sw_bytes"),
        F.sum(F.col("Task Metrics.Shuffle Write Metrics.Shuffle Records Written")).alias("sw_rows"))
    stages = (ev.filter(kind == "SparkListenerStageSubmitted")
              .select("app_id", F.col("Stage Info.Stage ID").alias("stage_id"),
                      F.col("Stage Info.Stage Name").alias("name"),
                      F.col("Stage Info.Submission Time").alias("s0"))
              .join(ev.filter(kind == "SparkListenerStageCompleted")
                    .select("app_id", F.col("Stage Info.Stage ID").alias("stage_id"),
                            F.col("Stage Info.Completion Time").alias("s1"),
                            F.col("Stage Info.Failure Reason").alias("failure")),
                    ["app_id", "stage_id"], "left")
              .groupBy("app_id", "stage_id").agg(F.first("name").alias("name"),
                                                 F.min("s0").alias("s0"), F.max("s1").alias("s1"),
                                                 F.max("failure").alias("failure")))
    shuffles = F.coalesce(F.col("sw_bytes"), F.lit(0)) > 0
    steps = (stages.join(stage_exec, ["app_id", "stage_id"]).join(shuffle, ["app_id", "stage_id"], "left")
             .select(request_id.alias("request_id"), F.col("stage_id").alias("step_index"),
                     F.when(shuffles, "ShuffleMoveOperation").otherwise("OnOperation")
                     .alias("operation_type"),
                     F.lit("Compute").alias("location_type"),
                     F.coalesce(F.col("s1") - F.col("s0"), F.lit(0)).cast("long")
                     .alias("total_elapsed_time"),
                     F.coalesce(F.col("sw_rows"), F.lit(-1)).cast("long").alias("row_count"),
                     F.col("name").alias("command"),
                     F.when(F.col("failure").isNotNull(), "Failed")
                     .when(F.col("s1").isNull(), "Running").otherwise("Complete").alias("status"),
                     F.lit(None).cast("array<struct<distribution_id:int,task_id:bigint,status:string>>")
                     .alias("tasks")))
    task_start = ev.filter(kind == "SparkListenerTaskStart").select(
        "app_id", F.col("Stage ID").alias("stage_id"), F.col("Task Info.Task ID").alias("task_id"),
        F.col("Task Info.Index").alias("distribution_id"))
    task_end = task_ends.select("app_id", F.col("Task Info.Task ID").alias("task_id"),
                                F.col("Task End Reason.Reason").alias("reason"))
    tasks = (task_start.join(task_end, ["app_id", "task_id"], "left")
             .join(stage_exec, ["app_id", "stage_id"])
             .select(request_id.alias("request_id"), F.col("stage_id").alias("step_index"),
                     "distribution_id", "task_id",
                     F.coalesce(F.col("reason"), F.lit("Running")).alias("status")))
    return QueryLog(apps, requests, steps, tasks)


def running_tasks(lines: DataFrame) -> DataFrame:
    """Tasks that started and haven't ended, in applications that haven't either,
    with the query they work for. ``lines`` are event lines (app_id, value); a
    stage is matched by attempt, as each attempt starts tasks of its own."""
    ev = (lines.select("app_id", F.from_json("value", TASK_SCHEMA, WHOLE_LINES).alias("e"))
          .select("app_id", "e.*").filter(F.col(TORN).isNull()).checkpoint())
    kind = F.col("Event")
    ended = ev.filter(kind == "SparkListenerApplicationEnd").select("app_id")
    done = ev.filter(kind == "SparkListenerTaskEnd").select("app_id", F.col("Task Info.Task ID").alias("task_id"))
    stages = (ev.filter(kind == "SparkListenerStageSubmitted")
              .groupBy("app_id", F.col("Stage Info.Stage ID").alias("stage_id"),
                       F.col("Stage Info.Stage Attempt ID").alias("stage_attempt"))
              .agg(F.max(F.col("Properties")["spark.sql.execution.id"].cast("long")).alias("execution_id")))
    queries = (ev.filter(kind == SQL_START).groupBy("app_id", F.col("executionId").alias("execution_id"))
               .agg(F.max("description").alias("command")))
    return (ev.filter(kind == "SparkListenerTaskStart")
            .select("app_id", F.col("Task Info.Task ID").alias("task_id"), F.col("Stage ID").alias("stage_id"),
                    F.col("Stage Attempt ID").alias("stage_attempt"),
                    _ms(F.col("Task Info.Launch Time")).alias("launch_time"),
                    F.col("Task Info.Executor ID").alias("executor_id"))
            .join(done, ["app_id", "task_id"], "left_anti").join(ended, "app_id", "left_anti")
            .join(stages, ["app_id", "stage_id", "stage_attempt"], "left")
            .join(queries, ["app_id", "execution_id"], "left")
            .select(F.col("app_id").alias("log_dir"), "task_id", "stage_id", "stage_attempt", "execution_id",
                    "command", "launch_time", "executor_id"))


def stage_skew(lines: DataFrame) -> DataFrame:
    """Per stage attempt with a finished task: tasks, failed ones, median and
    longest time of the others and their ratio, bytes shuffled and spilled.
    ``lines`` are event lines (app_id, value); metrics that a task lacks count
    as 0."""
    def total(*names: str):
        return F.coalesce(F.sum(sum((F.coalesce(F.col(f"e.Task Metrics.{n}"), F.lit(0)) for n in names),
                                    F.lit(0))), F.lit(0)).cast("long")

    took = F.col("e.Task Info.Finish Time") - F.col("e.Task Info.Launch Time")
    failed = F.coalesce("e.Task Info.Failed", F.lit(False))
    ends = (lines.select("app_id", F.from_json("value", TASK_END_SCHEMA, WHOLE_LINES).alias("e"))
            .filter(F.col(f"e.{TORN}").isNull() & (F.col("e.Event") == "SparkListenerTaskEnd"))
            .select(F.col("app_id").alias("log_dir"), F.col("e.Stage ID").alias("stage_id"),
                    F.col("e.Stage Attempt ID").alias("stage_attempt"), failed.alias("failed"),
                    F.when(~failed, took).alias("ms"), "e").checkpoint())
    stages = ends.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"), F.max("ms").alias("max_ms"),
        total("Shuffle Read Metrics.Remote Bytes Read", "Shuffle Read Metrics.Local Bytes Read")
        .alias("shuffle_read_bytes"),
        total("Shuffle Write Metrics.Shuffle Bytes Written").alias("shuffle_write_bytes"),
        total("Disk Bytes Spilled").alias("spilled_bytes"))
    return (join_null_safe(stages, lower_medians(ends, STAGE_KEY, "ms"), STAGE_KEY, "left")
            .select(*STAGE_KEY, "tasks", "failed_tasks", F.col("median").alias("median_ms"), "max_ms",
                    F.when(F.col("median") != 0, F.col("max_ms") / F.col("median")).alias("skew"),
                    "shuffle_read_bytes", "shuffle_write_bytes", "spilled_bytes"))


def query_report(lines: DataFrame) -> DataFrame:
    """Every query of the event lines (app_id, value) with its outcome, duration and what its tasks did.

    A query without an end was interrupted if its application has ended, else it still
    runs. ``shuffle_task_ms`` is the time of tasks in stage attempts that wrote shuffle
    data. Metrics that a task lacks count as 0.
    """
    ev = (lines.select(F.col("app_id").alias("log_dir"), F.from_json("value", REPORT_SCHEMA, WHOLE_LINES).alias("e"))
          .select("log_dir", "e.*").filter(F.col(TORN).isNull())
          .filter(F.col("Event").isin(SQL_START, SQL_END, "SparkListenerApplicationEnd", "SparkListenerStageSubmitted",
                                      "SparkListenerTaskEnd"))
          .checkpoint())
    kind = F.col("Event")
    apps = ev.filter(kind == "SparkListenerApplicationEnd").select("log_dir", F.lit(True).alias("app_ended")).distinct()
    ends = (ev.filter(kind == SQL_END).groupBy("log_dir", F.col("executionId").alias("execution_id"))
            .agg(F.max("time").alias("end"), F.max(F.coalesce("errorMessage", F.lit("")) != "").alias("broken")))
    sums = {"task_ms": F.col("Task Info.Finish Time") - F.col("Task Info.Launch Time"),
            "input_bytes": F.col("Task Metrics.Input Metrics.Bytes Read"),
            "shuffle_write_bytes": F.col("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"),
            "spilled_bytes": F.col("Task Metrics.Disk Bytes Spilled")}
    tasks = (ev.filter(kind == "SparkListenerTaskEnd")
             .groupBy("log_dir", F.col("Stage ID").alias("stage_id"), F.col("Stage Attempt ID").alias("stage_attempt"))
             .agg(F.count(F.lit(1)).alias("tasks"), F.count_if("Task Info.Failed").alias("failed_tasks"),
                  *[F.sum(value).alias(name) for name, value in sums.items()])
             .withColumn("shuffle_task_ms", F.when(F.col("shuffle_write_bytes") > 0, F.col("task_ms"))))
    counts = ["tasks", "failed_tasks", "task_ms", "shuffle_task_ms", "input_bytes", "shuffle_write_bytes",
              "spilled_bytes"]
    work = (ev.filter(kind == "SparkListenerStageSubmitted")
            .select("log_dir", F.col("Stage Info.Stage ID").alias("stage_id"),
                    F.col("Stage Info.Stage Attempt ID").alias("stage_attempt"),
                    F.col("Properties")["spark.sql.execution.id"].cast("long").alias("execution_id")).distinct()
            .join(tasks, STAGE_KEY).groupBy("log_dir", "execution_id").agg(*[F.sum(c).alias(c) for c in counts]))
    status = (F.when(F.col("broken"), "failed").when(F.col("end").isNotNull(), "succeeded")
              .when(F.col("app_ended"), "interrupted").otherwise("running"))
    return (ev.filter(kind == SQL_START)
            .select("log_dir", F.col("executionId").alias("execution_id"), F.col("description").alias("command"), "time")
            .join(ends, ["log_dir", "execution_id"], "left").join(apps, "log_dir", "left")
            .join(work, ["log_dir", "execution_id"], "left")
            .select("log_dir", "execution_id", "command", status.alias("status"), _ms(F.col("time")).alias("start_time"),
                    _ms(F.col("end")).alias("end_time"), (F.col("end") - F.col("time")).alias("duration_ms"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


QUERY_REPORT_SQL = """
WITH e AS (SELECT log_dir, CASE WHEN json_valid(line) THEN line END AS j FROM event_log),
n AS (SELECT log_dir, j, split_part(j->>'$.Event', '.', -1) AS event FROM e),
t AS (SELECT log_dir, CAST(j->>'$."Stage ID"' AS BIGINT) AS stage_id,
        CAST(j->>'$."Stage Attempt ID"' AS BIGINT) AS attempt, COUNT(*) AS tasks,
        COUNT(*) FILTER (WHERE CAST(j->>'$."Task Info"."Failed"' AS BOOLEAN)) AS failed_tasks,
        SUM(CAST(j->>'$."Task Info"."Finish Time"' AS BIGINT) - CAST(j->>'$."Task Info"."Launch Time"' AS BIGINT)) AS ms,
        SUM(CAST(j->>'$."Task Metrics"."Input Metrics"."Bytes Read"' AS BIGINT)) AS input,
        SUM(CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT)) AS written,
        SUM(CAST(j->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT)) AS spilled
      FROM n WHERE event = 'SparkListenerTaskEnd' GROUP BY ALL),
s AS (SELECT log_dir, CAST(j->>'$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id,
        CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS BIGINT) AS attempt,
        CAST(j->>'$.Properties."spark.sql.execution.id"' AS BIGINT) AS execution_id
      FROM n WHERE event = 'SparkListenerStageSubmitted'),
w AS (SELECT log_dir, execution_id, SUM(tasks) AS tasks, SUM(failed_tasks) AS failed_tasks, SUM(ms) AS ms,
        SUM(ms) FILTER (WHERE written > 0) AS shuffle_ms, SUM(input) AS input, SUM(written) AS written,
        SUM(spilled) AS spilled
      FROM s JOIN t USING (log_dir, stage_id, attempt) GROUP BY ALL),
q AS (SELECT log_dir, event, CAST(j->>'$.executionId' AS BIGINT) AS execution_id, j->>'$.description' AS command,
        CAST(j->>'$.time' AS BIGINT) AS time, COALESCE(j->>'$.errorMessage', '') AS message
      FROM n WHERE event LIKE 'SparkListenerSQLExecution%')
SELECT a.log_dir, a.execution_id, a.command,
       CASE WHEN b.message <> '' THEN 'failed' WHEN b.time IS NOT NULL THEN 'succeeded'
            WHEN a.log_dir IN (SELECT log_dir FROM n WHERE event = 'SparkListenerApplicationEnd') THEN 'interrupted'
            ELSE 'running' END AS status,
       make_timestamp(a.time * 1000) AS start_time, make_timestamp(b.time * 1000) AS end_time,
       b.time - a.time AS duration_ms, CAST(COALESCE(tasks, 0) AS BIGINT) AS tasks,
       CAST(COALESCE(failed_tasks, 0) AS BIGINT) AS failed_tasks, CAST(COALESCE(ms, 0) AS BIGINT) AS task_ms,
       CAST(COALESCE(shuffle_ms, 0) AS BIGINT) AS shuffle_task_ms, CAST(COALESCE(input, 0) AS BIGINT) AS input_bytes,
       CAST(COALESCE(written, 0) AS BIGINT) AS shuffle_write_bytes, CAST(COALESCE(spilled, 0) AS BIGINT) AS spilled_bytes
FROM (SELECT * FROM q WHERE event = 'SparkListenerSQLExecutionStart') a
LEFT JOIN (SELECT * FROM q WHERE event = 'SparkListenerSQLExecutionEnd') b USING (log_dir, execution_id)
LEFT JOIN w USING (log_dir, execution_id)
"""

STAGE_SKEW_SQL = """
WITH e AS (SELECT log_dir, CASE WHEN json_valid(line) THEN line END AS j FROM event_log),
t AS (SELECT log_dir, CAST(j->>'$."Stage ID"' AS BIGINT) AS stage_id,
        CAST(j->>'$."Stage Attempt ID"' AS BIGINT) AS stage_attempt,
        COALESCE(CAST(j->>'$."Task Info"."Failed"' AS BOOLEAN), false) AS failed,
        CAST(j->>'$."Task Info"."Finish Time"' AS BIGINT) - CAST(j->>'$."Task Info"."Launch Time"' AS BIGINT) AS ms,
        COALESCE(CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"' AS BIGINT), 0)
          + COALESCE(CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"' AS BIGINT), 0) AS bytes_read,
        CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT) AS written,
        CAST(j->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT) AS spilled
      FROM e WHERE j->>'$."Event"' = 'SparkListenerTaskEnd')
SELECT log_dir, stage_id, stage_attempt, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE failed) AS failed_tasks,
       quantile_disc(ms, 0.5) FILTER (WHERE NOT failed) AS median_ms, MAX(ms) FILTER (WHERE NOT failed) AS max_ms,
       CASE WHEN quantile_disc(ms, 0.5) FILTER (WHERE NOT failed) <> 0
            THEN MAX(ms) FILTER (WHERE NOT failed) / quantile_disc(ms, 0.5) FILTER (WHERE NOT failed) END AS skew,
       CAST(SUM(bytes_read) AS BIGINT) AS shuffle_read_bytes,
       CAST(COALESCE(SUM(written), 0) AS BIGINT) AS shuffle_write_bytes,
       CAST(COALESCE(SUM(spilled), 0) AS BIGINT) AS spilled_bytes
FROM t GROUP BY ALL
"""
