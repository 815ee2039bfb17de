"""Follow running queries live, from the event logs that their applications write.

Every batch of lines is folded into one row per query, stage attempt and task, by keys and
maxima, so lines may arrive in any order and more than once. What is still open is saved
as a new version of the state beside the one before. A batch that is tried again starts
from that same earlier version, so each line counts once whatever stops the stream.

The tasks of queries that have ended leave the state; a slim row for the query and for
each of its stages stays until the application ends, so that late lines can't bring it
back. Of an ended application one row remains. Only the last two versions are needed; older
ones may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.event_log import SQL_END, SQL_START, TORN, WHOLE_LINES
from tablewarden.sources.tables import read_stream
from tablewarden.streaming.sinks import start_sink

PROGRESS_SCHEMA = (
    f"{TORN} STRING, `Event` STRING, executionId BIGINT, description STRING, time BIGINT, "
    "`Stage ID` BIGINT, `Stage Attempt ID` BIGINT, `Properties` MAP<STRING, STRING>, "
    "`Stage Info` STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: BIGINT, `Number of Tasks`: BIGINT>, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, `Index`: BIGINT, `Failed`: BOOLEAN, `Killed`: BOOLEAN>")

#: What a row of the state is about: ``id`` numbers queries, stages or tasks by ``kind``.
KEY = ["log_dir", "kind", "id", "attempt"]
KINDS = {"SparkListenerApplicationEnd": "app", SQL_START: "query", SQL_END: "query",
         "SparkListenerStageSubmitted": "stage",
         "SparkListenerTaskStart": "task", "SparkListenerTaskEnd": "task"}


def progress_events(lines: DataFrame) -> DataFrame:
    """State rows of event lines (log_dir, line); lines that aren't whole or don't matter are left out."""
    event, task = F.col("Event"), F.col("Task Info")
    kind = F.lit(None)
    for name, value in KINDS.items():
        kind = F.when(event == name, F.lit(value)).otherwise(kind)
    ends = event.isin("SparkListenerApplicationEnd", SQL_END, "SparkListenerTaskEnd")
    failed, killed = (F.coalesce(task[c], F.lit(False)) for c in ("Failed", "Killed"))
    task_end = event == "SparkListenerTaskEnd"
    number = (F.when(F.col("kind") == "query", F.col("executionId"))
              .when(F.col("kind") == "stage", F.col("Stage Info.Stage ID"))
              .when(F.col("kind") == "task", task["Task ID"]).otherwise(0))
    attempt = F.coalesce("Stage Info.Stage Attempt ID", "Stage Attempt ID", F.lit(0))
    return (lines.select("log_dir", F.from_json("line", PROGRESS_SCHEMA, WHOLE_LINES).alias("e"))
            .select("log_dir", "e.*").filter(F.col(TORN).isNull()).withColumn("kind", kind).filter("kind IS NOT NULL")
            .select("log_dir", "kind", number.cast("long").alias("id"), attempt.cast("long").alias("attempt"),
                    (~ends).alias("started"), ends.alias("ended"),
                    F.when(event == SQL_START, F.col("description")).alias("command"),
                    F.when(event == SQL_START, F.timestamp_millis("time")).alias("start_time"),
                    F.col("Properties")["spark.sql.execution.id"].cast("long").alias("execution_id"),
                    F.col("Stage Info.Number of Tasks").alias("planned"), F.col("Stage ID").alias("stage_id"),
                    (task_end & failed).alias("failed"),
                    F.when(task_end & ~failed & ~killed, task["Index"]).alias("done_index")))


def fold(rows: DataFrame) -> DataFrame:
    """One state row for each query, stage attempt, task and ended application."""
    return rows.groupBy(KEY).agg(*[F.max(c).alias(c) for c in rows.columns if c not in KEY])


def still_open(state: DataFrame) -> DataFrame:
    """``state`` without the rows of ended applications and the tasks of ended queries."""
    def of(kind: str, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("kind") == kind)

    apps = of("app", state)
    alive = state.join(apps.select("log_dir"), "log_dir", "left_anti")
    over = of("query", alive).filter("ended").select("log_dir", F.col("id").alias("execution_id"),
                                                     F.lit(True).alias("over"))
    closed = (of("stage", alive).select("log_dir", F.col("id").alias("stage_id"), "attempt", "execution_id")
              .join(over, ["log_dir", "execution_id"], "left").filter("over OR execution_id IS NULL")
              .select("log_dir", "stage_id", "attempt"))
    queries = of("query", alive).withColumn("command", F.when(~F.col("ended"), F.col("command")))
    return (apps.unionByName(queries).unionByName(of("stage", alive))
            .unionByName(of("task", alive).join(closed, ["log_dir", "stage_id", "attempt"], "left_anti")))


def running_queries_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           pattern: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Keep the state of all running queries in ``out`` while event-log lines arrive in ``source``."""
    def save(batch: DataFrame, batch_id: int) -> None:
        rows = progress_events(batch)
        if batch_id > 0:
            rows = rows.unionByName(batch.sparkSession.read.parquet(f"{out}/batch_id={batch_id - 1}"))
        state = fold(rows).persist()
        still_open(state).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        state.unpersist()

    lines = read_stream(spark, source, "event_log", max_files_per_trigger, pattern).select("log_dir", "line")
    return start_sink(lines, "append", save, checkpoint, available_now)


def running_queries(spark: SparkSession, out: str) -> DataFrame:
    """Every query that runs now, with its planned, finished, failed and running tasks.

    A task that is tried again is planned once and finished once, but may fail several
    times. Tasks count for the query that their stage attempt belongs to.
    """
    versions = spark.read.parquet(out)
    state = versions.filter(F.col("batch_id") == versions.agg(F.max("batch_id")).first()[0])
    tasks = (state.filter("kind = 'task'").groupBy("log_dir", "stage_id", "attempt")
             .agg(F.count_distinct("done_index").alias("done"), F.count_if("failed").alias("failed"),
                  F.count_if(~F.col("ended")).alias("running")))
    counts = {"tasks_planned": "planned", "tasks_done": "done", "tasks_failed": "failed", "tasks_running": "running"}
    stages = (state.filter("kind = 'stage'")
              .select("log_dir", F.col("id").alias("stage_id"), "attempt", "execution_id", "planned")
              .join(tasks, ["log_dir", "stage_id", "attempt"], "left")
              .groupBy("log_dir", "execution_id").agg(*[F.sum(c).alias(name) for name, c in counts.items()]))
    return (state.filter("kind = 'query' AND started AND NOT ended")
            .select("log_dir", F.col("id").alias("execution_id"), "command", "start_time")
            .join(stages, ["log_dir", "execution_id"], "left")
            .select("log_dir", "execution_id", "command", "start_time",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


RUNNING_QUERIES_SQL = """
WITH e AS (SELECT log_dir, CASE WHEN json_valid(line) THEN line END AS j FROM event_log),
n AS (SELECT log_dir, j, split_part(j->>'$.Event', '.', -1) AS event FROM e),
k AS (SELECT log_dir, event, CAST(j->>'$."Stage ID"' AS BIGINT) AS stage_id,
        CAST(j->>'$."Stage Attempt ID"' AS BIGINT) AS attempt, CAST(j->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
        CAST(j->>'$."Task Info"."Index"' AS BIGINT) AS index,
        COALESCE(CAST(j->>'$."Task Info"."Failed"' AS BOOLEAN), false) AS failed,
        COALESCE(CAST(j->>'$."Task Info"."Killed"' AS BOOLEAN), false) AS killed
      FROM n WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')),
t AS (SELECT log_dir, stage_id, attempt,
        COUNT(DISTINCT index) FILTER (WHERE event = 'SparkListenerTaskEnd' AND NOT failed AND NOT killed) AS done,
        COUNT(*) FILTER (WHERE event = 'SparkListenerTaskEnd' AND failed) AS failed,
        COUNT(*) FILTER (WHERE event = 'SparkListenerTaskStart' AND (log_dir, task_id) NOT IN
          (SELECT (log_dir, task_id) FROM k WHERE event = 'SparkListenerTaskEnd')) AS running
      FROM k GROUP BY ALL),
s AS (SELECT n.log_dir, CAST(j->>'$.Properties."spark.sql.execution.id"' AS BIGINT) AS execution_id,
        SUM(CAST(j->>'$."Stage Info"."Number of Tasks"' AS BIGINT)) AS planned,
        SUM(done) AS done, SUM(failed) AS failed, SUM(running) AS running
      FROM n LEFT JOIN t ON t.log_dir = n.log_dir AND t.stage_id = CAST(j->>'$."Stage Info"."Stage ID"' AS BIGINT)
        AND t.attempt = CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS BIGINT)
      WHERE event = 'SparkListenerStageSubmitted' GROUP BY ALL),
q AS (SELECT log_dir, event, CAST(j->>'$.executionId' AS BIGINT) AS execution_id, j->>'$.description' AS command,
        make_timestamp(CAST(j->>'$.time' AS BIGINT) * 1000) AS start_time
      FROM n WHERE event LIKE 'SparkListenerSQLExecution%')
SELECT q.log_dir, q.execution_id, command, start_time, CAST(COALESCE(planned, 0) AS BIGINT) AS tasks_planned,
       CAST(COALESCE(done, 0) AS BIGINT) AS tasks_done, CAST(COALESCE(failed, 0) AS BIGINT) AS tasks_failed,
       CAST(COALESCE(running, 0) AS BIGINT) AS tasks_running
FROM q LEFT JOIN s USING (log_dir, execution_id)
WHERE event = 'SparkListenerSQLExecutionStart'
  AND log_dir NOT IN (SELECT log_dir FROM n WHERE event = 'SparkListenerApplicationEnd')
  AND (q.log_dir, q.execution_id) NOT IN
    (SELECT (log_dir, execution_id) FROM q WHERE event = 'SparkListenerSQLExecutionEnd')
"""
