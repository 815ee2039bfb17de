"""Workload reports over the request log: sessions, requests and steps.

Steps are summarised per request before they meet requests, so the join is
one row per request on each side. Hot sessions or logins only weigh on
partial aggregates, never on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewarden.functions.clock import days_before, instant
from tablewarden.functions.exprs import ci_equal, fingerprint, hms, utc_hour
from tablewarden.functions.ranking import lower_medians, row_numbers

COMPUTE = "Compute"
ON_OPERATION = "OnOperation"


def _ordered_items(item, time) -> F.Column:
    """Join ``item`` strings with ',' by time descending, then item."""
    pairs = F.array_sort(F.collect_list(F.struct((-time).alias("t"), item.alias("i"))))
    return F.array_join(F.transform(pairs, lambda p: p["i"]), ",")


def _item(label, n, t) -> F.Column:
    return F.concat(label, F.lit("("), n.cast("string"), F.lit(":"), t.cast("string"),
                    F.lit("ms)"))


def step_operation_summary(steps: DataFrame) -> DataFrame:
    """Per request: compute steps by operation type, slowest type first, as
    'ShuffleMove(2:700ms),On(2:40ms)', with type, step and time totals."""
    per_type = (steps.filter(F.col("location_type") == COMPUTE)
                .groupBy("request_id", "operation_type")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("total_elapsed_time").cast("long").alias("t")))
    item = _item(F.regexp_replace("operation_type", "Operation", ""), F.col("n"), F.col("t"))
    return (per_type.withColumn("item", item).groupBy("request_id").agg(
        _ordered_items(F.col("item"), F.col("t")).alias("operations"),
        F.count(F.lit(1)).alias("steps"),
        F.sum("n").cast("long").alias("step_count"),
        F.sum("t").cast("long").alias("step_time_ms")))


def step_command_summary(steps: DataFrame) -> DataFrame:
    """Per request: compute OnOperation steps by the first word of their
    command, slowest first."""
    word = F.substring_index(F.col("command"), " ", 1)
    per_word = (steps.filter((F.col("location_type") == COMPUTE)
                             & (F.col("operation_type") == ON_OPERATION)
                             & F.col("command").isNotNull())
                .groupBy("request_id", word.alias("word"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("total_elapsed_time").cast("long").alias("t")))
    item = _item(F.col("word"), F.col("n"), F.col("t"))
    return (per_word.withColumn("item", item).groupBy("request_id")
            .agg(_ordered_items(F.col("item"), F.col("t")).alias("op_commands")))


REPORT_COLUMNS = ["request_id", "session_id", "login_name", "app_name", "status",
                  "submit_time", "start_time", "end_time", "duration", "request_time_ms",
                  "step_time_ms", "steps", "step_count", "operations", "op_commands",
                  "command", "resource_class"]


def request_rows(requests: DataFrame, sessions: DataFrame, steps: DataFrame,
                 exclude_app: str | None = "admin console",
                 exclude_session: str | None = None) -> DataFrame:
    """Requests with their session and both step summaries, unnumbered.

    Sessions of ``exclude_app`` (any case) or with no application are left
    out, as is the caller's own session when given.
    """
    return _with_step_summaries(
        _with_sessions(requests, sessions, exclude_app, exclude_session), steps)


def _with_sessions(requests: DataFrame, sessions: DataFrame, exclude_app: str | None,
                   exclude_session: str | None) -> DataFrame:
    s = sessions.filter(F.col("app_name").isNotNull())
    if exclude_app is not None:
        s = s.filter(~ci_equal(F.col("app_name"), exclude_app))
    r = requests
    if exclude_session is not None:
        r = r.filter(F.col("session_id") != exclude_session)
    return r.join(s.select("session_id", "login_name", "app_name"), "session_id")


def _with_step_summaries(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Requests with at least one compute step, with both step summaries."""
    return (rows.join(step_operation_summary(steps), "request_id")
            .join(step_command_summary(steps), "request_id", "left")
            .withColumn("duration", hms(F.col("start_time"), F.col("end_time")))
            .withColumn("request_time_ms", F.col("total_elapsed_time"))
            .select(*REPORT_COLUMNS))


def _latest():
    return [F.col("submit_time").desc(), F.col("request_id").desc()]


# The most request ids a report sends to every task to pick out their steps;
# a larger report limit joins them by a shuffle instead.
BROADCAST_MAX_IDS = 1_000_000


def _numbered(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row_num", F.row_number().over(Window.orderBy(*_latest())).cast("int"))


def request_report(requests: DataFrame, sessions: DataFrame, steps: DataFrame,
                   exclude_app: str | None = "admin console", limit: int = 5000,
                   exclude_session: str | None = None) -> DataFrame:
    """The latest ``limit`` requests that have compute steps, numbered 1..
    newest first.

    The cap is a top-k (``TakeOrderedAndProject``) taken before any step is
    summarised: only the ids of requests with compute steps are shuffled to
    find the latest ``limit``, and the per-request step summaries are then
    built for those requests alone. Numbering runs on the at most ``limit``
    rows that remain.
    """
    compute_ids = (steps.filter(F.col("location_type") == COMPUTE)
                   .select("request_id").distinct())
    top = (_with_sessions(requests, sessions, exclude_app, exclude_session)
           .join(compute_ids, "request_id", "left_semi")
           .orderBy(*_latest()).limit(limit))
    ids = top.select("request_id").distinct()
    if limit <= BROADCAST_MAX_IDS:
        ids = F.broadcast(ids)
    chosen = steps.join(ids, "request_id", "left_semi")
    return _numbered(_with_step_summaries(top, chosen)).select("row_num", *REPORT_COLUMNS)


def active_requests(requests: DataFrame, sessions: DataFrame, steps: DataFrame,
                    exclude_app: str | None = "admin console") -> DataFrame:
    """Requests running now, numbered newest first.

    The numbering is a range-partitioned running count, so no single task
    sees every running request.
    """
    running = requests.filter(ci_equal(F.col("status"), "running"))
    rows = request_rows(running, sessions, steps, exclude_app)
    return row_numbers(rows, _latest()).select(
        "row_num", "request_id", "session_id", "login_name", "status", "submit_time",
        "start_time", "duration", "request_time_ms", "step_time_ms", "operations",
        "op_commands", "command")


def recent_requests(requests: DataFrame, sessions: DataFrame, steps: DataFrame,
                    n: int = 500, exclude_app: str | None = "admin console") -> DataFrame:
    """The latest ``n`` requests of the report."""
    return request_report(requests, sessions, steps, exclude_app, limit=n).select(
        "row_num", "request_id", "session_id", "login_name", "status", "submit_time",
        "duration", "request_time_ms", "step_time_ms", "operations", "op_commands", "command")


def active_tasks(steps: DataFrame) -> DataFrame:
    """Per-distribution work of running steps, one row per running task."""
    return (steps.filter(F.col("tasks").isNotNull())
            .select("request_id", "step_index", F.explode("tasks").alias("task"))
            .filter(ci_equal(F.col("task.status"), "running"))
            .select("request_id", "step_index", F.col("task.distribution_id").alias("distribution_id"),
                    F.col("task.task_id").alias("task_id"), F.col("task.status").alias("status")))


def session_workload_summary(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per login: sessions, requests, failed requests and total request time.

    Requests are summed per session first, so a login that owns a third of
    all sessions only adds partial rows.
    """
    per_session = requests.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ci_equal(F.col("status"), "failed")).alias("failed"),
        F.sum("total_elapsed_time").cast("long").alias("total_elapsed_ms"))
    zero = F.lit(0).cast("long")
    return (sessions.select("session_id", "login_name")
            .join(per_session, "session_id", "left")
            .groupBy("login_name").agg(
                F.count(F.lit(1)).alias("sessions"),
                F.coalesce(F.sum("requests"), zero).cast("long").alias("requests"),
                F.coalesce(F.sum("failed"), zero).cast("long").alias("failed"),
                F.coalesce(F.sum("total_elapsed_ms"), zero).cast("long").alias("total_elapsed_ms")))


STATUSES = ["completed", "failed", "cancelled", "running", "suspended"]


def hourly_request_load(requests: DataFrame) -> DataFrame:
    """Requests submitted per UTC hour by final status, with their time."""
    status = F.lower("status")
    return (requests.groupBy(utc_hour(F.col("submit_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("submitted"),
                 *[F.count_if(status == s).alias(s) for s in STATUSES],
                 F.sum("total_elapsed_time").cast("long").alias("total_elapsed_ms")))


def request_duration_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 request time of completed requests
    per resource class (rank error at most count / accuracy)."""
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (requests.filter(ci_equal(F.col("status"), "completed"))
            .groupBy("resource_class")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("resource_class", "requests",
                    F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p90_ms"),
                    F.col("q")[2].cast("long").alias("p99_ms")))


def fingerprint_queries(requests: DataFrame) -> DataFrame:
    """Group request texts that differ only in literals, case and white
    space, with request counts, time and first and last submit."""
    return (requests.filter(F.col("command").isNotNull())
            .groupBy(fingerprint(F.col("command")).alias("fingerprint"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("total_elapsed_time").cast("long").alias("total_elapsed_ms"),
                 F.min("submit_time").alias("first_submit"),
                 F.max("submit_time").alias("last_submit")))


def slow_request_outliers(requests: DataFrame, min_runs: int = 20,
                          factor: float = 10.0) -> DataFrame:
    """Completed requests more than ``factor`` times slower than the median
    of their fingerprint, for fingerprints with at least ``min_runs`` runs.

    Times are ranked over many tasks, so one busy fingerprint is no bottleneck;
    fingerprints are grouped by their hash.
    """
    done = (requests.filter(ci_equal(F.col("status"), "completed") & F.col("command").isNotNull())
            .select("request_id", "total_elapsed_time",
                    fingerprint(F.col("command")).alias("fingerprint"))
            .withColumn("fp_key", F.sha2(F.col("fingerprint"), 256)))
    med = (lower_medians(done, ["fp_key"], "total_elapsed_time").filter(F.col("n") >= min_runs)
           .select("fp_key", F.col("median").alias("median_ms")))
    ratio = F.when(F.col("median_ms") != 0,
                   F.col("total_elapsed_time") / F.col("median_ms"))
    return (done.join(med, "fp_key")
            .filter(F.col("total_elapsed_time") > F.lit(factor) * F.col("median_ms"))
            .select("request_id", "fingerprint", "total_elapsed_time", "median_ms",
                    ratio.cast("double").alias("ratio")))


def workload_changes(requests: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per query fingerprint: completed requests and their mean time in the last ``days`` days
    before ``as_of`` and in as many days before those, and what changed."""
    middle, time = days_before(as_of, days), F.col("total_elapsed_time")
    after = F.col("submit_time") >= middle
    recent = requests.filter(ci_equal(F.col("status"), "completed") & F.col("command").isNotNull()
                             & (F.col("submit_time") >= days_before(as_of, 2 * days))
                             & (F.col("submit_time") < instant(as_of)))
    before_ms, after_ms = F.col("avg_ms_before"), F.col("avg_ms_after")
    return (recent.groupBy(fingerprint(F.col("command")).alias("fingerprint"))
            .agg(F.count_if(~after).alias("requests_before"), F.count_if(after).alias("requests_after"),
                 F.avg(F.when(~after, time)).alias("avg_ms_before"), F.avg(F.when(after, time)).alias("avg_ms_after"),
                 F.coalesce(F.sum(F.when(after, time).otherwise(-time)), F.lit(0)).cast("long").alias("added_ms"))
            .select("fingerprint", "requests_before", "requests_after", "avg_ms_before", "avg_ms_after",
                    F.when(before_ms != 0, 100 * (after_ms - before_ms) / before_ms).alias("change_pct"), "added_ms"))


_ITEMS_SQL = """
  SELECT request_id, {label} AS label, COUNT(*) AS n, CAST(SUM(total_elapsed_time) AS BIGINT) AS t
  FROM request_steps WHERE location_type = 'Compute' {extra}
  GROUP BY request_id, {label}"""

STEP_OPERATION_SUMMARY_SQL = f"""
WITH g AS ({_ITEMS_SQL.format(label="operation_type", extra="")}),
i AS (SELECT *, replace(label, 'Operation', '') || '(' || n || ':' || t || 'ms)' AS item FROM g)
SELECT request_id,
       string_agg(item, ',' ORDER BY t DESC, item ASC) AS operations,
       COUNT(*) AS steps, CAST(SUM(n) AS BIGINT) AS step_count, CAST(SUM(t) AS BIGINT) AS step_time_ms
FROM i GROUP BY request_id
"""

STEP_COMMAND_SUMMARY_SQL = f"""
WITH g AS ({_ITEMS_SQL.format(label="split_part(command, ' ', 1)",
                              extra="AND operation_type = 'OnOperation' AND command IS NOT NULL")}),
i AS (SELECT *, label || '(' || n || ':' || t || 'ms)' AS item FROM g)
SELECT request_id, string_agg(item, ',' ORDER BY t DESC, item ASC) AS op_commands
FROM i GROUP BY request_id
"""

_REPORT_ROWS_SQL = f"""
  SELECT r.request_id, r.session_id, s.login_name, s.app_name, r.status, r.submit_time,
         r.start_time, r.end_time,
         CASE WHEN r.start_time IS NOT NULL AND r.end_time IS NOT NULL THEN
           printf('%02d:%02d:%02d', d // 3600, (d % 3600) // 60, d % 60) END AS duration,
         r.total_elapsed_time AS request_time_ms, o.step_time_ms, o.steps, o.step_count,
         o.operations, c.op_commands, r.command, r.resource_class
  FROM (SELECT *, CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS d
        FROM exec_requests) r
  JOIN user_sessions s ON s.session_id = r.session_id
  JOIN ({STEP_OPERATION_SUMMARY_SQL}) o ON o.request_id = r.request_id
  LEFT JOIN ({STEP_COMMAND_SUMMARY_SQL}) c ON c.request_id = r.request_id
  WHERE s.app_name IS NOT NULL AND lower(s.app_name) <> 'admin console'"""

REQUEST_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY submit_time DESC, request_id DESC) AS INTEGER) AS row_num, *
FROM ({_REPORT_ROWS_SQL}) ORDER BY submit_time DESC, request_id DESC LIMIT 5000
"""

ACTIVE_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY submit_time DESC, request_id DESC) AS INTEGER) AS row_num,
       request_id, session_id, login_name, status, submit_time, start_time, duration,
       request_time_ms, step_time_ms, operations, op_commands, command
FROM ({_REPORT_ROWS_SQL}) WHERE lower(status) = 'running'
"""

RECENT_REQUESTS_SQL = f"""
SELECT row_num, request_id, session_id, login_name, status, submit_time, duration,
       request_time_ms, step_time_ms, operations, op_commands, command
FROM ({REQUEST_REPORT_SQL}) WHERE row_num <= 500
"""

ACTIVE_TASKS_SQL = """
SELECT request_id, step_index, t.distribution_id, t.task_id, t.status
FROM (SELECT request_id, step_index, unnest(tasks) AS t FROM request_steps)
WHERE lower(t.status) = 'running'
"""

SESSION_WORKLOAD_SUMMARY_SQL = """
SELECT s.login_name, COUNT(DISTINCT s.session_id) AS sessions, COUNT(r.request_id) AS requests,
       COUNT(*) FILTER (WHERE lower(r.status) = 'failed') AS failed,
       CAST(COALESCE(SUM(r.total_elapsed_time), 0) AS BIGINT) AS total_elapsed_ms
FROM user_sessions s LEFT JOIN exec_requests r ON r.session_id = s.session_id
GROUP BY s.login_name
"""

HOURLY_REQUEST_LOAD_SQL = """
SELECT date_trunc('hour', submit_time) AS hour, COUNT(*) AS submitted,
  COUNT(*) FILTER (WHERE lower(status) = 'completed') AS completed,
  COUNT(*) FILTER (WHERE lower(status) = 'failed') AS failed,
  COUNT(*) FILTER (WHERE lower(status) = 'cancelled') AS cancelled,
  COUNT(*) FILTER (WHERE lower(status) = 'running') AS running,
  COUNT(*) FILTER (WHERE lower(status) = 'suspended') AS suspended,
  CAST(SUM(total_elapsed_time) AS BIGINT) AS total_elapsed_ms
FROM exec_requests GROUP BY 1
"""

# DuckDB spelling of the fingerprint; RE2 has no look-behind, so the
# character before a number is captured and written back.
FINGERPRINT_SQL_EXPR = (
    "trim(regexp_replace(lower(regexp_replace(regexp_replace(command, "
    "'[Nn]?''[^'']*(?:''''[^'']*)*''', '?', 'g'), "
    "'(^|[^\\pL0-9_])[0-9]+', '\\1?', 'g')), '\\s+', ' ', 'g'))")

FINGERPRINT_QUERIES_SQL = f"""
SELECT {FINGERPRINT_SQL_EXPR} AS fingerprint, COUNT(*) AS requests,
       CAST(SUM(total_elapsed_time) AS BIGINT) AS total_elapsed_ms,
       MIN(submit_time) AS first_submit, MAX(submit_time) AS last_submit
FROM exec_requests WHERE command IS NOT NULL GROUP BY 1
"""

WORKLOAD_CHANGES_SQL = f"""
WITH r AS (SELECT {FINGERPRINT_SQL_EXPR} AS fingerprint, total_elapsed_time AS ms,
             submit_time >= TIMESTAMP '2024-03-25 00:00:00' AS after
           FROM exec_requests WHERE lower(status) = 'completed' AND command IS NOT NULL
             AND submit_time >= TIMESTAMP '2024-03-18 00:00:00' AND submit_time < TIMESTAMP '2024-04-01 00:00:00'),
g AS (SELECT fingerprint, COUNT(*) FILTER (WHERE NOT after) AS requests_before,
        COUNT(*) FILTER (WHERE after) AS requests_after, AVG(ms) FILTER (WHERE NOT after) AS avg_ms_before,
        AVG(ms) FILTER (WHERE after) AS avg_ms_after,
        CAST(COALESCE(SUM(CASE WHEN after THEN ms ELSE -ms END), 0) AS BIGINT) AS added_ms
      FROM r GROUP BY fingerprint)
SELECT fingerprint, requests_before, requests_after, avg_ms_before, avg_ms_after,
       CASE WHEN avg_ms_before <> 0 THEN 100 * (avg_ms_after - avg_ms_before) / avg_ms_before END AS change_pct, added_ms
FROM g
"""

SLOW_REQUEST_OUTLIERS_SQL = f"""
WITH d AS (SELECT request_id, total_elapsed_time, {FINGERPRINT_SQL_EXPR} AS fingerprint
           FROM exec_requests WHERE lower(status) = 'completed' AND command IS NOT NULL),
m AS (SELECT fingerprint, CAST(quantile_disc(total_elapsed_time, 0.5) AS BIGINT) AS median_ms
      FROM d GROUP BY fingerprint HAVING COUNT(*) >= 20)
SELECT request_id, fingerprint, total_elapsed_time, median_ms,
       CASE WHEN median_ms <> 0 THEN total_elapsed_time / median_ms END AS ratio
FROM d JOIN m USING (fingerprint) WHERE total_elapsed_time > 10 * median_ms
"""


def request_queue_wait(requests: DataFrame) -> DataFrame:
    """Per resource class: requests, requests still queued (not started),
    and mean and longest wait from submit to start in ms."""
    wait = ((F.unix_micros("start_time") - F.unix_micros("submit_time")) / F.lit(1000.0))
    return requests.groupBy("resource_class").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("start_time").isNull()).alias("queued"),
        F.avg(wait).alias("avg_wait_ms"), F.max(wait).alias("max_wait_ms"))


def data_movement_share(steps: DataFrame) -> DataFrame:
    """Per request: total step time and the share spent moving data
    (move operations or steps on the data-movement service)."""
    moving = (F.col("operation_type").contains("Move")) | (F.col("location_type") == "DMS")
    g = steps.groupBy("request_id").agg(
        F.sum("total_elapsed_time").cast("long").alias("step_time_ms"),
        F.sum(F.when(moving, F.col("total_elapsed_time")).otherwise(F.lit(0))).cast("long")
        .alias("movement_ms"))
    return g.withColumn("movement_pct", F.when(
        F.col("step_time_ms") != 0,
        F.lit(100.0) * F.col("movement_ms") / F.col("step_time_ms")))


REQUEST_QUEUE_WAIT_SQL = """
SELECT resource_class, COUNT(*) AS requests, COUNT(*) FILTER (WHERE start_time IS NULL) AS queued,
       AVG((epoch_us(start_time) - epoch_us(submit_time)) / 1000.0) AS avg_wait_ms,
       MAX((epoch_us(start_time) - epoch_us(submit_time)) / 1000.0) AS max_wait_ms
FROM exec_requests GROUP BY resource_class
"""

DATA_MOVEMENT_SHARE_SQL = """
SELECT request_id, CAST(SUM(total_elapsed_time) AS BIGINT) AS step_time_ms,
       CAST(COALESCE(SUM(total_elapsed_time) FILTER (
         WHERE operation_type LIKE '%Move%' OR location_type = 'DMS'), 0) AS BIGINT) AS movement_ms,
       CASE WHEN SUM(total_elapsed_time) <> 0 THEN 100.0 * COALESCE(SUM(total_elapsed_time) FILTER (
         WHERE operation_type LIKE '%Move%' OR location_type = 'DMS'), 0) / SUM(total_elapsed_time) END
         AS movement_pct
FROM request_steps GROUP BY request_id
"""
