"""Query history reports: texts, queries, plans and hourly runtime rows.

Runtime rows are aggregated to one row per plan before any join, and texts
(which can be very long) are joined last, to the small aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewarden.functions.clock import days_before

MICROS = 1_000_000.0

STATS_COLUMNS = ["query_text_id", "query_id", "plan_id", "object_name", "query_sql_text",
                 "executions", "avg_duration_s", "min_duration_s", "max_duration_s",
                 "last_execution_time"]


def plan_runtime_stats(queries: DataFrame, plans: DataFrame, runtime: DataFrame) -> DataFrame:
    """Per plan with runtime rows: executions and execution-weighted mean,
    minimum and maximum duration in seconds, with its query and text. The
    last execution time is the query's."""
    per_plan = runtime.groupBy("plan_id").agg(
        F.sum("count_executions").cast("long").alias("executions"),
        F.sum(F.col("avg_duration") * F.col("count_executions")).alias("weighted"),
        F.min("min_duration").alias("min_d"), F.max("max_duration").alias("max_d"))
    avg = F.when(F.col("executions") != 0,
                 F.col("weighted") / F.col("executions") / F.lit(MICROS))
    return (per_plan.join(plans.select("plan_id", "query_id"), "plan_id")
            .join(queries.select("query_id", "query_text_id", "object_name", "query_sql_text",
                                 "last_execution_time"), "query_id")
            .select("query_text_id", "query_id", "plan_id", "object_name", "query_sql_text",
                    "executions", avg.alias("avg_duration_s"),
                    (F.col("min_d") / F.lit(MICROS)).alias("min_duration_s"),
                    (F.col("max_d") / F.lit(MICROS)).alias("max_duration_s"),
                    "last_execution_time"))


RANKED = ["rank", "plan_id", "query_id", "query_text_id", "executions", "avg_duration_s",
          "last_execution_time"]


def _top(stats: DataFrame, order: list, n: int) -> DataFrame:
    top = stats.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def slowest_queries(stats: DataFrame, as_of=None, days: int = 7, n: int = 10) -> DataFrame:
    """Plans of queries run in the last ``days`` with the highest mean
    duration; figures cover all history."""
    recent = stats.filter(F.col("last_execution_time") > days_before(as_of, days))
    return _top(recent, [F.col("avg_duration_s").desc_nulls_last(), F.col("plan_id").asc()],
                n).select(*RANKED)


def latest_queries(stats: DataFrame, n: int = 10) -> DataFrame:
    """Plans of the most recently run queries."""
    return _top(stats, [F.col("last_execution_time").desc(), F.col("plan_id").desc()],
                n).select(*RANKED)


def multi_plan_queries(stats: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Recently run query texts with more than one plan, with runtime
    figures re-weighted over their plans."""
    recent = stats.filter(F.col("last_execution_time") > days_before(as_of, days))
    g = recent.groupBy("query_text_id").agg(
        F.count_distinct("plan_id").alias("plans"),
        F.sum("executions").cast("long").alias("executions"),
        F.sum(F.col("avg_duration_s") * F.col("executions")).alias("weighted"),
        F.min("min_duration_s").alias("min_duration_s"),
        F.max("max_duration_s").alias("max_duration_s"),
        F.max("last_execution_time").alias("last_run"))
    avg = F.when(F.col("executions") != 0, F.col("weighted") / F.col("executions"))
    return g.filter(F.col("plans") > 1).select(
        "query_text_id", "plans", "executions", avg.alias("avg_duration_s"),
        "min_duration_s", "max_duration_s", "last_run")


def plan_counts(queries: DataFrame, plans: DataFrame) -> DataFrame:
    """Queries with more than one plan, by owning object, run or not."""
    j = plans.select("plan_id", "query_id", F.col("last_execution_time").alias("plan_run")) \
        .join(queries.select("query_id", "object_name"), "query_id")
    return (j.groupBy("query_id", "object_name")
            .agg(F.count(F.lit(1)).alias("plans"), F.max("plan_run").alias("last_plan_run"))
            .filter(F.col("plans") > 1))


def plans_for_query(stats: DataFrame, query_text_id: int | None = None, n: int = 10) -> DataFrame:
    """Plans of one query text (by default the text with the most plans,
    ties to the smallest id), smallest plan ids first."""
    if query_text_id is None:
        top = (stats.groupBy("query_text_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("query_text_id").asc()).limit(1).collect())
        if not top:
            return stats.limit(0).select("query_text_id", "plan_id", "query_id", "executions",
                                         "avg_duration_s", "min_duration_s", "max_duration_s")
        query_text_id = top[0]["query_text_id"]
    return (stats.filter(F.col("query_text_id") == F.lit(query_text_id))
            .orderBy("plan_id").limit(n)
            .select("query_text_id", "plan_id", "query_id", "executions", "avg_duration_s",
                    "min_duration_s", "max_duration_s"))


def queries_for_object(stats: DataFrame, name: str) -> DataFrame:
    """Plans issued by one procedure or job (name compared without case)."""
    return (stats.filter(F.lower("object_name") == F.lit(name.lower()))
            .select("plan_id", "query_id", "object_name", "executions", "avg_duration_s",
                    "last_execution_time"))


def plan_regressions(stats: DataFrame, factor: float = 2.0) -> DataFrame:
    """Queries whose slowest plan is at least ``factor`` times slower on
    average than their fastest; ties go to the smaller plan id."""
    ran = stats.filter(F.col("executions") > 0)
    g = ran.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("avg_duration_s", "plan_id")).alias("best"),
        F.max(F.struct(F.col("avg_duration_s"), (-F.col("plan_id")).alias("neg"))).alias("worst"))
    ratio = F.when(F.col("best.avg_duration_s") != 0,
                   F.col("worst.avg_duration_s") / F.col("best.avg_duration_s"))
    return (g.filter(F.col("n") >= 2).select(
        "query_id", F.col("best.plan_id").alias("best_plan_id"),
        (-F.col("worst.neg")).alias("worst_plan_id"),
        F.col("best.avg_duration_s").alias("best_avg_s"),
        F.col("worst.avg_duration_s").alias("worst_avg_s"), ratio.alias("ratio"))
        .filter(F.col("ratio") >= factor))


def runtime_trend_daily(runtime: DataFrame) -> DataFrame:
    """Executions, weighted mean duration, plans and aborted executions per
    UTC day."""
    aborted = F.col("execution_type").isin("Aborted", "Exception")
    g = runtime.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("interval_start") / 86_400_000_000).cast("int")).alias("day")).agg(
        F.sum("count_executions").cast("long").alias("executions"),
        F.sum(F.col("avg_duration") * F.col("count_executions")).alias("weighted"),
        F.count_distinct("plan_id").alias("plans"),
        F.sum(F.when(aborted, F.col("count_executions")).otherwise(F.lit(0)))
        .cast("long").alias("aborted"))
    avg = F.when(F.col("executions") != 0, F.col("weighted") / F.col("executions") / F.lit(MICROS))
    return g.select("day", "executions", avg.alias("avg_duration_s"), "plans", "aborted")


PLAN_RUNTIME_STATS_SQL = """
WITH p AS (
  SELECT plan_id, CAST(SUM(count_executions) AS BIGINT) AS executions,
         SUM(avg_duration * count_executions) AS weighted,
         MIN(min_duration) AS min_d, MAX(max_duration) AS max_d
  FROM plan_runtime GROUP BY plan_id)
SELECT q.query_text_id, q.query_id, p.plan_id, q.object_name, q.query_sql_text, p.executions,
       CASE WHEN p.executions <> 0 THEN p.weighted / p.executions / 1000000.0 END AS avg_duration_s,
       p.min_d / 1000000.0 AS min_duration_s, p.max_d / 1000000.0 AS max_duration_s,
       q.last_execution_time
FROM p JOIN query_plans pl USING (plan_id) JOIN query_catalog q ON q.query_id = pl.query_id
"""

SLOWEST_QUERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_duration_s DESC NULLS LAST, plan_id) AS INTEGER) AS rank,
       plan_id, query_id, query_text_id, executions, avg_duration_s, last_execution_time
FROM ({PLAN_RUNTIME_STATS_SQL})
WHERE last_execution_time > TIMESTAMPTZ '2024-03-25 00:00:00+00'
ORDER BY avg_duration_s DESC NULLS LAST, plan_id LIMIT 10
"""

LATEST_QUERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_execution_time DESC, plan_id DESC) AS INTEGER) AS rank,
       plan_id, query_id, query_text_id, executions, avg_duration_s, last_execution_time
FROM ({PLAN_RUNTIME_STATS_SQL}) ORDER BY last_execution_time DESC, plan_id DESC LIMIT 10
"""

MULTI_PLAN_QUERIES_SQL = f"""
SELECT query_text_id, COUNT(DISTINCT plan_id) AS plans, CAST(SUM(executions) AS BIGINT) AS executions,
       CASE WHEN SUM(executions) <> 0 THEN SUM(avg_duration_s * executions) / SUM(executions) END
         AS avg_duration_s,
       MIN(min_duration_s) AS min_duration_s, MAX(max_duration_s) AS max_duration_s,
       MAX(last_execution_time) AS last_run
FROM ({PLAN_RUNTIME_STATS_SQL})
WHERE last_execution_time > TIMESTAMPTZ '2024-03-25 00:00:00+00'
GROUP BY query_text_id HAVING COUNT(DISTINCT plan_id) > 1
"""

PLAN_COUNTS_SQL = """
SELECT q.query_id, q.object_name, COUNT(*) AS plans, MAX(p.last_execution_time) AS last_plan_run
FROM query_plans p JOIN query_catalog q USING (query_id)
GROUP BY q.query_id, q.object_name HAVING COUNT(*) > 1
"""

PLANS_FOR_QUERY_SQL = f"""
WITH s AS ({PLAN_RUNTIME_STATS_SQL}),
t AS (SELECT query_text_id FROM s GROUP BY query_text_id ORDER BY COUNT(*) DESC, query_text_id LIMIT 1)
SELECT query_text_id, plan_id, query_id, executions, avg_duration_s, min_duration_s, max_duration_s
FROM s WHERE query_text_id = (SELECT query_text_id FROM t) ORDER BY plan_id LIMIT 10
"""

QUERIES_FOR_OBJECT_SQL = f"""
SELECT plan_id, query_id, object_name, executions, avg_duration_s, last_execution_time
FROM ({PLAN_RUNTIME_STATS_SQL}) WHERE lower(object_name) = 'dbo.refresh_mart'
"""

PLAN_REGRESSIONS_SQL = f"""
WITH s AS (SELECT * FROM ({PLAN_RUNTIME_STATS_SQL}) WHERE executions > 0),
g AS (SELECT query_id, COUNT(*) AS n,
             arg_min(plan_id, (avg_duration_s, plan_id)) AS best_plan_id,
             MIN(avg_duration_s) AS best_avg_s,
             arg_max(plan_id, (avg_duration_s, -plan_id)) AS worst_plan_id,
             MAX(avg_duration_s) AS worst_avg_s
      FROM s GROUP BY query_id)
SELECT query_id, best_plan_id, worst_plan_id, best_avg_s, worst_avg_s,
       worst_avg_s / best_avg_s AS ratio
FROM g WHERE n >= 2 AND best_avg_s <> 0 AND worst_avg_s / best_avg_s >= 2
"""

RUNTIME_TREND_DAILY_SQL = """
SELECT CAST(interval_start AS DATE) AS day, CAST(SUM(count_executions) AS BIGINT) AS executions,
       CASE WHEN SUM(count_executions) <> 0
            THEN SUM(avg_duration * count_executions) / SUM(count_executions) / 1000000.0 END
         AS avg_duration_s,
       COUNT(DISTINCT plan_id) AS plans,
       CAST(COALESCE(SUM(count_executions) FILTER (WHERE execution_type IN ('Aborted', 'Exception')), 0)
            AS BIGINT) AS aborted
FROM plan_runtime GROUP BY 1
"""
