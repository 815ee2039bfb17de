"""Refresh the saved statistics of one table: only stale ones, of chosen columns.

The statistics table has one row per statistic with the profile of its leading column and
the full row count that the profile describes. Each statistic is replaced or dropped on
its own (``writes.upsert_rows``) as soon as its command is done, so a run that stops keeps
what it has finished, and the next one takes up the rest: whether a statistic is stale
follows from its own row count.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.exprs import ratio_units
from tablewarden.operators import commands as cmd
from tablewarden.operators import profile as pf
from tablewarden.operators.drift import overlapping_stats
from tablewarden.operators.selection import match_columns
from tablewarden.operators.writes import upsert_rows

#: What identifies a statistic, and what a refresh replaces.
KEY = ["object_id", "stat_id"]
PROFILE = ["row_count", "null_count", "distinct_count", "min_value", "max_value", "sample_rate"]


def stale_statistics(stats: DataFrame, rows: int, level: int | None = None) -> DataFrame:
    """Statistics whose table has changed enough since their profile: by ``level`` percent of
    its ``rows`` (rounded half-up to 2 decimals), or by sqrt(1000 * rows) rows."""
    changed = F.abs(F.lit(rows) - F.col("row_count"))
    exact = changed.cast("decimal(38,0)")
    by_size = F.lit(rows > 0) & (exact * exact >= F.lit(1000 * rows).cast("decimal(38,0)"))
    if level is None:
        return stats.filter(by_size)
    percent = ratio_units(changed * 100, F.lit(rows), 2)
    return stats.filter(by_size | (changed > 0) & F.coalesce(percent >= level * 100, F.lit(False)))


def refresh_statistics(spark: SparkSession, table: DataFrame, stats_path: str, log_path: str, spec: str,
                       level: int | None = None, sample: int | None = None, drop_overlapping: bool = False,
                       time_limit: float | None = None, run_id: str | None = None,
                       database: str = "warehouse") -> DataFrame:
    """Drop redundant auto-created statistics if asked to, then profile ``table`` again for stale
    ones whose leading column the column rules of ``spec`` choose. Returns the statistics table.

    The table at ``stats_path`` has the columns of the statistics catalog, ``row_count``,
    ``null_count``, ``distinct_count``, ``min_value``, ``max_value`` and ``sample_rate``. A refresh scans
    only the statistic's leading column, in full or on ``sample`` percent of the rows. Every
    command is logged when it starts and when it ends; one that fails is logged with its error
    and leaves its statistic as it was. No command begins after ``time_limit`` seconds.
    """
    run_id, began, seq = run_id or f"stats-{uuid.uuid4().hex[:12]}", time.monotonic(), 0
    rows = table.count()
    stats = spark.read.parquet(stats_path)
    gone = overlapping_stats(stats).groupBy(*KEY).agg(F.min("covering_stat_name").alias("covering"))
    drops = stats.join(gone, KEY).checkpoint() if drop_overlapping else stats.limit(0)
    leading = F.try_element_at("column_names", F.lit(1))
    stale = (stale_statistics(stats, rows, level).filter(F.col("auto_created") | F.col("user_created"))
             .withColumn("column_name", leading).filter(F.col("column_name").isNotNull())
             .join(drops.select(*KEY), KEY, "left_anti"))
    chosen = match_columns(stale.select(*KEY, "schema_name", "table_name", "column_name"), spec).select(*KEY)
    queue = stale.join(chosen, KEY).checkpoint()

    def refresh(row) -> None:
        column = [row["column_name"]]
        fresh = (pf.profile_columns(table, column) if sample in (None, 100) else
                 pf.profile_columns_sampled(table, sample, column)
                 .withColumnsRenamed({"null_count_est": "null_count", "distinct_seen": "distinct_count"}))
        old = queue.filter((F.col("object_id") == row["object_id"]) & (F.col("stat_id") == row["stat_id"]))
        new = (old.drop("column_name", *PROFILE)
               .join(fresh.select(F.lit(row["object_id"]).alias("object_id"), F.lit(row["stat_id"]).alias("stat_id"),
                                  *PROFILE), KEY)
               .withColumn("last_updated", F.lit(dt.datetime.now(dt.timezone.utc))))
        upsert_rows(stats_path, new.checkpoint(), KEY)

    def drop(row) -> None:
        one = drops.filter((F.col("object_id") == row["object_id"]) & (F.col("stat_id") == row["stat_id"]))
        upsert_rows(stats_path, one, KEY, remove=True)

    work: list[tuple[str, Callable, object, dict]] = [
        ("DROP_STATISTICS", drop, row, {"OverlappingStatistic": row["covering"]})
        for row in drops.orderBy(*KEY).collect()] + [
        ("UPDATE_STATISTICS", refresh, row, {"RecordedRows": row["row_count"], "ActualRows": rows,
                                             "Columns": row["column_name"]})
        for row in queue.orderBy(*KEY).collect()]
    for kind, run, row, details in work:
        if time_limit is not None and time.monotonic() - began >= time_limit:
            break
        seq += 1
        event = dict(run_id=run_id, seq=seq, database=database, schema=row["schema_name"], table=row["table_name"],
                     statistics_name=row["stat_name"], partition=None, details=details, command_type=kind,
                     command=f"{kind.split('_')[0].lower()} statistics {row['schema_name']}.{row['table_name']}"
                             f".{row['stat_name']}", start=dt.datetime.now(dt.timezone.utc))
        cmd.append_events(spark, log_path, [cmd.command_events(**event)])
        error = None
        try:
            run(row)
        except Exception as problem:  # it is logged, and the next command runs
            error = problem
        cmd.append_events(spark, log_path, [cmd.command_events(
            **event, end=dt.datetime.now(dt.timezone.utc), error_number=error and 50000,
            error_message=error and str(error))])
    return spark.read.parquet(stats_path)
