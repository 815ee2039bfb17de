"""Durations, statistics detail and refresh choice on small made-up rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablewarden.operators import drift as dr
from tablewarden.operators import query_store as qs
from tablewarden.operators import requests as req
from tablewarden.schemas import STAT_CATALOG

QUEUE = "seq int, object_id long, partition string, action string, row_count long"
MODEL = "command_type string, n long, slope double, intercept double"


def test_request_quantiles_per_class(spark):
    rows = [("small", "Completed", i) for i in range(1, 101)] + [("small", "Failed", 9000), (None, "COMPLETED", 7)]
    requests = spark.createDataFrame(rows, "resource_class string, status string, total_elapsed_time long")
    got = {r["resource_class"]: tuple(r)[1:] for r in req.request_duration_quantiles(requests).collect()}
    assert got == {"small": (100, 50, 90, 99), None: (1, 7, 7, 7)}


def test_statistics_detail_and_refresh(spark):
    at = dt.datetime(2024, 1, 1)
    stats = spark.createDataFrame(
        [(1, "dbo", "t", 1, "s1", True, False, None, at, ["DateKey", "b"]),
         (1, "dbo", "t", 2, "s2", False, True, "b > 1", None, ["b"]),
         (1, "dbo", "t", 3, "s3", False, False, None, at, ["datekey"]),
         (2, "dbo", "fresh", 1, "s4", True, False, None, at, ["DateKey"]),
         (3, "dbo", "unknown", 1, "s5", True, False, None, at, ["DateKey"])], STAT_CATALOG)
    drift = spark.createDataFrame([(1, 100, 200, 50.0, 100), (2, 100, 100, 0.0, 100)],
                                  "object_id long, recorded_rows long, actual_rows long, "
                                  "stats_difference_percent double, stats_sample_rate int")
    detail = {r["stat_name"]: (r["stat_columns"], r["origin"], r["filter_definition"], r["actual_rows"])
              for r in dr.stats_detail(stats, drift).collect()}
    assert detail == {"s1": ("DateKey,b", "auto", None, 200), "s2": ("b", "user", "b > 1", 200),
                      "s3": ("datekey", "system", None, 200), "s4": ("DateKey", "auto", None, 100)}
    chosen = dr.recommend_column_refresh(stats, drift, "%.%.datekey", level=20).collect()
    assert [(r["stat_name"], r["column_name"], r["sample_rate"]) for r in chosen] == [("s1", "DateKey", 100)]


def test_hours_and_days_are_utc_in_any_session_zone(spark):
    at = "timestamp_seconds(1704065400)"  # 2023-12-31 23:30 UTC, already January in Kolkata
    requests = spark.range(1).selectExpr(f"{at} AS submit_time", "'Completed' AS status", "5L AS total_elapsed_time")
    runtime = spark.range(1).selectExpr(f"{at} AS interval_start", "'Regular' AS execution_type", "1L AS plan_id",
                                        "2L AS count_executions", "3D AS avg_duration")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = req.hourly_request_load(requests).select(F.unix_seconds("hour")).first()[0]
        day = qs.runtime_trend_daily(runtime).first()["day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == 1704065400 - 1800 and day == dt.date(2023, 12, 31)
