"""Streams give the batch answer, also when stopped and restarted."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from tablewarden.operators import layout as lay
from tablewarden.plans import streams
from tablewarden.schemas import FACT_COLUMNS
from tablewarden.sources.tables import read_table
from tablewarden.streaming import monitors, queries
from tablewarden.streaming.ingest import ingest_facts_to_end
from tablewarden.streaming.sinks import run_to_end


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _split(spark, df, folder, name, parts):
    """Write ``df`` as ``parts`` files named like an arriving table."""
    tmp = os.path.join(tempfile.mkdtemp(prefix="tw-split-", dir="/tmp"), "d")
    df.repartition(parts).write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    out = []
    for i, f in enumerate(files):
        out.append((os.path.join(tmp, f), os.path.join(folder, f"{name}-{i:03d}.parquet")))
    return out


def test_fact_ingest_restart_is_exactly_once(spark, folder):
    facts = read_table(spark, folder, "finance_facts")
    src = tempfile.mkdtemp(prefix="tw-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="tw-out-", dir="/tmp")
    moves = _split(spark, facts.unionByName(facts.limit(200)), src, "finance_facts", 6)
    for a, b in moves[:3]:
        os.link(a, b)
    ingest_facts_to_end(spark, src, f"{work}/t", f"{work}/ck", max_files_per_trigger=1)
    for a, b in moves[3:]:
        os.link(a, b)
    back = ingest_facts_to_end(spark, src, f"{work}/t", f"{work}/ck", max_files_per_trigger=1)
    assert _rows(back, FACT_COLUMNS) == Counter(set(_rows(facts, FACT_COLUMNS)))
    assert back.filter(F.col("load_year") != F.floor(F.col("date_key") / 10000)).count() == 0


def test_row_group_health_stream_restart(spark, folder):
    rg = read_table(spark, folder, "row_groups")
    src = tempfile.mkdtemp(prefix="tw-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="tw-out-", dir="/tmp")
    moves = _split(spark, rg.unionByName(rg.limit(50)), src, "row_groups", 4)
    for a, b in moves[:2]:
        os.link(a, b)
    run_to_end(monitors.row_group_health_stream(spark, src, f"{work}/o", f"{work}/ck",
                                                max_files_per_trigger=1))
    for a, b in moves[2:]:
        os.link(a, b)
    run_to_end(monitors.row_group_health_stream(spark, src, f"{work}/o", f"{work}/ck",
                                                max_files_per_trigger=1))
    got = monitors.current_health(spark, f"{work}/o")
    assert _rows(got, lay.HEALTH_COLUMNS) == _rows(lay.layout_health(rg), lay.HEALTH_COLUMNS)


def test_request_monitor_matches_batch(spark, folder):
    got = streams.streaming_request_monitor(spark, folder)
    reqs = read_table(spark, folder, "exec_requests")
    want = (reqs.groupBy(F.window("submit_time", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.lower("status") == "failed").alias("failed"),
                 F.sum("total_elapsed_time").alias("total_elapsed_ms"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "failed", "total_elapsed_ms"))
    cols = ["window_start", "window_end", "requests", "failed", "total_elapsed_ms"]
    assert _rows(got, cols) == _rows(want, cols)


def test_request_monitor_counts_late_requests(spark, small_folder):
    reqs = read_table(spark, small_folder, "exec_requests")
    src = tempfile.mkdtemp(prefix="tw-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="tw-out-", dir="/tmp")
    moves = _split(spark, reqs.orderBy(F.col("submit_time").desc()), src, "exec_requests", 4)
    for part in (moves[:2], moves[2:]):  # the newest first, and a restart in between
        for a, b in part:
            os.link(a, b)
        run_to_end(monitors.request_monitor_stream(spark, src, f"{work}/o", f"{work}/ck", max_files_per_trigger=1))
    assert monitors.window_counts(spark, f"{work}/o").agg(F.sum("requests")).first()[0] == reqs.count()


def test_running_queries_resume_and_stay_ended(spark, folder):
    """Lines arrive in reverse, in folders of part files, with a restart after each; at the end some come again."""
    lines = spark.read.parquet(os.path.join(folder, "event_log.parquet"))
    src = tempfile.mkdtemp(prefix="tw-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="tw-out-", dir="/tmp")
    part = F.pmod(F.xxhash64("log_dir", "file_name", "line_no"), F.lit(3))
    for k in range(3):
        lines.filter(part == k).orderBy(F.col("line_no").desc()).write.parquet(f"{src}/event_log-{k}.parquet")
        run_to_end(queries.running_queries_stream(spark, src, f"{work}/o", f"{work}/ck", max_files_per_trigger=2))
    want = _rows(streams.streaming_running_queries(spark, folder), RUNNING)
    assert _rows(queries.running_queries(spark, f"{work}/o"), RUNNING) == want and want
    lines.filter(part == 1).write.parquet(f"{src}/event_log-again.parquet")
    run_to_end(queries.running_queries_stream(spark, src, f"{work}/o", f"{work}/ck"))
    assert _rows(queries.running_queries(spark, f"{work}/o"), RUNNING) == want


RUNNING = ["log_dir", "execution_id", "command", "start_time", "tasks_planned", "tasks_done", "tasks_failed",
           "tasks_running"]
