"""Streams that keep layout health, request load and command status current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.exprs import ci_equal
from tablewarden.operators import commands as cmd
from tablewarden.operators import layout as lay
from tablewarden.sources.tables import read_stream
from tablewarden.streaming.sinks import batch_folder_sink, latest_by_key, start_sink


def row_group_health_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            pattern: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Keep layout health per partition current as row-group export rows
    arrive. Repeats of a seen group are dropped (state: one key per row
    group); the health sums are a streaming aggregate with one state row per
    partition, emitted in update mode."""
    groups = (read_stream(spark, source, "row_groups", max_files_per_trigger, pattern)
              .filter(F.col("state").isin(list(lay.LIVE_STATES)))
              .dropDuplicates(["file", "group_index"]))
    agg = lay.health_aggregates(groups)
    return start_sink(agg, "update", batch_folder_sink(out, lay.health_measures), checkpoint,
                  available_now)


def current_health(spark: SparkSession, out: str) -> DataFrame:
    """The latest health row of every partition written by the stream."""
    return latest_by_key(spark, out, lay.PART_KEYS).select(*lay.HEALTH_COLUMNS)


def _count_windows(reqs: DataFrame, window: str) -> DataFrame:
    return (reqs.groupBy(F.window("submit_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(ci_equal(F.col("status"), "failed")).alias("failed"),
                 F.sum("total_elapsed_time").cast("long").alias("total_elapsed_ms"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "failed", "total_elapsed_ms"))


def request_monitor_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           window: str = "5 minutes", pattern: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Count requests, failures and time in tumbling windows of submit time.
    Each batch is counted on its own and the batches are summed when read, so
    requests count however late they arrive, and no state is kept."""
    reqs = read_stream(spark, source, "exec_requests", max_files_per_trigger, pattern)
    return start_sink(reqs, "append", batch_folder_sink(out, lambda batch: _count_windows(batch, window)),
                  checkpoint, available_now)


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of every window over all batches of the request monitor."""
    sums = [F.sum(c).alias(c) for c in ("requests", "failed", "total_elapsed_ms")]
    return spark.read.parquet(out).groupBy("window_start", "window_end").agg(*sums)


def command_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Keep the latest state of every maintenance command. Each batch is
    folded by key and appended; since the fold is a max, folding the
    appended batches again gives the same result as folding the whole log,
    whatever the order events arrived in. No streaming state is kept."""
    log = read_stream(spark, source, "command_log", max_files_per_trigger, pattern)
    return start_sink(log, "append", batch_folder_sink(out, cmd.fold_events), checkpoint,
                  available_now)


def command_status(spark: SparkSession, out: str) -> DataFrame:
    """Current status of every command written by the command stream."""
    folded = cmd.fold_events(spark.read.parquet(out).drop("batch_id"))
    return cmd.with_status(folded).select("run_id", "seq", "command_type", "start_time",
                                          "end_time", "status", "error_number")
