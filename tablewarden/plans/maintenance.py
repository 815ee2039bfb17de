"""Maintenance jobs over a warehouse folder: the layout and statistics
optimizers (as dry runs over the exported metadata), export ingest, count
refresh, statistics pruning and the time-budget schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import commands as cmd
from tablewarden.operators import drift as dr
from tablewarden.operators import layout as lay
from tablewarden.operators import maintenance as mt
from tablewarden.session import workspace
from tablewarden.sources.tables import read_table

AS_OF = "2024-04-01 00:00:00"
BUDGET_SECONDS = 4 * 3600


def optimize_layout(spark: SparkSession, folder: str, spec: str = "ALL") -> DataFrame:
    """Dry run of the layout job: the work queue it would carry out."""
    return mt.optimize_layout(spark, read_table(spark, folder, "table_catalog"),
                              read_table(spark, folder, "row_groups"), spec)


def _stats_queue(spark, folder, spec="ALL"):
    return mt.optimize_stats(spark, read_table(spark, folder, "table_catalog"),
                             read_table(spark, folder, "stat_catalog"),
                             read_table(spark, folder, "recorded_counts"),
                             read_table(spark, folder, "row_groups"), spec)


def optimize_stats(spark: SparkSession, folder: str, spec: str = "ALL") -> DataFrame:
    """Dry run of the statistics job: the refresh queue it would carry out."""
    return _stats_queue(spark, folder, spec)


def ingest_row_group_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the row-group export into a fresh folder; outcome counts."""
    return mt.ingest_row_group_export(read_table(spark, folder, "row_groups"),
                                      workspace(spark, "row_group_export"))


def save_profile_counts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Merge fresh counts of the tables the statistics job would refresh
    into the recorded counts; write and return the merged table."""
    refreshed = _stats_queue(spark, folder).filter(F.col("statistics_name") == "ALL")
    merged = mt.save_profile_counts(
        read_table(spark, folder, "recorded_counts"),
        lay.count_rows(read_table(spark, folder, "row_groups")), refreshed, as_of)
    target = workspace(spark, "recorded_counts")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def drop_overlapping_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statistics table without redundant auto statistics, log
    each drop, and return what remains."""
    base = workspace(spark, "stat_catalog")
    pruned = mt.prune_overlapping_stats(spark, read_table(spark, folder, "stat_catalog"),
                                        f"{base}/stats", f"{base}/log")
    return pruned.select("object_id", "stat_id", "stat_name")


def maintenance_budget_schedule(spark: SparkSession, folder: str,
                                budget_s: float = BUDGET_SECONDS) -> DataFrame:
    """The layout work queue with estimated durations learned from the
    command log, and which actions fit the time budget."""
    catalog = read_table(spark, folder, "table_catalog")
    rg = read_table(spark, folder, "row_groups")
    queue = mt.layout_work_queue(catalog, rg)
    model = cmd.fit_duration_model(cmd.training_rows(read_table(spark, folder, "command_log")))
    return cmd.budget_schedule(queue, model, budget_s)


def table_drift_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every table measured against the refreshed counts."""
    merged = save_profile_counts(spark, folder)
    return dr.table_drift(merged, lay.count_rows(read_table(spark, folder, "row_groups")))
