"""Statistics-drift jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import drift as dr
from tablewarden.operators import layout as lay
from tablewarden.sources.tables import read_table

AS_OF = "2024-04-01 00:00:00"


def _drift(spark, folder):
    return dr.table_drift(read_table(spark, folder, "recorded_counts"),
                          lay.count_rows(read_table(spark, folder, "row_groups")))


def table_drift(spark: SparkSession, folder: str) -> DataFrame:
    return _drift(spark, folder)


def partition_drift(spark: SparkSession, folder: str) -> DataFrame:
    return dr.partition_drift(read_table(spark, folder, "recorded_counts"),
                              lay.count_rows(read_table(spark, folder, "row_groups")))


def stats_detail(spark: SparkSession, folder: str) -> DataFrame:
    return dr.stats_detail(read_table(spark, folder, "stat_catalog"), _drift(spark, folder))


def overlapping_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dr.overlapping_stats(read_table(spark, folder, "stat_catalog"))


def recommend_table_refresh(spark: SparkSession, folder: str, level=20,
                            sample=None) -> DataFrame:
    return dr.recommend_table_refresh(_drift(spark, folder), level, sample)


def recommend_column_refresh(spark: SparkSession, folder: str, spec: str = "%.%.DateKey",
                             level=20, sample=None) -> DataFrame:
    return dr.recommend_column_refresh(read_table(spark, folder, "stat_catalog"),
                                       _drift(spark, folder), spec, level, sample)


def missing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dr.missing_stats(read_table(spark, folder, "recorded_counts"),
                            lay.count_rows(read_table(spark, folder, "row_groups")))


def stale_stats_age(spark: SparkSession, folder: str, as_of=AS_OF,
                    max_age_days: int = 30) -> DataFrame:
    return dr.stale_stats_age(read_table(spark, folder, "stat_catalog"), as_of, max_age_days)


def unprofiled_leading_columns(spark: SparkSession, folder: str) -> DataFrame:
    return dr.unprofiled_leading_columns(read_table(spark, folder, "table_catalog"),
                                         read_table(spark, folder, "stat_catalog"))
