"""Layout-health jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import drift as dr
from tablewarden.operators import layout as lay
from tablewarden.operators import selection as sel
from tablewarden.sources.tables import read_table


def _rg(spark, folder):
    return read_table(spark, folder, "row_groups")


def layout_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every table partition in the row-group export."""
    return lay.layout_health(_rg(spark, folder))


def recommend_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Default layout actions per partition."""
    return lay.recommend_compaction(lay.layout_health(_rg(spark, folder)))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows per table partition."""
    return lay.count_rows(_rg(spark, folder))


def trim_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each compressed group is short."""
    return lay.trim_reasons(_rg(spark, folder))


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Space per file."""
    return lay.table_sizes(_rg(spark, folder))


def distribution_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of live rows over distributions per table."""
    return lay.distribution_skew(_rg(spark, folder))


def compaction_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Row groups saved by rewriting the chosen partitions."""
    return lay.compaction_savings(_rg(spark, folder))


def compaction_bin_packing(spark: SparkSession, folder: str) -> DataFrame:
    """First-fit plan of new files for partitions chosen for compaction."""
    return lay.compaction_bin_packing(_rg(spark, folder))


def select_tables(spark: SparkSession, folder: str,
                  spec: str = "%.Fact%, -stg.%") -> DataFrame:
    """Catalog tables chosen by a rule spec."""
    return sel.select_tables(read_table(spark, folder, "table_catalog"), spec)


def select_columns(spark: SparkSession, folder: str,
                   spec: str = "%.%.%Key, -%.%.DateKey") -> DataFrame:
    """Catalog columns chosen by a rule spec."""
    return sel.select_columns(read_table(spark, folder, "table_catalog"), spec)


def table_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One health row per columnstore table."""
    rg = _rg(spark, folder)
    drift = dr.table_drift(read_table(spark, folder, "recorded_counts"), lay.count_rows(rg))
    return lay.table_health_summary(read_table(spark, folder, "table_catalog"), rg, drift)


def table_space_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Space per table."""
    return lay.table_space_summary(_rg(spark, folder))
