"""Jobs over the fact table of a warehouse folder: profiles and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import facts as fx
from tablewarden.operators import profile as pf
from tablewarden.operators.summaries import column_group_density as column_groups
from tablewarden.sources.tables import read_table


def _facts(spark, folder):
    return read_table(spark, folder, "finance_facts")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pf.profile_columns(_facts(spark, folder))


def profile_columns_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return pf.profile_columns_sampled(_facts(spark, folder))


def column_histogram(spark: SparkSession, folder: str, column: str = "date_key",
                     bins: int = 200) -> DataFrame:
    return pf.column_histogram(_facts(spark, folder), column, bins)


def column_histogram_approx(spark: SparkSession, folder: str, column: str = "date_key",
                            bins: int = 200) -> DataFrame:
    return pf.column_histogram_approx(_facts(spark, folder), column, bins)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pf.distinct_counts(_facts(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pf.distinct_counts_approx(_facts(spark, folder))


def hot_key_skew(spark: SparkSession, folder: str, column: str = "account_key",
                 k: int = 20) -> DataFrame:
    return pf.hot_key_skew(_facts(spark, folder), column, k)


def approx_hot_keys(spark: SparkSession, folder: str, column: str = "account_key",
                    share: float = 0.01) -> DataFrame:
    return pf.approx_hot_keys(_facts(spark, folder), column, share)


def ascending_key_gap(spark: SparkSession, folder: str, column: str = "date_key",
                      cutoff: int = 20240630) -> DataFrame:
    return pf.ascending_key_gap(_facts(spark, folder), column, cutoff)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fx.duplicate_fact_rows(_facts(spark, folder))


def partitions_touched_by_load(spark: SparkSession, folder: str) -> DataFrame:
    return fx.partitions_touched_by_load(_facts(spark, folder))


def column_group_density(spark: SparkSession, folder: str) -> DataFrame:
    """How many combinations the columns of the two widest statistics have, to estimate joins on them."""
    return column_groups(_facts(spark, folder), [
        ["date_key", "account_key", "organization_key"],
        ["organization_key", "department_group_key", "scenario_key", "account_key"]])
