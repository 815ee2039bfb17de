"""Checks on raw fact rows: repeated loads and late rows per load batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: So many rows are compared in one task, which takes a few hundred MB.
ROWS_PER_TASK = 2_000_000


def duplicate_fact_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once (all columns equal, nulls equal), with
    their number of copies.

    Most rows are alone, so counting them before they are dealt out would only
    fill the memory of the tasks that read large files."""
    tasks = -(-df.count() // ROWS_PER_TASK)
    return (df.repartition(max(tasks, 1), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def key_to_date(date_key: F.Column) -> F.Column:
    """A yyyyMMdd integer as a date; null when it is not a real date."""
    return F.try_to_date(F.lpad(date_key.cast("string"), 8, "0"), "yyyyMMdd")


def partitions_touched_by_load(df: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load batch: rows, yearly partitions written, newest year and rows
    dated more than ``late_days`` before the batch's newest date.

    Rows are first counted per (batch, date), so the per-batch window sees
    one row per distinct date, however large the batch.
    """
    per_day = df.groupBy("lineage_key", "date_key").agg(F.count(F.lit(1)).alias("n"))
    newest = F.max("date_key").over(Window.partitionBy("lineage_key"))
    d = (per_day.withColumn("newest_key", newest)
         .withColumn("late", F.datediff(key_to_date(F.col("newest_key")),
                                        key_to_date(F.col("date_key"))) > late_days))
    year = F.floor(F.col("date_key") / 10000).cast("int")
    return d.groupBy("lineage_key").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct(year).cast("int").alias("partitions"),
        F.max(year).alias("newest_year"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(F.lit(0))).cast("long")
        .alias("late_rows"))


DUPLICATE_FACT_ROWS_SQL = """
SELECT account_key, scenario_key, department_group_key, date_key, organization_key, amount,
       entry_date, lineage_key, COUNT(*) AS copies
FROM finance_facts GROUP BY ALL HAVING COUNT(*) > 1
"""

PARTITIONS_TOUCHED_BY_LOAD_SQL = """
WITH d AS (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS dt,
                  MAX(date_key) OVER (PARTITION BY lineage_key) AS newest_key
           FROM finance_facts)
SELECT lineage_key, COUNT(*) AS rows, CAST(COUNT(DISTINCT date_key // 10000) AS INTEGER) AS partitions,
       CAST(MAX(date_key // 10000) AS INTEGER) AS newest_year,
       COUNT(*) FILTER (WHERE strptime(CAST(newest_key AS VARCHAR), '%Y%m%d')::DATE - dt > 30) AS late_rows
FROM d GROUP BY lineage_key
"""
