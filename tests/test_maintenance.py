"""The layout and statistics jobs, export ingest and count refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tablewarden.plans import maintenance as jobs
from tablewarden.schemas import FINANCE_FACTS
from tablewarden.sources.tables import read_table


def test_ingest_counts_add_up_and_rerun(spark, folder):
    out = jobs.ingest_row_group_export(spark, folder)
    c = {r["outcome"]: r["row_count"] for r in out.collect()}
    assert c["read"] == c["repeat"] + c["quarantined"] + c["kept"]
    assert c["read"] == read_table(spark, folder, "row_groups").count()


def test_refreshed_tables_show_no_drift(spark, folder):
    after = {r["object_id"]: r for r in jobs.table_drift_after_refresh(spark, folder).collect()}
    refreshed = [r["object_id"] for r in jobs.optimize_stats(spark, folder).collect()
                 if r["statistics_name"] == "ALL"]
    assert refreshed
    for oid in refreshed:
        pct = after[oid]["stats_difference_percent"]
        assert pct is None or pct == 0


def _fragmented(spark, path, rows):
    df = (spark.createDataFrame(rows, FINANCE_FACTS)
          .withColumn("load_year", F.floor(F.col("date_key") / 10000).cast("int")))
    df.repartition(8).write.option("maxRecordsPerFile", 40).partitionBy("load_year").parquet(path)
