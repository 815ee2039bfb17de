"""Table writes and rewrites on small tables the tests build.

Rows include null keys and amounts, exact repeats and a partition that
loses every row, so rewrites must keep the multiset of live rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tablewarden.schemas import FINANCE_FACTS
from tablewarden.sources.footers import row_group_export, scan_row_groups


def _rows():
    rows = []
    for i in range(3000):
        year = 2019 + i % 3
        amount = None if i % 97 == 0 else Decimal(i % 500) / 4
        dept = None if i % 11 == 0 else i % 5
        rows.append((1001 if i % 7 == 0 else i, 1 + i % 3, dept, year * 10000 + 101 + i % 28,
                     i % 13, amount, dt.date(year, 1, 1 + i % 28), i // 100))
    rows += rows[:50]  # exact repeats
    rows.append((5, 1, 3, 20220105, 1, Decimal("1.00"), dt.date(2022, 1, 5), 99))  # only row of 2022
    return rows


@pytest.fixture
def table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tw-t-", dir="/tmp"), "t")
    df = (spark.createDataFrame(_rows(), FINANCE_FACTS)
          .withColumn("load_year", F.floor(F.col("date_key") / 10000).cast("int")))
    df.repartition(6).write.option("maxRecordsPerFile", 100).partitionBy("load_year").parquet(path)
    return path


def _multiset(df):
    return Counter(tuple(r) for r in df.select(*[f.name for f in FINANCE_FACTS.fields]).collect())


def test_scan_row_groups_counts(spark, table):
    groups = scan_row_groups(spark, table, F.col("scenario_key") == 3).toPandas()
    t = spark.read.parquet(table)
    per_year = {r["load_year"]: (r["n"], r["d"]) for r in t.groupBy("load_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("scenario_key") == 3).alias("d")).collect()}
    got = groups.groupby("partition")[["total_rows", "deleted_rows"]].sum()
    for year, (n, d) in per_year.items():
        assert tuple(got.loc[f"load_year={year}"]) == (n, d)
    assert not groups.duplicated(["file", "group_index"]).any()
    assert set(groups["state"]) == {1}


def test_row_group_export_matches_per_table_scans(spark, table):
    # a second table whose root shares the first one's name as a prefix
    other = table + "2"
    spark.read.parquet(table).filter("load_year = 2020").repartition(2).write \
        .partitionBy("load_year").parquet(other)

    class Ref:
        def __init__(self, path, deletes):
            self.path, self.deletes = path, deletes
            self.schema_name, self.table_name = "dbo", os.path.basename(path)

    refs = {4: Ref(other, None), 3: Ref(table, F.col("scenario_key") == 3)}
    got = row_group_export(spark, refs).toPandas()
    assert set(got["object_id"]) == {3, 4}
    assert set(got.loc[got["object_id"] == 4, "table_name"]) == {"t2"}
    cols = ["partition", "file", "group_index", "state", "total_rows", "deleted_rows", "bytes"]
    for oid, ref in refs.items():
        want = scan_row_groups(spark, ref.path, ref.deletes).toPandas()
        mine = got.loc[got["object_id"] == oid, cols]
        key = ["file", "group_index"]
        assert mine.sort_values(key).reset_index(drop=True).equals(
            want[cols].sort_values(key).reset_index(drop=True))
    assert got.loc[got["object_id"] == 4, "deleted_rows"].sum() == 0
    assert got.loc[got["object_id"] == 3, "deleted_rows"].sum() == \
        spark.read.parquet(table).filter("scenario_key = 3").count()
