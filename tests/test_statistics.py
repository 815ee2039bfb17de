"""Saved profiles and statistics that follow their table, over small tables made for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import summaries
from tablewarden.session import workspace


def facts(spark, start, end, part):
    """Numbers with a null in every third row, and a column without any value."""
    return (spark.range(start, end, 1, 1).withColumn("n", F.when(F.col("id") % 3 != 0, F.col("id") % 50))
            .withColumn("none", F.lit(None).cast("date")).withColumn("part", F.lit(part)))


def expected(spark, path, reread):
    out = set()
    for keys in (["part"], []):
        for c in ("id", "n", "none"):
            rows = spark.read.parquet(path).groupBy(*keys).agg(
                F.count(F.lit(1)), F.count_if(F.col(c).isNull()), F.count_distinct(c),
                F.min(c).cast("string"), F.max(c).cast("string")).collect()
            out |= {(r[0] if keys else None, c, *r[len(keys):], (r[0] in reread) if keys else bool(reread)) for r in rows}
    return out


def test_column_groups(spark):
    rows = [(1, None), (None, 1), (1, 1), (1, 1), (None, None)]
    got = {r.leading_columns: tuple(r)[1:] for r in summaries.column_group_density(
        spark.createDataFrame(rows, "a int, b int"), [["a", "b"], ["b"]]).collect()}
    assert got == {"a": (2, 0.5, 2.5), "a,b": (4, 0.25, 1.25), "b": (2, 0.5, 2.5)}
    empty = summaries.column_group_density(spark.createDataFrame([], "a int"), [["a"]]).first()
    assert tuple(empty) == ("a", 0, None, None)


@pytest.fixture
def statistics(spark):
    """Statistics of 50 rows: one by hand and one automatic on id, one automatic on n, one of the engine's own on part."""
    path = workspace(spark, "stats")
    rows = [(1, "dbo", "t", k, name, auto, user, None, None, [c], 50, 0, 50, "0", "49", 100) for k, name, auto, user, c in
            [(1, "by_hand", False, True, "id"), (2, "auto_id", True, False, "id"), (3, "auto_n", True, False, "n"),
             (4, "own", False, False, "part")]]
    spark.createDataFrame(rows, "object_id long, schema_name string, table_name string, stat_id int, stat_name string, "
                          "auto_created boolean, user_created boolean, filter_definition string, last_updated timestamp, "
                          "column_names array<string>, row_count long, null_count long, distinct_count long, "
                          "min_value string, max_value string, sample_rate int").write.parquet(path)
    return path


def counts(stats):
    return {r.stat_name: (r.row_count, r.null_count, r.distinct_count, r.max_value) for r in stats.collect()}


OLD = (50, 0, 50, "49")
