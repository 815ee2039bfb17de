"""Profiles, histograms, distinct counts and heavy hitters of the fact table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tablewarden.operators import facts as fx
from tablewarden.operators import profile as pf
from tablewarden.plans import facts as jobs
from tablewarden.sources.tables import read_table

CASES = [
    (jobs.profile_columns, pf.PROFILE_COLUMNS_SQL),
    (jobs.distinct_counts, pf.DISTINCT_COUNTS_SQL),
    (jobs.column_histogram, pf.COLUMN_HISTOGRAM_SQL),
    (jobs.hot_key_skew, pf.HOT_KEY_SKEW_SQL),
    (jobs.ascending_key_gap, pf.ASCENDING_KEY_GAP_SQL),
    (jobs.duplicate_fact_rows, fx.DUPLICATE_FACT_ROWS_SQL),
    (jobs.partitions_touched_by_load, fx.PARTITIONS_TOUCHED_BY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def _sorted_keys(folder):
    _, rows = duck(folder, "SELECT date_key FROM finance_facts WHERE date_key IS NOT NULL "
                           "ORDER BY 1")
    return [r[0] for r in rows]


def test_histogram_brute_force(spark, folder):
    """Bins built literally: bounds at ranks ceil(i*N/B), first bound >= value."""
    vals = _sorted_keys(folder)
    n, b = len(vals), 200
    bounds = sorted(set(vals[math.ceil(i * n / b) - 1] for i in range(1, b + 1)))
    want = []
    for i, ub in enumerate(bounds):
        lb_excl = bounds[i - 1] if i else None
        members = [v for v in vals if v <= ub and (lb_excl is None or v > lb_excl)]
        want.append((i + 1, min(members), ub, len(members), len(set(members))))
    got = [tuple(r) for r in jobs.column_histogram(spark, folder).orderBy("bin").collect()]
    assert got == want


def test_histogram_approx_bounds(spark, folder):
    vals = _sorted_keys(folder)
    n = len(vals)
    got = jobs.column_histogram_approx(spark, folder).orderBy("bin").collect()
    assert 0 < len(got) <= 200
    assert sum(r["rows"] for r in got) == n
    for prev, cur in zip(got, got[1:]):
        assert prev["upper"] < cur["lower"]
    rank_of_upper = [sum(1 for v in vals if v <= r["upper"]) for r in got]
    targets = [math.ceil(i * n / 200) for i in range(1, 201)]
    for rank in rank_of_upper:
        assert min(abs(rank - t) for t in targets) <= max(1, 0.01 * n)


def test_distinct_counts_approx(spark, folder):
    exact = jobs.distinct_counts(spark, folder).first().asDict()
    approx = jobs.distinct_counts_approx(spark, folder).first().asDict()
    for c, e in exact.items():
        if e <= 100:
            assert approx[c] == e, c
        else:
            assert abs(approx[c] - e) <= 0.1 * e, c


def test_hot_keys_match_exact_counts(spark, folder):
    _, rows = duck(folder, "SELECT account_key, COUNT(*) FROM finance_facts GROUP BY 1")
    n = sum(r[1] for r in rows)
    got = {r["account_key"]: r["rows_est"] for r in jobs.approx_hot_keys(spark, folder).collect()}
    for key, c in rows:
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert key not in got


def test_hot_keys_shuffle_join_matches_broadcast(spark, folder):
    """With no room to broadcast, the candidates are joined by a shuffle and the
    result is the same."""
    facts = read_table(spark, folder, "finance_facts")
    wide = {tuple(r) for r in pf.approx_hot_keys(facts, "account_key").collect()}
    narrow = {tuple(r) for r in pf.approx_hot_keys(facts, "account_key",
                                                   broadcast_max_rows=0).collect()}
    assert wide == narrow and wide


def test_sampled_profile_bounds(spark, small_folder):
    exact = {r["column_name"]: r for r in jobs.profile_columns(spark, small_folder).collect()}
    got = jobs.profile_columns_sampled(spark, small_folder).collect()
    assert len(got) == 8
    for r in got:
        e = exact[r["column_name"]]
        p = r["sample_rate"] / 100
        assert r["row_count"] == e["row_count"]
        nulls = e["null_count"]
        assert abs(r["null_count_est"] - nulls) <= 4 * math.sqrt(nulls * (1 - p) / p) + 1 / p
        assert r["distinct_seen"] <= e["distinct_count"]
        if e["distinct_count"]:
            assert r["distinct_seen"] >= 1


def test_adaptive_rate_table():
    assert [pf.adaptive_sample_rate(n) for n in
            (0, 1000, 100_000, 1_000_000, 1_000_001, 10 ** 7, 10 ** 8, 100_000_100, 10 ** 9,
             10 ** 10)] == [100, 100, 100, 100, 99, 31, 10, 9, 3, 1]


def test_repeated_rows_are_counted_in_as_many_tasks_as_rows_need(spark, monkeypatch):
    monkeypatch.setattr(fx, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id % 600 AS a", "nullif(id % 2, 0) AS b")
    got = fx.duplicate_fact_rows(rows).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["a"], r["b"], r["copies"]) for r in got if r["b"]) == [(i, 1, 2) for i in range(1, 400, 2)]
    assert len(got) == 400 and len({r["task"] for r in got}) > 5
