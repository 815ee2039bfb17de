"""Selection rules, drift thresholds and refresh choices at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.operators import drift as dr
from tablewarden.operators import selection as sel
from tablewarden.schemas import RECORDED_COUNTS, STAT_CATALOG, TABLE_CATALOG

TABLES = [(1, "dbo", "FactSales"), (2, "dbo", "FactBig"), (3, "dbo", "Allocations"),
          (4, "stg", "FactSales"), (5, "hr_ärchiv", "Übersicht")]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(i, s, t, "CLUSTERED COLUMNSTORE", "HASH", None, None, None,
             ["DateKey", "Amount", "datekey"] if t.startswith("Fact") else ["Amount"],
             dt.datetime(2024, 1, 1)) for i, s, t in TABLES]
    return spark.createDataFrame(rows, TABLE_CATALOG)


@pytest.mark.parametrize("spec,want", [
    (None, {1, 2, 3, 4, 5}), ("ALL", {1, 2, 3, 4, 5}), ("all", {1, 2, 3, 4, 5}),
    ("%.%", {1, 2, 3, 4, 5}), ("dbo.%", {1, 2, 3}), ("%.Fact%,-FactBig", {1, 4}),
    ("fact%, -stg.%", {1, 2}), ("-FactBig", set()), ("Allocations", {3}),
    ("ALLOCATIONS", {3}), ("%.%.DateKey", set()), ("+übersicht", {5}),
])
def test_select_tables(catalog, spec, want):
    assert {r["object_id"] for r in sel.select_tables(catalog, spec).collect()} == want


def test_select_columns(catalog):
    got = {(r["object_id"], r["column_name"])
           for r in sel.select_columns(catalog, "%.%.DateKey").collect()}
    assert got == {(1, "DateKey"), (1, "datekey"), (2, "DateKey"), (2, "datekey"),
                   (4, "DateKey"), (4, "datekey")}
    assert sel.select_columns(catalog, "dbo.%").count() == 0
    assert sel.select_columns(catalog, "%.%.%").count() == 0


RULES = ["dbo.%", "-FactBig", "%.Fact%", "-stg.%", "Allocations", "+%.%", "-%.Alloc%"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(RULES), min_size=1, max_size=5), st.randoms())
def test_rule_order_does_not_matter(catalog, rules, rnd):
    shuffled = rules[:]
    rnd.shuffle(shuffled)
    a = {r["object_id"] for r in sel.select_tables(catalog, ",".join(rules)).collect()}
    b = {r["object_id"] for r in sel.select_tables(catalog, ", ".join(shuffled)).collect()}
    assert a == b


def _drift(spark, pairs):
    now = dt.datetime(2024, 1, 1)
    rec = spark.createDataFrame([(i, "s", "t", None, r, now) for i, (r, _) in enumerate(pairs)],
                                RECORDED_COUNTS)
    act = spark.createDataFrame([(i, None, n) for i, (_, n) in enumerate(pairs)],
                                "object_id long, partition string, row_count long")
    return rec, act


CASES = [  # recorded, actual, percent, threshold, update, refresh (no level), refresh (level 0)
    (1000, 100, 900.00, 316, True, True, True),
    (1000, 100_000_100, 100.00, 316_227, True, True, True),
    (800, 1000, 20.00, 1000, True, False, True),
    (90_000, 100_000, 10.00, 10_000, False, True, True),
    (89_999, 100_000, 10.00, 10_000, True, True, True),
    (999_999, 1_000_000, 0.00, 31_622, False, False, False),
    (1000, 0, None, 0, True, False, False),
    (0, 0, None, 0, False, False, False),
]


def test_drift_table(spark):
    rec, act = _drift(spark, [(c[0], c[1]) for c in CASES])
    drift = dr.table_drift(rec, act)
    got = {r["object_id"]: r for r in drift.collect()}
    no_level = {r["object_id"] for r in dr.recommend_table_refresh(drift).collect()}
    level0 = {r["object_id"] for r in dr.recommend_table_refresh(drift, level=0).collect()}
    for i, (_, _, pct, thr, upd, r_none, r_zero) in enumerate(CASES):
        row = got[i]
        assert (None if row["stats_difference_percent"] is None
                else float(row["stats_difference_percent"])) == pct
        assert row["dynamic_threshold_rows"] == thr
        assert row["recommend_update"] == upd
        assert (i in no_level) == r_none
        assert (i in level0) == r_zero
    lvl20 = {r["object_id"] for r in dr.recommend_table_refresh(drift, level=20).collect()}
    assert 2 in lvl20 and 5 not in lvl20


def test_sample_rates(spark):
    sizes = [1000, 100_000, 1_000_000, 10 ** 7, 10 ** 8, 10 ** 9, 10 ** 10, 1_000_001, 100_000_100]
    rec, act = _drift(spark, [(n, n) for n in sizes])
    rates = {r["object_id"]: r["stats_sample_rate"] for r in dr.table_drift(rec, act).collect()}
    assert [rates[i] for i in range(len(sizes))] == [100, 100, 100, 31, 10, 3, 1, 99, 9]


def test_overlap_example(spark):
    rows = [(1, "dbo", "F", 1, "a1", True, False, None, None, ["DateKey"]),
            (1, "dbo", "F", 2, "a2", True, False, None, None, ["Amount"]),
            (1, "dbo", "F", 3, "u1", False, True, None, None, ["datekey", "Amount"]),
            (2, "dbo", "G", 1, "a1", True, False, None, None, [])]
    stats = spark.createDataFrame(rows, STAT_CATALOG)
    got = [(r["stat_name"], r["covering_stat_name"])
           for r in dr.overlapping_stats(stats).collect()]
    assert got == [("a1", "u1")]
    left = {(r["object_id"], r["stat_name"]) for r in dr.drop_overlapping_stats(stats).collect()}
    assert left == {(1, "a2"), (1, "u1"), (2, "a1")}


def test_invalid_levels(spark):
    rec, act = _drift(spark, [(1, 1)])
    drift = dr.table_drift(rec, act)
    for kw in ({"level": -1}, {"level": 101}, {"sample": 0}, {"sample": 101}):
        with pytest.raises(ValueError):
            dr.recommend_table_refresh(drift, **kw)

