"""Layout health, recommendations and per-file reports against DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tablewarden.operators import layout as lay
from tablewarden.plans import layout as jobs

CASES = [
    (jobs.layout_health, lay.LAYOUT_HEALTH_SQL),
    (jobs.recommend_compaction, lay.RECOMMEND_COMPACTION_SQL),
    (jobs.count_rows, lay.COUNT_ROWS_SQL),
    (jobs.trim_reasons, lay.TRIM_REASONS_SQL),
    (jobs.table_sizes, lay.TABLE_SIZES_SQL),
    (jobs.distribution_skew, lay.DISTRIBUTION_SKEW_SQL),
    (jobs.compaction_savings, lay.COMPACTION_SAVINGS_SQL),
    (jobs.table_health_summary, lay.TABLE_HEALTH_SUMMARY_SQL),
    (jobs.table_space_summary, lay.TABLE_SPACE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def _health(spark, groups):
    """Health of one partition built from (state, total_rows, deleted_rows)."""
    rows = [(1, "dbo", "t", None, 1 + i % 60, f"f{i}", 0, s, n, d, 10, 10, None)
            for i, (s, n, d) in enumerate(groups)]
    df = spark.createDataFrame(rows, lay.ROW_GROUPS_SCHEMA)
    return lay.layout_health(df)


@pytest.mark.parametrize("groups,density,action", [
    ([(3, 333_333, 0)] * 360, 68.21, "compact"),
    ([(3, 333_333, 0)] * 60, 0.00, None),
    ([(3, 500_000, 0)] * 120, 0.00, None),
    ([(3, 500_000, 0)] * 121, 52.32, "compact"),
    ([(3, 786_432, 0)] * 121, 25.00, None),
    ([(3, 10, 0), (3, 5, 0)], 30.00, None),
    ([(3, 1_048_576, 0)] * 59 + [(3, 1_048_576, 200_001), (1, 200_000, 0)], 0.00, "rebuild"),
])
def test_thresholds(spark, groups, density, action):
    h = _health(spark, groups)
    row = h.collect()[0]
    got = None if row["fragmentation_density"] is None else float(row["fragmentation_density"])
    assert got == density
    rec = lay.recommend_compaction(h).collect()
    assert (rec[0]["action"] if rec else None) == action


def test_threshold_off_and_validation(spark):
    h = _health(spark, [(3, 333_333, 0)] * 360)
    assert lay.recommend_compaction(h, density=-1).count() == 0
    with pytest.raises(ValueError):
        lay.recommend_compaction(h, density=101)


def test_first_fit_bins():
    import numpy as np
    sizes = np.array([700, 600, 500, 400, 300, 200, 2000], dtype=np.int64)
    # 700 -> bin1, 600 -> bin2, 500 -> bin3, 400 -> bin2 (600+400), 300 -> bin1,
    # 200 -> bin3, 2000 (over capacity) -> its own bin4
    assert lay.first_fit_bins(sizes, 1000).tolist() == [1, 2, 3, 2, 1, 3, 4]
    # a one-leaf tree that has to double while packing gives the same bins
    assert lay.first_fit_bins(sizes, 1000, leaves=1).tolist() == [1, 2, 3, 2, 1, 3, 4]


def _first_fit_brute(sizes, capacity):
    bins: list[int] = []
    want = []
    for s in sizes:
        for i, used in enumerate(bins):
            if used + s <= capacity:
                bins[i] += s
                want.append(i + 1)
                break
        else:
            bins.append(s)
            want.append(len(bins))
    return want


def test_first_fit_random_against_brute_force():
    import numpy as np
    rng = np.random.default_rng(7)
    for _ in range(30):
        sizes = np.sort(rng.integers(1, 1300, rng.integers(1, 400)))[::-1]
        assert lay.first_fit_bins(sizes, 1000, leaves=2).tolist() == \
            _first_fit_brute(sizes.tolist(), 1000)


def test_bin_packing_streams_across_batches(spark):
    # many partitions, some split over several Arrow batches
    rows = []
    for p in range(6):
        for g in range(37 * (p + 1)):
            rows.append((9, None if p == 0 else f"y={p}", f"f{g % 5}", g, 3, 1000 + (g * 7919 + p) % 900_000, 0))
    rg = spark.createDataFrame(rows, "object_id long, partition string, file string, "
                                     "group_index int, state int, total_rows long, deleted_rows long")
    prior = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = lay.compaction_bin_packing(rg, density=0, min_groups=1).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prior)
    assert len(got) == len(rows)
    for _, part in got.groupby(["object_id", "partition"], dropna=False):
        part = part.sort_values(["total_rows", "file", "group_index"],
                                ascending=[False, True, True])
        assert part["bin"].tolist() == _first_fit_brute(part["total_rows"].tolist(), lay.IDEAL_ROWS)


def test_bin_packing_brute_force(spark, small_folder):
    import numpy as np
    got = jobs.compaction_bin_packing(spark, small_folder).toPandas()
    for _, part in got.groupby(["object_id", "partition"], dropna=False):
        part = part.sort_values(["total_rows", "file", "group_index"],
                                ascending=[False, True, True])
        bins: list[int] = []
        want = []
        for s in part["total_rows"]:
            for i, used in enumerate(bins):
                if used + s <= lay.IDEAL_ROWS:
                    bins[i] += s
                    want.append(i + 1)
                    break
            else:
                bins.append(s)
                want.append(len(bins))
        assert part["bin"].tolist() == want
