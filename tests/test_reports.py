"""Drift, selection, request, query-history and command-log reports against DuckDB."""

from __future__ import annotations

import pytest
from tablewarden.operators import requests as req
from tablewarden.plans import workload as wl
from tablewarden.streaming import queries


@pytest.mark.parametrize("limit", [1, 7, 150])
def test_request_report_limit_matches_full_ranking(spark, folder, limit):
    """Taking the latest requests before summarising their steps gives the
    rows that ranking every summarised request would give."""
    tables = wl._req(spark, folder)
    got = req.request_report(*tables, limit=limit)
    full = req.request_rows(*tables)
    want = full.orderBy(*req._latest()).limit(limit)
    cols = req.REPORT_COLUMNS
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)
    nums = sorted(r["row_num"] for r in got.select("row_num").collect())
    assert nums == list(range(1, len(nums) + 1))
