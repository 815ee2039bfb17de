"""Best matches against a full comparison in plain Python, on vectors made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tablewarden.llm import top_matches

random.seed(3)
ITEMS = "id long, vector array<long>, row string, score int"


def expected(rows, k, asks):
    rows = [(i, v) for i, v in rows if i is not None and v is not None]
    out = set()
    for a, (q, x) in enumerate(rows):
        if asks(q):
            scores = [(-sum(p * r for p, r in zip(x, y)), i) for b, (i, y) in enumerate(rows) if a != b]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def matches(spark, rows, k=3, every=4):
    items = spark.createDataFrame([(*r, "x", 1) for r in rows], ITEMS).repartition(3)
    return {tuple(r) for r in top_matches.top_matches(items, F.col("id") % every == 0, k).collect()}


@pytest.mark.parametrize("blocks", [(4_096, 16_384), (16, 8)])
def test_matches_equal_full_comparison(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_matches, "ITEM_BLOCK", blocks[0])
    monkeypatch.setattr(top_matches, "QUERY_BLOCK", blocks[1])
    sparse = [(i, [random.choice([0, 0, 0, random.randint(-9, 9)]) for _ in range(random.randint(0, 12))])
              for i in range(120)]
    tied = [(200 + i, [1, 0, 2]) for i in range(20)]
    odd = [(None, [1, 2]), (300, None), (301, []), (304, [])]
    rows = sparse + tied + odd
    assert matches(spark, rows) == expected(rows, 3, lambda i: i % 4 == 0)


def test_large_components_stay_exact(spark):
    rows = [(i, [2**40 + i, -(2**21), i]) for i in range(9)] + [(10, [3, 3, 3])]
    assert matches(spark, [(i, [2**27 + i, 2**27 - i]) for i in range(9)]) == \
        expected([(i, [2**27 + i, 2**27 - i]) for i in range(9)], 3, lambda i: i % 4 == 0)
    got = {(q, n, i): s for q, n, i, s in matches(spark, rows, every=10)}
    assert got[10, 1, 8] == 3 * (2**40 + 8 - 2**21 + 8) and got[0, 1, 1] == 2**63 - 1


def test_few_and_no_items(spark):
    assert matches(spark, []) == set()
    assert matches(spark, [(4, [1])]) == set()
    assert matches(spark, [(4, [1]), (4, [2])]) == {(4, 1, 4, 2)}


def test_matches_can_be_counted(spark):
    items = spark.createDataFrame([(i, [i, 1], "x", 1) for i in range(9)], ITEMS)
    found = top_matches.top_matches(items, F.col("id") % 4 == 0, 3)
    assert found.count() == 9
    assert {r[0] for r in found.select("query_id").collect()} == {0, 4, 8}


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(top_matches.whole_numbers(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]
