"""Column statistics of a table: profiles, histograms, distinct counts and
heavy hitters.

Profiles take one wide aggregate for rows, nulls, minimum and maximum, and
one distinct aggregate per column. Separate per-column distincts read only
their own column from Parquet and avoid the row expansion that several
``count(DISTINCT ...)`` in one aggregate cause.
"""

from __future__ import annotations

import math
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewarden.functions.exprs import int_div
from tablewarden.functions.frames import broadcast_if_small
from tablewarden.functions.ranking import weight_before

# Buckets of the hash sample: a rate of r percent keeps r * 100 of them.
SAMPLE_BUCKETS = 10_000


def adaptive_sample_rate(n: int) -> int:
    """Percent of rows to sample for a table of ``n`` rows: a full scan up
    to about a million rows, then sqrt(n) * 1000 rows, at least 1 percent."""
    if n == 0:
        return 100
    return int(math.floor(min(max(math.sqrt(n) * 1000.0 / n * 100.0, 1.0), 100.0)))


def in_sample(df: DataFrame, rate: int, seed: int = 17) -> Column:
    """True for a reproducible ``rate`` percent of rows (hash of all columns)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    return F.pmod(h, F.lit(SAMPLE_BUCKETS)) < F.lit(rate * SAMPLE_BUCKETS // 100)


def _distinct_counts(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column_name, <label>) with the exact distinct non-null count of each
    column, in one scan."""
    counts = df.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias(label)) for i, c in enumerate(columns)])))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Full-scan profile: one row per column with rows, nulls, distinct
    values, and minimum and maximum as text."""
    cols = columns or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("row_count"),
                  *[F.count(c).alias(f"nn_{i}") for i, c in enumerate(cols)],
                  *[F.min(c).cast("string").alias(f"mn_{i}") for i, c in enumerate(cols)],
                  *[F.max(c).cast("string").alias(f"mx_{i}") for i, c in enumerate(cols)])
    long_form = wide.select("row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col("row_count") - F.col(f"nn_{i}")).alias("null_count"),
                 F.col(f"mn_{i}").alias("min_value"), F.col(f"mx_{i}").alias("max_value"))
        for i, c in enumerate(cols)])))
    return (long_form.join(_distinct_counts(df, cols, "distinct_count"), "column_name")
            .select("column_name", "row_count", "null_count", "distinct_count",
                    "min_value", "max_value", F.lit(100).alias("sample_rate")))


def profile_columns_sampled(df: DataFrame, rate: int | None = None,
                            columns: list[str] | None = None) -> DataFrame:
    """Profile on a hash sample of ``rate`` percent of rows (the adaptive
    rate by default, or 10 when that is a full scan). Row counts are exact;
    null counts are scaled up; distinct values, minimum and maximum are as
    seen in the sample."""
    cols = columns or df.columns
    if rate is None:
        rate = adaptive_sample_rate(df.count())
        if rate == 100:
            rate = 10
    if not 1 <= rate <= 100:
        raise ValueError(f"rate must be between 1 and 100, got {rate}")
    s = in_sample(df, rate)
    wide = df.agg(F.count(F.lit(1)).alias("row_count"),
                  *[F.count_if(s & F.col(c).isNull()).alias(f"nl_{i}")
                    for i, c in enumerate(cols)],
                  *[F.min(F.when(s, F.col(c))).cast("string").alias(f"mn_{i}")
                    for i, c in enumerate(cols)],
                  *[F.max(F.when(s, F.col(c))).cast("string").alias(f"mx_{i}")
                    for i, c in enumerate(cols)])
    scale = F.lit(100.0 / rate)
    long_form = wide.select("row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.round(F.col(f"nl_{i}") * scale).cast("long").alias("null_count_est"),
                 F.col(f"mn_{i}").alias("min_value"), F.col(f"mx_{i}").alias("max_value"))
        for i, c in enumerate(cols)])))
    seen = _distinct_counts(df.filter(s), cols, "distinct_seen")
    return (long_form.join(seen, "column_name")
            .select("column_name", "row_count", "null_count_est", "distinct_seen",
                    "min_value", "max_value", F.lit(rate).alias("sample_rate")))


def _numbered_bins(bins: DataFrame, key: str) -> DataFrame:
    """Number at most a few hundred bins 1.. by their key."""
    return bins.withColumn("bin", F.row_number().over(Window.orderBy(key)).cast("int"))


def column_histogram(df: DataFrame, column: str, bins: int = 200) -> DataFrame:
    """Exact equal-depth histogram of ``column`` (nulls left out).

    The upper bounds are the values at ranks ceil(i * N / bins); equal
    values share a bin. A value whose first row has ``b`` rows before it
    belongs to bin key ``b * bins div N + 1``, so each value finds its bin
    from its own rank; ranks come from an exact distributed running count.
    """
    counts = (df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = weight_before(counts, "v", "cnt", out="before")
    n = ranked.agg(F.sum("cnt").cast("long")).first()[0] or 0
    if n == 0:
        return _numbered_bins(ranked.select(F.lit(0).alias("k"), F.col("v").alias("lower"),
                                            F.col("v").alias("upper"), F.col("cnt").alias("rows"),
                                            F.lit(1).cast("long").alias("distinct")), "k").select(
            "bin", "lower", "upper", "rows", "distinct")
    key = int_div(F.col("before") * F.lit(bins), F.lit(n)) + 1
    per_bin = ranked.groupBy(key.alias("k")).agg(
        F.min("v").alias("lower"), F.max("v").alias("upper"),
        F.sum("cnt").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    return _numbered_bins(per_bin, "k").select("bin", "lower", "upper", "rows", "distinct")


def _first_at_least(col: Column, bounds: list) -> Column:
    """Index of the first bound >= col (the last bound when none is), as a
    balanced tree of comparisons: depth log2(len(bounds))."""
    last = len(bounds) - 1

    def search(lo, hi):
        if lo >= hi:
            return F.lit(min(lo, last))
        mid = (lo + hi) // 2
        return F.when(col <= F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))
    return search(0, len(bounds))


def column_histogram_approx(df: DataFrame, column: str, bins: int = 200,
                            accuracy: int = 10_000) -> DataFrame:
    """Equal-depth histogram with approximate bounds (rank error at most
    N / accuracy); rows and distinct values per bin are exact."""
    vals = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    probs = [i / bins for i in range(1, bins + 1)]
    row = vals.agg(F.percentile_approx("v", probs, accuracy).alias("b")).first()
    bounds = sorted(set(x for x in (row["b"] or []) if x is not None))
    if not bounds:
        return vals.select(F.lit(1).alias("bin"), F.col("v").alias("lower"),
                           F.col("v").alias("upper"), F.lit(0).cast("long").alias("rows"),
                           F.lit(0).cast("long").alias("distinct")).limit(0)
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    per_bin = counts.groupBy(_first_at_least(F.col("v"), bounds).alias("k")).agg(
        F.min("v").alias("lower"), F.max("v").alias("upper"),
        F.sum("cnt").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    return _numbered_bins(per_bin, "k").select("bin", "lower", "upper", "rows", "distinct")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: the exact number of distinct non-null values per column."""
    cols = columns or df.columns
    long_form = _distinct_counts(df, cols, "n")
    return long_form.agg(*[F.max(F.when(F.col("column_name") == c, F.col("n"))).cast("long")
                           .alias(c) for c in cols])


def _sketchable(col: Column, dtype: str) -> Column:
    return col if dtype in ("int", "bigint", "string", "binary") else col.cast("string")


def distinct_counts_approx(df: DataFrame, columns: list[str] | None = None,
                           lg_k: int = 14) -> DataFrame:
    """One row: HLL sketch estimates of distinct non-null values per column,
    all in one pass (exact while a sketch is still a list of hashes)."""
    types = dict(df.dtypes)
    cols = columns or df.columns
    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(F.col(c), types[c]), lg_k))
                    .cast("long").alias(c) for c in cols])


def hot_key_skew(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` values with the most rows and their share of all rows."""
    total = df.count()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", column, "rows",
                    (F.lit(100.0) * F.col("rows") / F.lit(float(max(total, 1))))
                    .alias("share_pct")))


def _local_heavy_hashes(share: float):
    """Per partition: key hashes holding at least ``share`` of its rows."""
    def heavy(batches):
        acc, n = None, 0
        for pdf in batches:
            n += len(pdf)
            vc = pdf["h"].value_counts()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
        if acc is not None and n:
            hot = acc[acc >= share * n]
            yield pd.DataFrame({"h": hot.index.astype("int64")})
    return heavy


def approx_hot_keys(df: DataFrame, column: str, share: float = 0.01,
                    broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    A value with ``share`` of the table has at least that share of some
    partition, so each task counts its own rows (by 64-bit key hash) and
    sends on only its heavy hashes: at most 1 / share per task. The
    candidates' rows are then counted exactly, keyed by the value itself,
    behind a semi-join on the candidate hashes: a broadcast while there are
    at most ``broadcast_max_rows`` of them, a shuffle join beyond that.
    """
    hashed = df.select(F.col(column).alias("v"), F.xxhash64(F.col(column)).alias("h"))
    cand = broadcast_if_small(
        hashed.select("h").mapInPandas(_local_heavy_hashes(share), "h long").distinct(),
        broadcast_max_rows)
    n = df.count()
    exact = (hashed.join(cand, "h", "left_semi")
             .groupBy("v").agg(F.count(F.lit(1)).alias("rows_est")))
    return (exact.filter(F.col("rows_est") >= F.lit(share * n))
            .select(F.col("v").alias(column), "rows_est"))


def ascending_key_gap(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows and distinct keys above the largest key a profile taken at
    ``cutoff`` saw, and the newest key; these are invisible to a stale
    histogram."""
    profiled_max = (df.filter(F.col(column) <= F.lit(cutoff))
                    .agg(F.max(column)).first()[0])
    above = df.filter(F.col(column) > F.lit(profiled_max)) if profiled_max is not None \
        else df.filter(F.lit(False))
    return above.agg(F.count(F.lit(1)).alias("rows_above"),
                     F.count_distinct(column).alias("distinct_above"),
                     F.max(column).alias("newest")).select(
        F.lit(profiled_max).cast(dict(df.dtypes)[column]).alias("profiled_max"),
        "rows_above", "distinct_above", "newest")


# Column order of the fact table, as the SQL checks below profile it.
FACT_COLUMNS = ["account_key", "scenario_key", "department_group_key", "date_key",
                "organization_key", "amount", "entry_date", "lineage_key"]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, CAST(MIN({c}) AS VARCHAR) AS min_value, "
    f"CAST(MAX({c}) AS VARCHAR) AS max_value, 100 AS sample_rate FROM finance_facts"
    for c in FACT_COLUMNS)

DISTINCT_COUNTS_SQL = "SELECT " + ", ".join(
    f"COUNT(DISTINCT {c}) AS {c}" for c in FACT_COLUMNS) + " FROM finance_facts"

COLUMN_HISTOGRAM_SQL = """
WITH v AS (SELECT date_key AS v, COUNT(*) AS cnt FROM finance_facts
           WHERE date_key IS NOT NULL GROUP BY 1),
r AS (SELECT v, cnt,
             COALESCE(SUM(cnt) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS before,
             SUM(cnt) OVER () AS n FROM v),
k AS (SELECT *, CAST(before * 200 // n + 1 AS BIGINT) AS k FROM r)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS bin, MIN(v) AS lower, MAX(v) AS upper,
       CAST(SUM(cnt) AS BIGINT) AS rows, COUNT(*) AS distinct
FROM k GROUP BY k
"""

HOT_KEY_SKEW_SQL = """
WITH c AS (SELECT account_key, COUNT(*) AS rows FROM finance_facts GROUP BY 1),
t AS (SELECT COUNT(*) AS n FROM finance_facts)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, account_key) AS INTEGER) AS rank,
       account_key, rows, 100.0 * rows / n AS share_pct
FROM c, t ORDER BY rows DESC, account_key LIMIT 20
"""

ASCENDING_KEY_GAP_SQL = """
WITH m AS (SELECT MAX(date_key) AS pm FROM finance_facts WHERE date_key <= 20240630)
SELECT (SELECT pm FROM m) AS profiled_max, COUNT(*) AS rows_above,
       COUNT(DISTINCT date_key) AS distinct_above, MAX(date_key) AS newest
FROM finance_facts WHERE date_key > (SELECT pm FROM m)
"""
