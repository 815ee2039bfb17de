"""Statistics drift: recorded row counts against actual ones.

Row counts saved when a table was last profiled are compared with the live
rows counted from row-group metadata. Both sides are aggregated to one row per
table (or partition) before they meet, so the joins are small and keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.clock import days_before, instant
from tablewarden.functions.exprs import ratio_units, units_to_decimal
from tablewarden.operators.selection import match_columns

# Placeholder count a table reports before it was ever profiled.
PLACEHOLDER_ROWS = 1000


def distinct_recorded(recorded: DataFrame) -> DataFrame:
    """One recorded count per (object_id, partition); repeats are copies."""
    return recorded.dropDuplicates(["object_id", "partition"])


def _percent(diff, base):
    """100 * diff / base rounded half-up to 2 decimals; null when base is 0."""
    return units_to_decimal(ratio_units(diff * F.lit(100), base, 2), 2, 24)


def table_drift(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """Per table: recorded and actual rows, drift percent, the square-root
    change threshold, the adaptive sample rate and whether to update.

    ``actual`` is ``count_rows`` output (object_id, partition, row_count).
    """
    r = (distinct_recorded(recorded).groupBy("object_id")
         .agg(F.sum("row_count").cast("long").alias("recorded_rows")))
    n = actual.groupBy("object_id").agg(F.sum("row_count").cast("long").alias("actual_rows"))
    j = r.join(n, "object_id")
    nn = F.col("actual_rows")
    d = F.abs(nn - F.col("recorded_rows"))
    threshold = F.floor(F.sqrt((nn * F.lit(1000)).cast("double"))).cast("long")
    raw_rate = F.sqrt(nn.cast("double")) * F.lit(1000.0) / nn * F.lit(100.0)
    rate = F.when(nn == 0, F.lit(100)).otherwise(
        F.floor(F.least(F.greatest(raw_rate, F.lit(1.0)), F.lit(100.0)))).cast("int")
    pct = _percent(d, nn)
    update = F.coalesce(pct >= 20, F.lit(False)) | (d > threshold)
    return j.select("object_id", "recorded_rows", "actual_rows",
                    pct.alias("stats_difference_percent"),
                    threshold.alias("dynamic_threshold_rows"),
                    rate.alias("stats_sample_rate"),
                    update.alias("recommend_update"))


def partition_drift(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """Recorded against actual rows per partition. A recorded row with a
    null partition covers every partition of its table."""
    rec = distinct_recorded(recorded).select(
        "object_id", F.col("partition").alias("recorded_partition"),
        F.col("row_count").alias("recorded_rows"))
    act = actual.select("object_id", "partition", F.col("row_count").alias("actual_rows"))
    exact = act.join(rec.filter(F.col("recorded_partition").isNotNull()),
                     (act["object_id"] == rec["object_id"])
                     & (act["partition"] == rec["recorded_partition"])
                     ).drop(rec["object_id"])
    whole = act.join(rec.filter(F.col("recorded_partition").isNull()), "object_id")
    cols = ["object_id", "partition", "recorded_partition", "recorded_rows", "actual_rows"]
    both = exact.select(*cols).unionByName(whole.select(*cols))
    d = F.abs(F.col("actual_rows") - F.col("recorded_rows"))
    return both.withColumn("stats_difference_percent", _percent(d, F.col("actual_rows")))


def _lead(col: str = "column_names") -> F.Column:
    return F.try_element_at(F.col(col), F.lit(1))


def stats_detail(stats: DataFrame, drift: DataFrame) -> DataFrame:
    """Per statistic: columns in key order, origin, filter, last update and
    its table's drift and sample rate."""
    origin = (F.when(F.col("auto_created"), "auto").when(F.col("user_created"), "user")
              .otherwise("system"))
    return stats.join(drift, "object_id").select(
        "object_id", "stat_id", "stat_name",
        F.array_join("column_names", ",").alias("stat_columns"),
        origin.alias("origin"), "filter_definition", "last_updated",
        "recorded_rows", "actual_rows", "stats_difference_percent", "stats_sample_rate")


def overlapping_stats(stats: DataFrame) -> DataFrame:
    """Auto-created statistics made redundant by a different, non-auto
    statistic of the same table with the same leading column."""
    s = stats.dropDuplicates(["object_id", "stat_id"]).select(
        "object_id", "stat_id", "stat_name", "auto_created",
        _lead().alias("column_name"), F.lower(_lead()).alias("lead"))
    auto = s.filter(F.col("auto_created") & F.col("lead").isNotNull()).alias("a")
    other = s.filter(~F.col("auto_created") & F.col("lead").isNotNull()).alias("b")
    j = auto.join(other, (F.col("a.object_id") == F.col("b.object_id"))
                  & (F.col("a.lead") == F.col("b.lead"))
                  & (F.col("a.stat_id") != F.col("b.stat_id")))
    return j.select(F.col("a.object_id").alias("object_id"), F.col("a.stat_id").alias("stat_id"),
                    F.col("a.stat_name").alias("stat_name"),
                    F.col("a.column_name").alias("column_name"),
                    F.col("b.stat_id").alias("covering_stat_id"),
                    F.col("b.stat_name").alias("covering_stat_name"))


def drop_overlapping_stats(stats: DataFrame, overlaps: DataFrame | None = None) -> DataFrame:
    """The statistics table without its redundant auto statistics, each
    remaining statistic once."""
    if overlaps is None:
        overlaps = overlapping_stats(stats)
    gone = overlaps.select("object_id", "stat_id").distinct()
    return (stats.dropDuplicates(["object_id", "stat_id"])
            .join(gone, ["object_id", "stat_id"], "left_anti"))


def _check_level_sample(level, sample):
    if level is not None and not 0 <= level <= 100:
        raise ValueError(f"level must be between 0 and 100, got {level}")
    if sample is not None and not 1 <= sample <= 100:
        raise ValueError(f"sample must be between 1 and 100, got {sample}")


def stale_tables(drift: DataFrame, level=None) -> DataFrame:
    """Drift rows whose statistics should be rebuilt: drift of at least
    ``level`` percent (and above 0), or a change of at least sqrt(1000 * n)
    rows in a non-empty table. With no level only the second test applies."""
    _check_level_sample(level, None)
    n = F.col("actual_rows")
    d = F.abs(n - F.col("recorded_rows"))
    pct = F.col("stats_difference_percent")
    by_level = F.lit(False) if level is None else F.coalesce(
        (pct >= F.lit(level)) & (pct > 0), F.lit(False))
    by_size = (d.cast("double") >= F.sqrt((n * F.lit(1000)).cast("double"))) & (n > 0)
    return drift.filter(by_level | by_size)


def recommend_table_refresh(drift: DataFrame, level=None, sample=None) -> DataFrame:
    """Tables to profile again, named 'ALL', with the sample rate to use."""
    _check_level_sample(level, sample)
    rate = F.lit(sample).cast("int") if sample is not None else F.col("stats_sample_rate")
    return stale_tables(drift, level).select(
        "object_id", F.lit("ALL").alias("statistics_name"), "stats_difference_percent",
        rate.alias("sample_rate"))


def recommend_column_refresh(stats: DataFrame, drift: DataFrame, spec: str,
                             level=None, sample=None) -> DataFrame:
    """Auto- or user-created statistics of stale tables whose leading column
    is chosen by the column rules of ``spec``."""
    _check_level_sample(level, sample)
    stale = stale_tables(drift, level).select("object_id", "stats_sample_rate")
    cand = (stats.filter(F.col("auto_created") | F.col("user_created"))
            .dropDuplicates(["object_id", "stat_id"])
            .select("object_id", "schema_name", "table_name", "stat_id", "stat_name",
                    _lead().alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .join(stale, "object_id"))
    chosen = match_columns(cand, spec)
    rate = F.lit(sample).cast("int") if sample is not None else F.col("stats_sample_rate")
    return chosen.select("object_id", "stat_id", "stat_name", "column_name",
                         rate.alias("sample_rate"))


def missing_stats(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """Tables never profiled, or still carrying the placeholder count while
    their true count differs."""
    n = actual.groupBy("object_id").agg(F.sum("row_count").cast("long").alias("actual_rows"))
    r = (distinct_recorded(recorded).groupBy("object_id")
         .agg(F.sum("row_count").cast("long").alias("recorded_rows")))
    j = n.join(r, "object_id", "left")
    reason = (F.when(F.col("recorded_rows").isNull(), "never_recorded")
              .when((F.col("recorded_rows") == PLACEHOLDER_ROWS)
                    & (F.col("actual_rows") != PLACEHOLDER_ROWS), "placeholder"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("object_id", "actual_rows", "recorded_rows", "reason"))


def stale_stats_age(stats: DataFrame, as_of=None, max_age_days: int = 30) -> DataFrame:
    """Statistics never built, or not rebuilt within ``max_age_days``."""
    now = instant(as_of)
    age = F.floor((F.unix_micros(now) - F.unix_micros(F.col("last_updated")))
                  / F.lit(86_400_000_000)).cast("int")
    return (stats.dropDuplicates(["object_id", "stat_id"])
            .filter(F.col("last_updated").isNull()
                    | (F.col("last_updated") < days_before(as_of, max_age_days)))
            .select("object_id", "stat_id", "stat_name", "last_updated", age.alias("age_days")))


def unprofiled_leading_columns(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Table columns that lead no statistic."""
    cols = (catalog.select("object_id",
                           F.explode(F.array_distinct("column_names")).alias("column_name"))
            .withColumn("lead", F.lower("column_name")))
    leads = (stats.select("object_id", F.lower(_lead()).alias("lead"))
             .filter(F.col("lead").isNotNull()).distinct())
    return cols.join(leads, ["object_id", "lead"], "left_anti").select("object_id", "column_name")


_ACTUAL_SQL = """
actual AS (
  SELECT object_id, partition, CAST(SUM(total_rows - deleted_rows) AS BIGINT) AS row_count
  FROM (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 3))
  GROUP BY object_id, partition),
rec AS (SELECT DISTINCT ON (object_id, partition) * FROM recorded_counts)"""

TABLE_DRIFT_SQL = f"""
WITH {_ACTUAL_SQL},
r AS (SELECT object_id, CAST(SUM(row_count) AS BIGINT) AS recorded_rows FROM rec GROUP BY object_id),
n AS (SELECT object_id, CAST(SUM(row_count) AS BIGINT) AS actual_rows FROM actual GROUP BY object_id),
j AS (SELECT r.object_id, recorded_rows, actual_rows,
             abs(actual_rows - recorded_rows) AS d FROM r JOIN n USING (object_id)),
k AS (SELECT *, CASE WHEN actual_rows <> 0 THEN
        CAST((CAST(d AS HUGEINT) * 20000 + actual_rows) // (2 * actual_rows) AS DECIMAL(38,0)) END AS units,
      CAST(floor(sqrt(1000.0 * actual_rows)) AS BIGINT) AS thr FROM j)
SELECT object_id, recorded_rows, actual_rows,
       CAST(units / 100 AS DECIMAL(24,2)) AS stats_difference_percent,
       thr AS dynamic_threshold_rows,
       CAST(CASE WHEN actual_rows = 0 THEN 100
            ELSE floor(least(greatest(sqrt(actual_rows) * 1000.0 / actual_rows * 100.0, 1.0), 100.0)) END AS INTEGER)
         AS stats_sample_rate,
       coalesce(units >= 2000, false) OR d > thr AS recommend_update
FROM k
"""

PARTITION_DRIFT_SQL = f"""
WITH {_ACTUAL_SQL},
j AS (
  SELECT a.object_id, a.partition, r.partition AS recorded_partition,
         r.row_count AS recorded_rows, a.row_count AS actual_rows
  FROM actual a JOIN rec r
    ON a.object_id = r.object_id AND (a.partition = r.partition OR r.partition IS NULL))
SELECT *, CAST(CASE WHEN actual_rows <> 0 THEN
    CAST((CAST(abs(actual_rows - recorded_rows) AS HUGEINT) * 20000 + actual_rows)
         // (2 * actual_rows) AS DECIMAL(38,0)) / 100 END AS DECIMAL(24,2)) AS stats_difference_percent
FROM j
"""

OVERLAPPING_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (object_id, stat_id) object_id, stat_id, stat_name, auto_created,
                  column_names[1] AS column_name, lower(column_names[1]) AS lead
           FROM stat_catalog)
SELECT a.object_id, a.stat_id, a.stat_name, a.column_name,
       b.stat_id AS covering_stat_id, b.stat_name AS covering_stat_name
FROM s a JOIN s b ON a.object_id = b.object_id AND a.lead = b.lead AND a.stat_id <> b.stat_id
WHERE a.auto_created AND NOT b.auto_created
"""

DROP_OVERLAPPING_STATS_SQL = f"""
WITH o AS ({OVERLAPPING_STATS_SQL})
SELECT DISTINCT object_id, stat_id, stat_name FROM stat_catalog s
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.object_id = s.object_id AND o.stat_id = s.stat_id)
"""

MISSING_STATS_SQL = f"""
WITH {_ACTUAL_SQL},
n AS (SELECT object_id, CAST(SUM(row_count) AS BIGINT) AS actual_rows FROM actual GROUP BY object_id),
r AS (SELECT object_id, CAST(SUM(row_count) AS BIGINT) AS recorded_rows FROM rec GROUP BY object_id)
SELECT * FROM (
  SELECT n.object_id, actual_rows, recorded_rows,
         CASE WHEN recorded_rows IS NULL THEN 'never_recorded'
              WHEN recorded_rows = 1000 AND actual_rows <> 1000 THEN 'placeholder' END AS reason
  FROM n LEFT JOIN r USING (object_id)) WHERE reason IS NOT NULL
"""

STALE_STATS_AGE_SQL = """
SELECT DISTINCT object_id, stat_id, stat_name, last_updated,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00' - last_updated) / 86400000000.0) AS INTEGER)
         AS age_days
FROM stat_catalog
WHERE last_updated IS NULL OR last_updated < TIMESTAMPTZ '2024-03-02 00:00:00+00'
"""

UNPROFILED_LEADING_COLUMNS_SQL = """
WITH c AS (SELECT DISTINCT object_id, unnest(column_names) AS column_name FROM table_catalog),
l AS (SELECT DISTINCT object_id, lower(column_names[1]) AS lead FROM stat_catalog)
SELECT object_id, column_name FROM c
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.object_id = c.object_id AND l.lead = lower(c.column_name))
"""
