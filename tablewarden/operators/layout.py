"""Layout health of columnar tables, measured from row-group metadata.

Input is one row per row group (the warehouse export, or what
``sources.footers.scan_row_groups`` reads from Parquet footers). Every report
is an aggregate keyed by table partition or by file, so work is spread by key
and Spark's partial aggregation keeps shuffles small even when one table owns
most of the row groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from tablewarden.schemas import ROW_GROUPS as ROW_GROUPS_SCHEMA
from tablewarden.functions.exprs import int_div, ratio_units, units_to_decimal
from tablewarden.functions.frames import join_null_safe
from tablewarden.operators.drift import TABLE_DRIFT_SQL

# Rows in a full row group.
IDEAL_ROWS = 1_048_576
# Above this many compressed rows, density is measured against a full group.
LARGE_TABLE_ROWS = 60_000_000
# Shards every table is spread over.
DISTRIBUTIONS = 60
# Row-group states of the export.
INVISIBLE, OPEN, CLOSED, COMPRESSED, TOMBSTONE = 0, 1, 2, 3, 4
LIVE_STATES = (OPEN, COMPRESSED)

PART_KEYS = ["object_id", "partition"]


GROUP_COLUMNS = ["object_id", "partition", "file", "group_index", "state", "total_rows",
                 "deleted_rows"]


def distinct_row_groups(row_groups: DataFrame, states=None, columns=None) -> DataFrame:
    """Row groups with exported repeats counted once.

    Repeats are exact copies, so a key-only ``distinct`` (a hash aggregate)
    drops them; ``(file, group_index)`` is always kept, so distinct groups
    stay apart. Hashing by file first keeps every group of a file in one
    task, so later per-file work needs no further shuffle.
    """
    rg = row_groups
    if states is not None:
        rg = rg.filter(F.col("state").isin(list(states)))
    cols = list(dict.fromkeys(["file", "group_index"] + list(columns or GROUP_COLUMNS)))
    return rg.select(*cols).repartition("file").distinct()


def count_rows(row_groups: DataFrame) -> DataFrame:
    """Live rows (total minus deleted) per table partition, over open and
    compressed groups."""
    return (distinct_row_groups(row_groups, LIVE_STATES)
            .groupBy(*PART_KEYS)
            .agg(F.sum(F.col("total_rows") - F.col("deleted_rows"))
                 .cast("long").alias("row_count")))


def health_aggregates(groups: DataFrame) -> DataFrame:
    """Per table partition: the sums, counts and maximum that layout health
    is computed from. All are mergeable, so they also run as a streaming
    aggregation or over partial results."""
    is_open = F.col("state") == OPEN
    is_comp = F.col("state") == COMPRESSED
    zero = F.lit(0).cast("long")
    return groups.groupBy(*PART_KEYS).agg(
        F.sum("total_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("row_group_count"),
        F.sum(F.when(is_comp, F.col("deleted_rows")).otherwise(zero)).cast("long")
        .alias("deleted_row_count"),
        F.sum(F.when(is_open, F.col("deleted_rows")).otherwise(zero)).cast("long")
        .alias("open_deleted_row_count"),
        F.sum(F.when(is_open, F.col("total_rows")).otherwise(zero)).cast("long")
        .alias("open_row_count"),
        F.count_if(is_open).alias("open_rowgroup_count"),
        F.count_if(is_comp).alias("compressed_rowgroup_count"),
        F.sum(F.when(is_comp, F.col("total_rows"))).cast("long")
        .alias("compressed_row_count"),
        F.max(F.when(is_comp, F.col("total_rows"))).alias("compressed_row_max"),
    )


HEALTH_COLUMNS = [*PART_KEYS, "row_count", "row_group_count", "deleted_row_count",
                  "open_deleted_row_count", "open_row_count", "open_rowgroup_count",
                  "compressed_rowgroup_count", "compressed_row_count", "compressed_row_max",
                  "compressed_row_avg", "fragmentation_density", "fragmentation_deletes",
                  "fragmentation_open"]


def health_measures(agg: DataFrame, target_rows: int = IDEAL_ROWS,
                    large_rows: int = LARGE_TABLE_ROWS,
                    distributions: int = DISTRIBUTIONS) -> DataFrame:
    """Mean group size and the three fragmentation measures from
    ``health_aggregates`` output."""
    has_c = F.col("compressed_rowgroup_count") > 0
    avg = F.when(has_c, int_div(F.col("compressed_row_count"),
                                F.col("compressed_rowgroup_count")))
    ideal = F.when(F.col("compressed_row_count") > large_rows,
                   F.lit(target_rows).cast("long")).otherwise(F.col("compressed_row_max"))
    m = F.coalesce(F.col("compressed_row_max"), F.lit(target_rows).cast("long"))
    per_dist = m * F.lit(distributions)
    return (agg.withColumn("compressed_row_avg", avg)
            .withColumn("fragmentation_density",
                        F.when(has_c, units_to_decimal(
                            F.lit(10_000) - ratio_units(F.col("compressed_row_avg"), ideal, 4), 2)))
            .withColumn("fragmentation_deletes",
                        units_to_decimal(ratio_units(F.col("deleted_row_count"), per_dist, 4), 2))
            .withColumn("fragmentation_open",
                        units_to_decimal(ratio_units(F.col("open_row_count"), per_dist, 4), 2))
            .select(*HEALTH_COLUMNS))


def layout_health(row_groups: DataFrame, target_rows: int = IDEAL_ROWS,
                  large_rows: int = LARGE_TABLE_ROWS,
                  distributions: int = DISTRIBUTIONS) -> DataFrame:
    """Nine counts and three fragmentation measures per table partition.

    ``fragmentation_density`` compares the mean compressed group (in whole
    rows) with the ideal one (a full group for large tables, else the largest group);
    ``fragmentation_deletes`` and ``fragmentation_open`` are shares of one
    group per distribution and may exceed 100.
    """
    agg = health_aggregates(distinct_row_groups(row_groups, LIVE_STATES))
    return health_measures(agg, target_rows, large_rows, distributions)


DEFAULT_DENSITY = 25
DEFAULT_OPEN_ROWS = 200_000
DEFAULT_DELETED_ROWS = 200_000
DEFAULT_MIN_GROUPS = 120


def _threshold(value, default, name, low=-1, high=None):
    v = default if value is None else value
    if v < low or (high is not None and v > high):
        raise ValueError(f"{name} must be between {low} and {high}, got {v}"
                         if high is not None else f"{name} must be >= {low}, got {v}")
    return v


def choose_actions(health: DataFrame, density=None, open_rows=None,
                   deleted_rows=None, min_groups: int = DEFAULT_MIN_GROUPS) -> DataFrame:
    """Health rows with the first matching layout action; partitions that need
    nothing are dropped. A threshold of -1 turns its rule off, None means the
    default."""
    density = _threshold(density, DEFAULT_DENSITY, "density", -1, 100)
    open_rows = _threshold(open_rows, DEFAULT_OPEN_ROWS, "open_rows")
    deleted_rows = _threshold(deleted_rows, DEFAULT_DELETED_ROWS, "deleted_rows")
    off = F.lit(False)
    rebuild = off if deleted_rows == -1 else (
        F.col("deleted_row_count") + F.col("open_deleted_row_count") > deleted_rows)
    merge = off if open_rows == -1 else F.col("open_row_count") >= open_rows
    compact = off if density == -1 else (
        (F.col("fragmentation_density") > density)
        & (F.col("compressed_rowgroup_count") > min_groups))
    action = (F.when(rebuild, "rebuild").when(merge, "merge_small_files")
              .when(F.coalesce(compact, off), "compact"))
    return health.withColumn("action", action).filter(F.col("action").isNotNull())


def recommend_compaction(health: DataFrame, density=None, open_rows=None,
                         deleted_rows=None,
                         min_groups: int = DEFAULT_MIN_GROUPS) -> DataFrame:
    """At most one action per table partition: 'rebuild' when deletes pile
    up, 'merge_small_files' for many open rows, 'compact' for low density."""
    return choose_actions(health, density, open_rows, deleted_rows, min_groups).select(
        *PART_KEYS, "action", "row_group_count", "row_count", "open_row_count",
        "deleted_row_count", "fragmentation_density")


def compaction_savings(row_groups: DataFrame, target_rows: int = IDEAL_ROWS,
                       **thresholds) -> DataFrame:
    """Row groups left after a perfect rewrite of each chosen partition."""
    chosen = choose_actions(layout_health(row_groups, target_rows), **thresholds)
    live = F.when(F.col("action") == "rebuild",
                  F.col("row_count") - F.col("deleted_row_count")
                  - F.col("open_deleted_row_count")).otherwise(F.col("row_count"))
    after = F.when(live > 0, F.ceil(live / F.lit(target_rows))).otherwise(0).cast("long")
    return (chosen.withColumn("groups_after", after)
            .withColumn("groups_saved", F.col("row_group_count") - F.col("groups_after"))
            .select(*PART_KEYS, "action", "row_group_count", "groups_after", "groups_saved"))


def trim_reasons(row_groups: DataFrame, target_rows: int = IDEAL_ROWS) -> DataFrame:
    """Why each compressed group is short: NO_TRIM (it is full),
    SMALL_PARTITION (its partition holds less than one group), SIZE_LIMIT (a
    later group follows in its file) or SMALL_BATCH (the load was small)."""
    g = distinct_row_groups(row_groups)
    by_file = g.withColumn("last_index",
                           F.max("group_index").over(Window.partitionBy("file")))
    # a conditional sum (not a filter) keeps this branch's plan identical to
    # the one above, so Spark reuses its exchange instead of scanning again
    live = F.col("state").isin(list(LIVE_STATES))
    part_rows = g.groupBy(*PART_KEYS).agg(
        F.sum(F.when(live, F.col("total_rows"))).alias("part_rows"))
    comp = by_file.filter(F.col("state") == COMPRESSED)
    j = join_null_safe(comp, part_rows, PART_KEYS, "left")
    reason = (F.when(F.col("total_rows") >= target_rows, "NO_TRIM")
              .when(F.coalesce(F.col("part_rows"), F.lit(0)) < target_rows, "SMALL_PARTITION")
              .when(F.col("group_index") < F.col("last_index"), "SIZE_LIMIT")
              .otherwise("SMALL_BATCH"))
    return j.select("file", "group_index", *PART_KEYS, "total_rows",
                    reason.alias("trim_reason"))


def table_sizes(row_groups: DataFrame) -> DataFrame:
    """Rows and reserved, used, data, index and unused space per file in KB,
    with MB, GB and TB in decimal steps of 1000."""
    g = distinct_row_groups(row_groups, (OPEN, CLOSED, COMPRESSED),
                            GROUP_COLUMNS + ["distribution_id", "file_bytes", "bytes"])
    per_file = g.groupBy("file").agg(
        F.max("object_id").alias("object_id"),
        F.max("partition").alias("partition"),
        F.max("distribution_id").alias("distribution_id"),
        F.sum("total_rows").cast("long").alias("row_count"),
        F.max("file_bytes").alias("file_bytes"),
        F.sum("bytes").alias("data_bytes"))
    kb = F.col("file_bytes") / F.lit(1024.0)
    data_kb = F.col("data_bytes") / F.lit(1024.0)
    return per_file.select(
        "file", "object_id", "partition", "distribution_id", "row_count",
        kb.alias("reserved_kb"), kb.alias("used_kb"), data_kb.alias("data_kb"),
        (kb - data_kb).alias("index_kb"), (kb - kb).alias("unused_kb"),
        (kb / 1000).alias("reserved_mb"), (data_kb / 1000).alias("data_mb"),
        (kb / 1_000_000).alias("reserved_gb"), (kb / 1_000_000_000).alias("reserved_tb"))


def distribution_skew(row_groups: DataFrame,
                      distributions: int = DISTRIBUTIONS) -> DataFrame:
    """How unevenly each table's live rows spread over its distributions;
    a distribution with no group counts as 0 rows."""
    g = distinct_row_groups(row_groups, LIVE_STATES, GROUP_COLUMNS + ["distribution_id"]).filter(
        F.col("distribution_id").between(1, distributions))
    per_dist = g.groupBy("object_id", "distribution_id").agg(
        F.sum(F.col("total_rows") - F.col("deleted_rows")).cast("long").alias("rows"))
    obj = per_dist.groupBy("object_id").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.min("rows").alias("min_present"),
        F.max("rows").alias("max_present"),
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("rows") == 0).alias("zero_present"))
    missing = F.col("present") < distributions
    min_rows = F.when(missing, F.least(F.col("min_present"), F.lit(0).cast("long"))) \
        .otherwise(F.col("min_present"))
    max_rows = F.when(missing, F.greatest(F.col("max_present"), F.lit(0).cast("long"))) \
        .otherwise(F.col("max_present"))
    avg = F.col("total_rows") / F.lit(float(distributions))
    empty = (F.lit(distributions) - F.col("present") + F.col("zero_present")).cast("int")
    return (obj.select("object_id", "total_rows", min_rows.alias("min_rows"),
                       max_rows.alias("max_rows"), avg.alias("avg_rows"),
                       empty.alias("empty_distributions"))
            .withColumn("skew_pct", F.when(
                F.col("max_rows") != 0,
                F.lit(100.0) * (F.col("max_rows") - F.col("avg_rows")) / F.col("max_rows")))
            .select("object_id", "total_rows", "min_rows", "max_rows", "avg_rows",
                    "skew_pct", "empty_distributions"))


BIN_SCHEMA = StructType([
    StructField("object_id", LongType()), StructField("partition", StringType()),
    StructField("file", StringType()), StructField("group_index", IntegerType()),
    StructField("total_rows", LongType()), StructField("bin", IntegerType())])


class FirstFit:
    """First-fit placement over bins opened one at a time.

    A max segment tree over the bins' free space finds the first bin with
    room in O(log bins); unopened bins start with full capacity, so opening a
    new bin is the same search. The tree doubles when every leaf is open, so
    memory follows the number of bins, not the number of items. An item
    larger than the capacity takes a bin of its own.
    """

    def __init__(self, capacity: int, leaves: int = 1024):
        self.capacity = capacity
        self.size = max(1, leaves)
        self.tree = [capacity] * (2 * self.size)
        self.opened = 0

    def _grow(self):
        old, size = self.tree, self.size
        self.size = 2 * size
        self.tree = [self.capacity] * (2 * self.size)
        self.tree[self.size:self.size + size] = old[size:]
        for node in range(self.size - 1, 0, -1):
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])

    def place(self, s: int) -> int:
        """Put an item of size ``s`` in the first bin with room; its 1-based bin."""
        tree = self.tree
        if s > self.capacity or tree[1] < s:
            leaf = self.opened
            if leaf >= self.size:
                self._grow()
                tree = self.tree
        else:
            node, size = 1, self.size
            while node < size:
                node = 2 * node if tree[2 * node] >= s else 2 * node + 1
            leaf = node - size
        if leaf + 1 > self.opened:
            self.opened = leaf + 1
        pos = leaf + self.size
        tree[pos] = tree[pos] - s if s <= self.capacity else 0
        pos //= 2
        while pos:
            left, right = tree[2 * pos], tree[2 * pos + 1]
            tree[pos] = left if left >= right else right
            pos //= 2
        return leaf + 1


def first_fit_bins(sizes: np.ndarray, capacity: int, leaves: int = 1024) -> np.ndarray:
    """1-based first-fit bin of each item, items taken in the given order."""
    packer = FirstFit(capacity, leaves)
    return np.array([packer.place(s) for s in sizes.tolist()], dtype=np.int32)


def _pack_sorted(batches, capacity: int):
    """Stream first-fit over Arrow batches sorted by partition, then size
    descending. Only the current partition's bins are held, so a partition
    with any number of row groups passes through in batch-sized pieces."""
    key, packer = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        oids = pdf["object_id"].tolist()
        parts = pdf["partition"].where(pdf["partition"].notna(), None).tolist()
        out = np.empty(len(pdf), dtype=np.int32)
        for i, (k, s) in enumerate(zip(zip(oids, parts), pdf["total_rows"].tolist())):
            if k != key:
                key, packer = k, FirstFit(capacity)
            out[i] = packer.place(s)
        pdf["bin"] = out
        yield pdf[["object_id", "partition", "file", "group_index", "total_rows", "bin"]]


def compaction_bin_packing(row_groups: DataFrame, target_rows: int = IDEAL_ROWS,
                           **thresholds) -> DataFrame:
    """Plan the new files of each partition chosen for 'compact': its
    compressed groups, largest first, go first-fit into files of at most
    ``target_rows`` rows.

    Exact first-fit decreasing is sequential by nature (placing an item
    depends on every earlier placement), so one table partition is packed by
    one task. Rows are hash-partitioned by table partition and sorted by
    Spark's external sort (which spills), then streamed through
    ``mapInPandas``: the task holds one Arrow batch and the open bins of the
    current partition, never the partition's row groups as a whole.
    """
    chosen = (choose_actions(layout_health(row_groups, target_rows), **thresholds)
              .filter(F.col("action") == "compact").select(*PART_KEYS))
    groups = distinct_row_groups(row_groups, (COMPRESSED,)).select(
        *PART_KEYS, "file", "group_index", "total_rows")
    todo = join_null_safe(groups, chosen, PART_KEYS, "left_semi")
    ordered = (todo.repartition(*PART_KEYS)
               .sortWithinPartitions(F.col("object_id"), F.col("partition").asc_nulls_first(),
                                     F.col("total_rows").desc(), F.col("file"),
                                     F.col("group_index")))
    return ordered.mapInPandas(lambda it: _pack_sorted(it, target_rows), BIN_SCHEMA)


def table_health_summary(catalog: DataFrame, row_groups: DataFrame,
                         drift: DataFrame) -> DataFrame:
    """One row per columnstore table: live rows, stored bytes, partitions
    that need a layout action, and whether its statistics need an update."""
    tables = catalog.filter(F.upper("table_type") == "CLUSTERED COLUMNSTORE").select(
        "object_id", "schema_name", "table_name")
    live = (distinct_row_groups(row_groups, LIVE_STATES, GROUP_COLUMNS + ["bytes"])
            .groupBy("object_id").agg(
        F.sum(F.col("total_rows") - F.col("deleted_rows")).cast("long").alias("live_rows"),
        F.sum("bytes").cast("long").alias("total_bytes")))
    fix = (recommend_compaction(layout_health(row_groups)).groupBy("object_id")
           .agg(F.count(F.lit(1)).alias("partitions_to_fix")))
    zero = F.lit(0).cast("long")
    return (tables.join(live, "object_id", "left").join(fix, "object_id", "left")
            .join(drift.select("object_id", "recommend_update"), "object_id", "left")
            .select("object_id", "schema_name", "table_name",
                    F.coalesce("live_rows", zero).alias("live_rows"),
                    F.coalesce("total_bytes", zero).alias("total_bytes"),
                    F.coalesce("partitions_to_fix", zero).alias("partitions_to_fix"),
                    "recommend_update"))


_HEALTH_SQL = """
WITH g AS (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 3)),
a AS (
  SELECT object_id, partition,
    CAST(SUM(total_rows) AS BIGINT) AS row_count,
    COUNT(*) AS row_group_count,
    CAST(COALESCE(SUM(CASE WHEN state = 3 THEN deleted_rows END), 0) AS BIGINT) AS deleted_row_count,
    CAST(COALESCE(SUM(CASE WHEN state = 1 THEN deleted_rows END), 0) AS BIGINT) AS open_deleted_row_count,
    CAST(COALESCE(SUM(CASE WHEN state = 1 THEN total_rows END), 0) AS BIGINT) AS open_row_count,
    COUNT(*) FILTER (WHERE state = 1) AS open_rowgroup_count,
    COUNT(*) FILTER (WHERE state = 3) AS compressed_rowgroup_count,
    CAST(SUM(CASE WHEN state = 3 THEN total_rows END) AS BIGINT) AS compressed_row_count,
    MAX(CASE WHEN state = 3 THEN total_rows END) AS compressed_row_max
  FROM g GROUP BY object_id, partition),
b AS (
  SELECT *, CAST(compressed_row_count // NULLIF(compressed_rowgroup_count, 0) AS BIGINT) AS compressed_row_avg,
         CASE WHEN compressed_row_count > 60000000 THEN 1048576 ELSE compressed_row_max END AS ideal,
         COALESCE(compressed_row_max, 1048576) * 60 AS per_dist
  FROM a)
SELECT object_id, partition, row_count, row_group_count, deleted_row_count,
  open_deleted_row_count, open_row_count, open_rowgroup_count, compressed_rowgroup_count,
  compressed_row_count, compressed_row_max, compressed_row_avg,
  CAST(CAST(10000 - (CAST(compressed_row_avg AS HUGEINT) * 20000 + ideal) // (2 * NULLIF(ideal, 0))
            AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS fragmentation_density,
  CAST(CAST((CAST(deleted_row_count AS HUGEINT) * 20000 + per_dist) // (2 * NULLIF(per_dist, 0))
            AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS fragmentation_deletes,
  CAST(CAST((CAST(open_row_count AS HUGEINT) * 20000 + per_dist) // (2 * NULLIF(per_dist, 0))
            AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS fragmentation_open
FROM b
"""

LAYOUT_HEALTH_SQL = _HEALTH_SQL

_ACTIONS_SQL = f"""
WITH h AS ({_HEALTH_SQL})
SELECT *, CASE
    WHEN deleted_row_count + open_deleted_row_count > 200000 THEN 'rebuild'
    WHEN open_row_count >= 200000 THEN 'merge_small_files'
    WHEN fragmentation_density > 25 AND compressed_rowgroup_count > 120 THEN 'compact' END AS action
FROM h
"""

RECOMMEND_COMPACTION_SQL = f"""
SELECT object_id, partition, action, row_group_count, row_count, open_row_count,
       deleted_row_count, fragmentation_density
FROM ({_ACTIONS_SQL}) WHERE action IS NOT NULL
"""

COMPACTION_SAVINGS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN action = 'rebuild'
                 THEN row_count - deleted_row_count - open_deleted_row_count ELSE row_count END AS live
           FROM ({_ACTIONS_SQL}) WHERE action IS NOT NULL)
SELECT object_id, partition, action, row_group_count,
       CAST(CASE WHEN live > 0 THEN ceil(live / 1048576.0) ELSE 0 END AS BIGINT) AS groups_after,
       row_group_count - CAST(CASE WHEN live > 0 THEN ceil(live / 1048576.0) ELSE 0 END AS BIGINT)
         AS groups_saved
FROM c
"""

COUNT_ROWS_SQL = """
SELECT object_id, partition, CAST(SUM(total_rows - deleted_rows) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 3))
GROUP BY object_id, partition
"""

TRIM_REASONS_SQL = """
WITH g AS (SELECT DISTINCT * FROM row_groups),
f AS (SELECT file, MAX(group_index) AS last_index FROM g GROUP BY file),
p AS (SELECT object_id, partition, SUM(total_rows) AS part_rows FROM g
      WHERE state IN (1, 3) GROUP BY object_id, partition)
SELECT g.file, g.group_index, g.object_id, g.partition, g.total_rows,
  CASE WHEN g.total_rows >= 1048576 THEN 'NO_TRIM'
       WHEN COALESCE(p.part_rows, 0) < 1048576 THEN 'SMALL_PARTITION'
       WHEN g.group_index < f.last_index THEN 'SIZE_LIMIT'
       ELSE 'SMALL_BATCH' END AS trim_reason
FROM g JOIN f USING (file)
LEFT JOIN p ON p.object_id = g.object_id AND p.partition IS NOT DISTINCT FROM g.partition
WHERE g.state = 3
"""

TABLE_SIZES_SQL = """
WITH f AS (
  SELECT file, MAX(object_id) AS object_id, MAX(partition) AS partition,
         MAX(distribution_id) AS distribution_id, CAST(SUM(total_rows) AS BIGINT) AS row_count,
         MAX(file_bytes) / 1024.0 AS kb, SUM(bytes) / 1024.0 AS data_kb
  FROM (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 2, 3)) GROUP BY file)
SELECT file, object_id, partition, distribution_id, row_count,
       kb AS reserved_kb, kb AS used_kb, data_kb, kb - data_kb AS index_kb, kb - kb AS unused_kb,
       kb / 1000 AS reserved_mb, data_kb / 1000 AS data_mb, kb / 1000000 AS reserved_gb,
       kb / 1000000000 AS reserved_tb
FROM f
"""

DISTRIBUTION_SKEW_SQL = """
WITH g AS (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 3) AND distribution_id BETWEEN 1 AND 60),
o AS (SELECT DISTINCT object_id FROM g),
d AS (SELECT o.object_id, r.i AS distribution_id FROM o CROSS JOIN range(1, 61) r(i)),
per AS (SELECT d.object_id, d.distribution_id, COALESCE(SUM(g.total_rows - g.deleted_rows), 0) AS rows
        FROM d LEFT JOIN g ON g.object_id = d.object_id AND g.distribution_id = d.distribution_id
        GROUP BY d.object_id, d.distribution_id)
SELECT object_id, CAST(SUM(rows) AS BIGINT) AS total_rows, CAST(MIN(rows) AS BIGINT) AS min_rows,
       CAST(MAX(rows) AS BIGINT) AS max_rows, SUM(rows) / 60.0 AS avg_rows,
       CASE WHEN MAX(rows) <> 0 THEN 100.0 * (MAX(rows) - SUM(rows) / 60.0) / MAX(rows) END AS skew_pct,
       CAST(COUNT(*) FILTER (WHERE rows = 0) AS INTEGER) AS empty_distributions
FROM per GROUP BY object_id
"""

TABLE_HEALTH_SUMMARY_SQL = f"""
WITH live AS (
  SELECT object_id, CAST(SUM(total_rows - deleted_rows) AS BIGINT) AS live_rows,
         CAST(SUM(bytes) AS BIGINT) AS total_bytes
  FROM (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 3)) GROUP BY object_id),
fix AS (SELECT object_id, COUNT(*) AS partitions_to_fix
        FROM ({RECOMMEND_COMPACTION_SQL}) GROUP BY object_id),
drift AS ({TABLE_DRIFT_SQL})
SELECT c.object_id, c.schema_name, c.table_name,
       COALESCE(live.live_rows, 0) AS live_rows, COALESCE(live.total_bytes, 0) AS total_bytes,
       COALESCE(fix.partitions_to_fix, 0) AS partitions_to_fix, drift.recommend_update
FROM table_catalog c
LEFT JOIN live USING (object_id) LEFT JOIN fix USING (object_id) LEFT JOIN drift USING (object_id)
WHERE upper(c.table_type) = 'CLUSTERED COLUMNSTORE'
"""


def table_space_summary(row_groups: DataFrame) -> DataFrame:
    """Per table: files, row groups, rows and reserved, data and index space
    in GB (KB divided by 10**6, as the per-file report does)."""
    files = table_sizes(row_groups)
    groups = (distinct_row_groups(row_groups, (OPEN, CLOSED, COMPRESSED))
              .groupBy("object_id").agg(F.count(F.lit(1)).alias("row_groups")))
    per_table = files.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("row_count"),
        (F.sum("reserved_kb") / 1_000_000).alias("reserved_gb"),
        (F.sum("data_kb") / 1_000_000).alias("data_gb"),
        (F.sum("index_kb") / 1_000_000).alias("index_gb"))
    return per_table.join(groups, "object_id").select(
        "object_id", "files", "row_groups", "row_count", "reserved_gb", "data_gb", "index_gb")


TABLE_SPACE_SUMMARY_SQL = f"""
WITH f AS ({TABLE_SIZES_SQL}),
g AS (SELECT object_id, COUNT(*) AS row_groups
      FROM (SELECT DISTINCT * FROM row_groups WHERE state IN (1, 2, 3)) GROUP BY object_id)
SELECT object_id, COUNT(*) AS files, MAX(g.row_groups) AS row_groups,
       CAST(SUM(row_count) AS BIGINT) AS row_count, SUM(reserved_kb) / 1000000 AS reserved_gb,
       SUM(data_kb) / 1000000 AS data_gb, SUM(index_kb) / 1000000 AS index_gb
FROM f JOIN g USING (object_id) GROUP BY object_id
"""
