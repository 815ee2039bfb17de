"""Column statistics that follow a growing table without reading it again.

Each partition's profile is a summary that can be merged: counts, the least and greatest
value, and a sketch of the distinct values. The saved profile also names the files that it
has read. An update lists the table's files, reads only those that are new, and merges what
they hold into their partition's summary. A partition that has lost files, because its
rows were changed or its files rewritten, is read again as a whole.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.swap import data_files, finish_swaps, new_staging, swap_table

#: Distinct counts are off by 1.2 percent as a rule; small ones are exact.
SKETCH_SIZE = 13


def summarise(table: DataFrame, partition_cols: list[str], columns: list[str]) -> DataFrame:
    """One summary per partition: its columns, ``_folder``, ``_rows``, and for each column a struct."""
    # a null has a hash too, so nulls are left out before
    sums = [F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.min(c).alias("least"), F.max(c).alias("most"),
                     F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE).alias("sketch")).alias(c)
            for c in columns]
    within = F.substring_index("_file", "/", -1 - len(partition_cols))
    folder = F.url_decode(F.replace(F.regexp_replace(within, "/?[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    return (table.select(*partition_cols, *columns, F.col("_metadata.file_path").alias("_file"))
            .groupBy(*partition_cols).agg(F.any_value("_file").alias("_file"), F.count(F.lit(1)).alias("_rows"), *sums)
            .select(*partition_cols, folder.alias("_folder"), "_rows", *columns))


def merge_summaries(summaries: DataFrame, keys: list[str], columns: list[str], *more: Column) -> DataFrame:
    """Summaries of the same ``keys`` as one; of the whole table if there are none."""
    sums = [F.struct(F.sum(f"{c}.nulls").alias("nulls"), F.min(f"{c}.least").alias("least"),
                     F.max(f"{c}.most").alias("most"), F.hll_union_agg(f"{c}.sketch").alias("sketch")).alias(c)
            for c in columns]
    return summaries.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), *more, *sums)


def described(summaries: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per summary and column: row_count, null_count, distinct_count, min_value and max_value as text."""
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                     F.col(f"{c}.nulls").alias("null_count"),
                     F.hll_sketch_estimate(f"{c}.sketch").alias("distinct_count"),
                     F.col(f"{c}.least").cast("string").alias("min_value"),
                     F.col(f"{c}.most").cast("string").alias("max_value")) for c in columns]
    return summaries.select(*keys, "reread", F.inline(F.array(*rows))).select(
        *keys, "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "reread")


def by_folder(files: list[str]) -> dict[str, set[str]]:
    folders = defaultdict(set)
    for file in files:
        folders[file.rpartition("/")[0]].add(file)
    return dict(folders)


def update_profile(spark: SparkSession, path: str, partition_cols: list[str], profile_path: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Bring the saved profile of the table at ``path`` up to date, and report it.

    One row per partition and column, and one per column for the whole table, with null
    partition columns. ``reread`` says whether any file of the partition was read in this
    update; without new files none is. The first call reads the whole table. The names of
    the table's files pass through the Spark driver, which lists them anyway.
    """
    path = path.rstrip("/")
    for table in (path, profile_path):
        finish_swaps(spark, table)
    schema = spark.read.parquet(path).schema
    columns = columns or [c for c in schema.names if c not in partition_cols]
    now = by_folder(data_files(spark, path))
    saved = spark.read.parquet(profile_path) if data_files(spark, profile_path) else None
    known = {} if saved is None else {r["_folder"]: set(r["_files"]) for r in saved.select("_folder", "_files").collect()}
    again = {folder for folder, files in known.items() if files - now.get(folder, set())}  # lost files
    new = [f for folder, files in now.items() for f in files - (set() if folder in again else known.get(folder, set()))]
    read = {f.rpartition("/")[0] for f in new}
    if new or again:
        listed = spark.createDataFrame([(folder, sorted(files), folder in read) for folder, files in now.items()],
                                       "_folder string, _files array<string>, reread boolean")
        parts = [] if saved is None else [saved.drop("_files", "reread").join(
            listed.filter(~F.col("_folder").isin(list(again))).select("_folder"), "_folder", "left_semi")]
        if new:
            fresh = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in new])
            parts.append(summarise(fresh, partition_cols, columns))
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        merged = merge_summaries(both, [*partition_cols, "_folder"], columns)
        staging = new_staging(profile_path)
        merged.join(listed, "_folder").write.parquet(staging)
        swap_table(spark, profile_path, staging)
        saved = spark.read.parquet(profile_path)
    else:
        saved = saved.withColumn("reread", F.lit(False))
    whole = merge_summaries(saved, [], columns, F.bool_or("reread").alias("reread")).select(
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in partition_cols], "*")
    return described(saved, partition_cols, columns).unionByName(described(whole, partition_cols, columns))


def column_group_density(table: DataFrame, statistics: list[list[str]]) -> DataFrame:
    """Distinct combinations of every leading group of columns, for several statistics in one scan.

    One row per statistic and leading group: leading_columns, distinct_groups (a sketch's
    estimate; nulls equal each other), density (1 / distinct_groups) and rows_per_group;
    both are null for an empty table.
    """
    groups = [columns[:k] for columns in statistics for k in range(1, len(columns) + 1)]
    # a hash passes over nulls, so it also gets which values are null
    values = [F.xxhash64(*[x for c in group for x in (F.col(c), F.col(c).isNull())]) for group in groups]
    counted = table.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.hll_sketch_agg(v, SKETCH_SIZE).alias(f"g{k}") for k, v in enumerate(values)])
    rows = [F.struct(F.lit(",".join(group)).alias("leading_columns"),
                     F.hll_sketch_estimate(f"g{k}").alias("distinct_groups")) for k, group in enumerate(groups)]
    n = F.nullif(F.col("distinct_groups"), F.lit(0))
    return (counted.select("_rows", F.inline(F.array(*rows)))
            .select("leading_columns", "distinct_groups", (1 / n).alias("density"),
                    (F.col("_rows") / n).alias("rows_per_group")))
