"""Read the row groups of a Parquet table from its file footers.

Files are listed with Spark's ``binaryFile`` source (path and length only;
file contents are never loaded) and each executor opens the footers of its
share of the files with pyarrow, so listing and footer reads scale with the
cluster. Pending deletes are located with ``_metadata.row_index`` and matched
to the row group that holds them.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.frames import literal_rows

# A file with at most this many rows counts as open (not yet compacted).
SMALL_ROWS = 100_000

FOOTER_SCHEMA = ("file string, partition string, group_index int, first_row long, "
                 "total_rows long, bytes long, file_rows long, file_bytes long")


def _local_path(uri: str) -> str:
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme in ("", "file") else uri


def _bare(path: str) -> str:
    """A path without scheme or trailing slash, for prefix matching."""
    return _local_path(path).split("://")[-1].rstrip("/")


def _read_footers(roots: list[tuple[int, str]]):
    """Footer reader for files under any of ``roots`` (object_id, path): each
    file belongs to the longest root that contains it."""
    bare = sorted(((_bare(r), oid) for oid, r in roots), key=lambda t: -len(t[0]))

    def owner(path: str):
        for root, oid in bare:
            if path == root or path.startswith(root + "/"):
                return oid, path[len(root):]
        return None, path

    def read(batches):
        import pyarrow.parquet as pq
        from pyarrow import fs
        for pdf in batches:
            rows = []
            for uri, length in zip(pdf["path"], pdf["length"]):
                local = _local_path(uri)
                if local == uri and "://" in uri:
                    filesystem, inner = fs.FileSystem.from_uri(uri)
                    meta = pq.ParquetFile(filesystem.open_input_file(inner)).metadata
                else:
                    meta = pq.ParquetFile(local).metadata
                oid, rel = owner(_bare(uri))
                part = os.path.dirname(rel.strip("/")) or None
                start = 0
                for g in range(meta.num_row_groups):
                    rg = meta.row_group(g)
                    stored = sum(rg.column(i).total_compressed_size for i in range(rg.num_columns))
                    rows.append((oid, uri, part, g, start, rg.num_rows, stored, meta.num_rows,
                                 length))
                    start += rg.num_rows
            yield pd.DataFrame(rows, columns=["object_id", "file", "partition", "group_index",
                                              "first_row", "total_rows", "bytes", "file_rows",
                                              "file_bytes"])
    return read


def _footers(spark: SparkSession, roots: list[tuple[int, str]]) -> DataFrame:
    """One listing job over every root, so many tables cost one job."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load([r for _, r in roots])
               .select("path", "length"))
    return listing.mapInPandas(_read_footers(roots), "object_id long, " + FOOTER_SCHEMA)


def footer_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per row group of every Parquet file under ``path``."""
    return _footers(spark, [(0, path)]).drop("object_id")


def _delete_hits(spark: SparkSession, path: str, deletes: Column) -> DataFrame:
    """(file, row_index) of the rows of ``path`` matching ``deletes``."""
    return (spark.read.parquet(path).filter(F.coalesce(deletes, F.lit(False)))
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row_index")))


def _locate(hits: DataFrame, groups: DataFrame) -> DataFrame:
    """(file, group_index, deleted_rows): each hit counted in the row group of
    its file whose row range holds it. The join is on the file, so a hit meets
    only the row groups of its own file."""
    g = groups.select("file", "group_index", "first_row", "total_rows").alias("g")
    return (hits.alias("h").join(
        g, (F.col("h.file") == F.col("g.file"))
        & (F.col("h.row_index") >= F.col("g.first_row"))
        & (F.col("h.row_index") < F.col("g.first_row") + F.col("g.total_rows")))
        .groupBy(F.col("g.file").alias("file"), F.col("g.group_index").alias("group_index"))
        .agg(F.count(F.lit(1)).alias("deleted_rows")))


def _state(small_rows: int) -> Column:
    return (F.when(F.col("file_rows") <= small_rows, F.lit(1)).otherwise(F.lit(3))
            .alias("state"))


def scan_row_groups(spark: SparkSession, path: str, deletes: Column | None = None,
                    small_rows: int = SMALL_ROWS) -> DataFrame:
    """Row groups of the table at ``path`` with partition, rows, pending
    deletes (rows matching ``deletes``), stored bytes and state: 1 (open)
    for files of at most ``small_rows`` rows, else 3 (compressed)."""
    groups = footer_rows(spark, path)
    if deletes is None:
        with_deleted = groups.withColumn("deleted_rows", F.lit(0).cast("long"))
    else:
        located = _locate(_delete_hits(spark, path, deletes), groups)
        with_deleted = (groups.join(located, ["file", "group_index"], "left")
                        .withColumn("deleted_rows",
                                    F.coalesce("deleted_rows", F.lit(0)).cast("long")))
    return with_deleted.select("partition", "file", "group_index", _state(small_rows),
                               "total_rows", "deleted_rows", "bytes")


def row_group_export(spark: SparkSession, tables: dict, small_rows: int = SMALL_ROWS) -> DataFrame:
    """Row groups of several tables in the export's shape, from their footers.

    ``tables`` maps object_id to an object with ``path``, ``deletes`` and
    optional ``schema_name`` / ``table_name`` attributes. Every table's files
    are listed and their footers read in one job; only tables with a delete
    predicate add a scan of their own to locate the matching rows.
    """
    if not tables:
        raise ValueError("row_group_export needs at least one table")
    refs = sorted(tables.items())
    groups = _footers(spark, [(int(oid), ref.path) for oid, ref in refs])
    names = literal_rows(spark, [(int(oid), getattr(ref, "schema_name", None),
                                  getattr(ref, "table_name", None)) for oid, ref in refs],
                         "object_id long, schema_name string, table_name string")
    hits = [_delete_hits(spark, ref.path, ref.deletes)
            for _, ref in refs if getattr(ref, "deletes", None) is not None]
    if hits:
        located = _locate(reduce(DataFrame.unionByName, hits), groups)
        groups = groups.join(located, ["file", "group_index"], "left")
    else:
        groups = groups.withColumn("deleted_rows", F.lit(None).cast("long"))
    return (groups.join(F.broadcast(names), "object_id").select(
        "object_id", "schema_name", "table_name", "partition",
        F.lit(None).cast("int").alias("distribution_id"), "file", "group_index",
        _state(small_rows), "total_rows",
        F.coalesce("deleted_rows", F.lit(0)).cast("long").alias("deleted_rows"), "bytes",
        F.lit(None).cast("long").alias("file_bytes"),
        F.current_timestamp().alias("snapshot_time")))
