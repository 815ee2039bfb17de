"""Read the warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """A file stream of the table's Parquet files arriving in ``folder``,
    read with the table's declared schema. ``pattern`` picks the files, or
    folders of part files (default ``<name>*.parquet``)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or name + '*.parquet'}")
