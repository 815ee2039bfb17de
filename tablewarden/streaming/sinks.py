"""Idempotent per-batch Parquet sink and the readers that fold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder_sink(path: str, transform=None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform is not None else df
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch."""
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("s"))
    return latest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in rest])


def start_sink(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool):
    """Start a stream that hands its batches to ``sink``; it ends with the files that are there if ``available_now``."""
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
