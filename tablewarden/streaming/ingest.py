"""Stream fact files into a year-partitioned table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.schemas import FACT_COLUMNS
from tablewarden.sources.tables import read_stream
from tablewarden.streaming.sinks import run_to_end

YEAR = "load_year"


def ingest_facts(spark: SparkSession, source: str, target: str, checkpoint: str,
                 pattern: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start a stream from ``source`` into ``target`` partitioned by load
    year, keeping one copy of rows equal in every column.

    Repeats are dropped by the streaming de-duplication state (keyed by the
    whole row, nulls equal); the file sink's commit log makes the output
    exactly once across restarts from the same ``checkpoint``.
    """
    stream = (read_stream(spark, source, "finance_facts", max_files_per_trigger, pattern)
              .dropDuplicates(FACT_COLUMNS)
              .withColumn(YEAR, F.floor(F.col("date_key") / 10000).cast("int")))
    writer = (stream.writeStream.format("parquet").partitionBy(YEAR)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def ingest_facts_to_end(spark: SparkSession, source: str, target: str, checkpoint: str,
                        pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest what has arrived, then return the table as read back."""
    run_to_end(ingest_facts(spark, source, target, checkpoint, pattern, max_files_per_trigger))
    return spark.read.parquet(target)
