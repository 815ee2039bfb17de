"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the documents that the stage before kept, and the folder of
the other tables. What it returns is written as Parquet and read again, so a lost executor
costs a stage at most its own work.

    python corpus_pipeline.py <folder of tables> <folder for the result>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import decontamination, exact_dedup, mixing, near_duplicates, toxicity
from tablewarden.session import get_session, workspace
from tablewarden.sources.tables import table_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic, learning from those that are labelled."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.training_sample(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources get a larger share, and shuffle them."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; between them, tables in the shared work folder."""
    folder = workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(get_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
