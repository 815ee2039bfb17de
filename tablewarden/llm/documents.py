"""Drop documents by their row, whatever their ids are."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.session import workspace


def has_places(docs: DataFrame) -> bool:
    """Whether the rows are those of Parquet files, so that each has a place of its own in a file."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    try:
        return plan.nodeName() == "LogicalRelation" and "row_index" in docs.select("_metadata.*").columns
    except AnalysisException:
        return False


def named_rows(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text, doc) per row of ``docs``: doc holds all its columns, and doc_id is a name of its own.

    The name is the same each time the rows are read, as it is the row's place in its
    file; rows that come from elsewhere are saved first. Names sort like the ids that
    ``docs`` has, rows without one last.
    """
    if not has_places(docs):
        folder = workspace(docs.sparkSession, "rows")
        docs.write.parquet(folder)
        docs = docs.sparkSession.read.parquet(folder)
    name = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"),
                    F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(name.alias("doc_id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``named_rows`` whose names aren't in ``dropped``."""
    return rows.join(dropped, "doc_id", "left_anti").select("doc.*")
