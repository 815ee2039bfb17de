"""Exact deduplication of long texts by their lists of chunk identifiers.

A text without its white space is cut into chunks where its own content says so.
Every chunk gets a 64-bit identifier, which one pass over the chunks' digests
verifies: an identifier must stand for one content only. Texts are then equal when
their ordered identifier lists are, so only lists move between machines, about a
tenth of the text, and never the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import named_rows, without
from tablewarden.sources.tables import table_path

#: Characters that don't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: A chunk ends at the first sentence end after 512 characters, after 4,096 at the latest.
CHUNK = r"(?s).{512,4095}?[.!?]|.{1,4096}"


def without_space(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_chars, text_sha256, and its chunks' 64-bit ids and digests in order."""
    return (docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_space(F.col("text")).alias("body"))
            .select("doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"),
                    F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)).alias("chunks"))
            .select("doc_id", "n_chars", "text_sha256",
                    F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
                    F.transform("chunks", lambda c: F.sha2(c, 256)).alias("digests")))


def ambiguous_ids(recipes: DataFrame) -> DataFrame:
    """Chunk ids that stand for more than one content."""
    pairs = recipes.select(F.inline(F.arrays_zip("ids", "digests")))
    return pairs.distinct().groupBy("ids").count().filter("count > 1").select("ids")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are after white space is deleted. Of equal texts the one
    with the most characters stays, then the one with the smallest doc_id. Null texts
    count as empty, and all empty texts are equal. Rows that repeat a doc_id are
    separate members of their group, kept or dropped together. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    recipes = chunk_recipes(docs).checkpoint()
    # Should two chunks ever share an id, the lists of digests are compared instead.
    recipe = "ids" if ambiguous_ids(recipes).isEmpty() else "digests"
    members = recipes.select("doc_id", "n_chars", "text_sha256", F.col(recipe).alias("recipe"))
    groups = (members.groupBy("recipe")
              .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("recipe", F.col("best.doc_id").alias("keep_id"), "group_size"))
    return (members.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row already has.

    One row of each text stays, also where rows share a doc_id or have none.
    """
    rows = named_rows(docs)
    return without(rows, exact_groups(rows).filter(~F.col("kept")).select("doc_id"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_groups(spark.read.parquet(table_path(folder, "documents")))
