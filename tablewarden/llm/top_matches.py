"""Exact best matches of query vectors by inner product, one term at a time.

Both sides are cut into blocks, and every pair of blocks is a task's work, so no side
must fit on one machine. A task turns its block of items into one list of weights a term.
A query then adds, for each of its own terms, that list times its weight to an array with
a score for every item, and its best items are selected without sorting the rest. The
few best of every block are merged. Nothing is skipped, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.sources.tables import table_path

#: Items and queries of a block. A block of scores stays in a processor's cache.
ITEM_BLOCK = 4_096
QUERY_BLOCK = 16_384
LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down, so that sums of products are exact.

    Null if the vector is null or holds a null, NaN or infinite component.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def exact_type(*sides: list[np.ndarray]) -> type:
    """The fastest number type that holds any inner product of the sides' vectors exactly."""
    terms = min(max(map(len, side)) for side in sides)
    most = terms * np.prod([max(max(abs(int(v.min())), abs(int(v.max()))) if len(v) else 0 for v in side)
                            for side in sides], dtype=object)
    return np.float64 if most < 2**53 else np.int64 if most < 2**63 else object


def weights_by_term(vectors: list[np.ndarray], kind: type) -> list[tuple]:
    """For each term, the vectors that have it and their weights; all vectors if most have it."""
    row = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
    term = np.concatenate([np.arange(len(v)) for v in vectors])
    flat = np.concatenate(vectors).astype(kind)
    used = flat != 0
    order = np.argsort(term[used], kind="stable")
    row, term, flat = row[used][order], term[used][order], flat[used][order]
    ends = np.searchsorted(term, np.arange(max(map(len, vectors)) + 1))
    lists = []
    for start, end in zip(ends, ends[1:]):
        who, weights = row[start:end], flat[start:end]
        if 2 * len(who) > len(vectors):  # adding zeros is faster than picking places
            full = np.zeros(len(vectors), dtype=kind)
            full[who] = weights
            who, weights = slice(None), full
        lists.append((who, weights))
    return lists


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are, highest first; of equal ones the first."""
    if k < len(scores):
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def top_matches(items: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` items with the highest inner product for each item where ``is_query`` holds.

    ``items`` has id (long) and vector (array of long); other columns may serve
    ``is_query``. Returns query_id, rank (from 1), id and score. A query isn't its own
    match, but a row that repeats its id is. Equal scores go by the smaller id. With fewer
    than ``k`` other items all are returned. A vector that is shorter than another has
    zeros in the missing places. Rows with a null id or vector take no part. Scores beyond
    64 bits count as the nearest number that fits. An empty table gives an empty result.
    """
    rows = (items.filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .select(F.monotonically_increasing_id().alias("row"), "id", "vector",
                    F.coalesce(is_query, F.lit(False)).alias("asks")).checkpoint())
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = n // ITEM_BLOCK + 1, asked // QUERY_BLOCK + 1

    def dealt(side: DataFrame, own: int, other: int, cell: Column) -> DataFrame:
        """Each row in one of ``own`` blocks, once for each of the ``other`` side's blocks.

        The columns are named anew, as Spark loses those of one side if both are the same and not all results are read.
        """
        renewed = [F.col(c).alias(c) for c in ("row", "id", "vector")]
        return (side.withColumn("own", F.pmod(F.xxhash64("row"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
                .select(cell.alias("cell"), *renewed).repartition(across * down, "cell"))

    def score(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            block = block.sort_values(["id", "row"])
            ids, rows = block["id"].to_numpy(), block["row"].to_numpy()
            kind = exact_type(list(block["vector"]), list(queries["vector"]))
            number = int if kind is object else kind
            lists = weights_by_term(list(block["vector"]), kind)
            for row, query, vector in zip(queries["row"], queries["id"], queries["vector"]):
                scores = np.zeros(len(ids), dtype=kind)
                for term in np.flatnonzero(vector[:len(lists)]):
                    who, weights = lists[term]
                    scores[who] += weights * number(vector[term])
                if kind is object:
                    scores = np.clip(scores, int(LONG.min), int(LONG.max))
                at = best(scores, k + 1)
                at = at[rows[at] != row][:k]
                found.append([np.full(len(at), row), np.full(len(at), query), ids[at], scores[at].astype("int64")])
        columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype="int64")
        return pd.DataFrame(dict(zip(["row", "query_id", "id", "score"], columns)))

    blocks = dealt(rows, across, down, F.col("own") * down + F.col("other"))
    queries = dealt(rows.filter("asks"), down, across, F.col("other") * down + F.col("own"))
    found = blocks.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(
        score, "row long, query_id long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest embeddings of every 50th one: query_id, rank, vec_id, score."""
    items = (spark.read.parquet(table_path(folder, "embeddings"))
             .select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector")))
    return top_matches(items, F.col("id") % every == 0, k).withColumnRenamed("id", "vec_id")
