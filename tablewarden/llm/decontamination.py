"""Find documents that hold passages of a benchmark, even with words replaced.

Words are hashed through fixed masks that ignore some positions, so a passage with a
replaced word still shares hashes with its original. Where a document and a benchmark
item share one, they are laid over each other at that place and the words around it
compared: a window in which most words agree is a leak. The masks leave no gap: however the replaced
words of a leak are placed, one mask fits between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import named_rows, without
from tablewarden.sources.tables import table_path

#: Positions of the words that count. One of them fits into any 8 words without one, and any 10 without two.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 6))
#: Items of fewer words are found by all their words in a row.
SHORT = 8
#: A leak is a window of this many words (a whole item, if shorter) of which SHARE agree.
WINDOW = 13
SHARE = 0.8
#: So many seeds, each with the few words around it, are sent to every executor at once: about
#: 100 MB. More are searched in several scans.
SEEDS_PER_SCAN = 300_000


def word_ids(text: Column) -> Column:
    """Hashes of a text's words, in lower case and without punctuation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def with_seeds(texts: DataFrame, ids: str, at: str, masks: list[tuple[int, ...]], whole: bool = False) -> DataFrame:
    """``texts`` with a row for each place and mask that fits there: ``at``, and the hash of the words as ``seed``.

    With ``whole``, texts under ``SHORT`` words only have the mask of all their words, and
    others only the usual ones.
    """
    words, size = F.col(ids), F.size(ids)
    under = []
    for k, mask in enumerate(masks):
        fits = F.col(at) + mask[-1] < size
        if whole:
            fits &= size >= SHORT if k < len(MASKS) else size == len(mask)
        under.append(F.when(fits, F.xxhash64(F.lit(k), *[F.get(words, F.col(at) + p) for p in mask])))
    return (texts.select("*", F.posexplode_outer(words).alias(at, "_word")).drop("_word")
            .withColumn("seed", F.explode(F.array(*under))).filter("seed is not null"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of: doc_id,
    item_id, equal_words (most in one window) and word_at (where the item would begin
    in the document, counted in words from 0; below 0 if its beginning is missing).

    Null texts count as empty. Items under eight words leak where a document has all their
    words in a row, so a single common word is found in most documents. Repeated documents
    and items each count by their id. Extra columns are ignored.
    """
    worded = benchmark.select("item_id", word_ids(F.col("text")).alias("item"))
    sizes = worded.select(F.size("item").alias("n")).filter((F.col("n") > 0) & (F.col("n") < SHORT)).distinct()
    masks = [*MASKS, *(tuple(range(row.n)) for row in sizes.collect())]
    window = F.least(F.lit(WINDOW), F.size("item"))
    # every window with the seed's first word lies between these places
    first = F.greatest(F.lit(0), F.col("item_at") - window + 1)
    last = F.least(F.col("item_at"), F.size("item") - window) + window
    seeds = (with_seeds(worded, "item", "item_at", masks, whole=True)
             .select("seed", "item_id", "item_at", window.alias("window"), first.alias("first"),
                     F.slice("item", first + 1, last - first).alias("around")).checkpoint())
    scans = max(1, -(-seeds.count() // SEEDS_PER_SCAN))
    # Only the words that a window around the place can reach go through the join, not the whole document.
    reach = F.greatest(F.col("at") - WINDOW + 1, F.lit(0))
    places = (with_seeds(docs.select("doc_id", word_ids(F.col("text")).alias("ids")), "ids", "at", masks)
              .select("doc_id", "at", "seed", reach.alias("near_at"),
                      F.slice("ids", reach + 1, F.lit(2 * WINDOW - 1)).alias("near")))
    start = F.col("at") - F.col("item_at")
    # words before or after the document are null there, and so differ
    same = F.transform("around", lambda word, i: F.coalesce(
        F.get("near", start + F.col("first") + i - F.col("near_at")) == word, F.lit(False)).cast("int"))
    hits = []
    for k in range(scans):
        some = seeds.filter(F.pmod("seed", F.lit(scans)) == k) if scans > 1 else seeds
        hits.append(places.join(F.broadcast(some), "seed")
                    .select("doc_id", "item_id", "window", start.alias("word_at"), same.alias("same")))
    equal = F.transform(F.sequence(F.lit(1), F.size("same") - F.col("window") + 1),
                        lambda i: F.aggregate(F.slice("same", i, F.col("window")), F.lit(0), lambda n, x: n + x))
    # Not a filter: as part of the join it would copy a document's words for each of its places.
    leak = F.col("equal_words") >= F.ceil(F.col("window") * SHARE)
    return (reduce(DataFrame.unionAll, hits)
            .select("doc_id", "item_id", "word_at", "window", F.array_max(equal).alias("equal_words"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.when(leak, F.col("equal_words"))).alias("equal_words"),
                 F.min_by("word_at", F.when(leak, F.struct(-F.col("equal_words"), "word_at"))).alias("word_at"))
            .filter("equal_words is not null"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark, each row judged by its own text."""
    rows = named_rows(docs)
    return without(rows, benchmark_leaks(rows, benchmark).select("doc_id").distinct())


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark table."""
    return benchmark_leaks(spark.read.parquet(table_path(folder, "documents")),
                           spark.read.parquet(table_path(folder, "benchmark")))
