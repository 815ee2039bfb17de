"""Join texts whose sets of word n-grams are similar, by chosen paths.

A path starts at the empty set and grows by n-grams of the text that a hash of the path
so far picks, a little over one at each step. Texts with the same path share all its
n-grams, so each path splits the corpus like a recursion would, but every text finds its
own alone. Texts that end on one path are compared in full. Enough independent repeats
bring a pair at the threshold together with the wanted probability, more similar ones
with a higher one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import buckets
from tablewarden.llm.buckets import ball_links, common, find_links, join_classes, shared_groups
from tablewarden.llm.documents import named_rows, without
from tablewarden.sources.tables import table_path

WORDS = re.compile(r"\w+")
NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.98
#: Steps of a path. More split common passages better, and ask for more repeats.
STEPS = 4
#: About how many sets of a large group say which n-grams are usual in it.
VOTERS = 256


def repeats(recall: float, steps: int = STEPS) -> int:
    """Repeats until a pair at the threshold shares a path with probability ``recall``.

    Such a pair keeps one shared n-gram a step on average, so its paths live on like a
    family with one child each on average.
    """
    alive = 1.0
    for _ in range(steps):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def ngrams(text: str | None, size: int = NGRAM) -> np.ndarray:
    """Sorted 32-bit hashes of the text's word n-grams; a shorter text is one n-gram."""
    words = WORDS.findall((text or "").lower())
    if not words:
        return np.zeros(0, dtype=np.uint32)
    ids = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))
    size = min(size, len(ids))
    total = np.zeros(len(ids) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + ids[k:len(ids) - size + 1 + k]
    return np.unique((mixed(total) >> np.uint64(32)).astype(np.uint32))


def chosen_paths(grams: np.ndarray, similarity: float, times: int) -> np.ndarray:
    """Hashes of the paths that a set of n-grams ends on."""
    if not len(grams):
        return np.zeros(0, dtype=np.int64)
    paths = mixed(np.arange(1, times + 1, dtype=np.uint64))
    each = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    below = np.uint64(min(2**32, round(2**32 / (similarity * len(grams)))))
    for _ in range(STEPS):
        path, gram = np.nonzero((mixed(paths[:, None] ^ each[None, :]) >> np.uint64(32)) < below)
        paths = mixed(mixed(paths[path]) + each[gram])
    return np.unique(paths.view(np.int64))


def dealt_once(rows: DataFrame, key: str) -> DataFrame:
    """A checkpoint of ``rows``, dealt out and sorted by ``key``, so that joins on it don't move them again.

    Adaptive plans forget how their rows are dealt out, so this one step does without.
    """
    conf = rows.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = int(conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(parts, key).sortWithinPartitions(key).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def ngram_sets(docs: DataFrame, similarity: float, times: int) -> DataFrame:
    """Per document: row (a number of its own), doc_id, same (equal for equal sets), grams, keys."""
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                grams = ngrams(text)
                out.append((xxhash.xxh3_128_hexdigest(grams.tobytes()), grams.view(np.int32),
                            chosen_paths(grams, similarity, times)))
            yield pd.DataFrame(out, columns=["same", "grams", "keys"])

    found = F.pandas_udf(sets, "same string, grams array<int>, keys array<long>")
    return dealt_once(docs.select("doc_id", found("text").alias("_set"))
                      .select(F.monotonically_increasing_id().alias("row"), "doc_id", "_set.*"), "row")


def balls_of_copies(shared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Sets of large groups that are close to what is usual there: row and ball.

    One minus the Jaccard similarity is a distance. A ball holds the sets of a group within
    half the allowed distance of its centre, so any two of them are similar, and none has to
    be compared with another. The centre is made of the n-grams that most of some sets of
    the group have; which ones only decides how many sets the ball holds.
    """
    sizes = shared.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > buckets.BLOCK)
    members = (shared.join(sizes, "key").groupBy("row").agg(F.max(F.struct("size", "key")).alias("most"))
               .select("row", F.col("most.key").alias("ball"),
                       F.ceil(F.col("most.size") / buckets.BLOCK).alias("parts"),
                       F.ceil(F.col("most.size") / VOTERS).alias("of")).checkpoint())
    voters = members.filter(F.pmod(F.xxhash64("row", F.lit("vote")), F.col("of")) == 0)
    votes = (voters.join(sets, "row").select("ball", F.explode("grams").alias("gram"))
             .groupBy("ball", "gram").agg(F.count(F.lit(1)).alias("votes")))
    ballots = voters.groupBy("ball").agg(F.count(F.lit(1)).alias("all"), F.max("parts").alias("parts"))
    centres = (votes.join(ballots, "ball").filter("2 * votes > all")
               .groupBy("ball", "parts").agg(F.collect_list("gram").alias("centre"))
               .select("ball", "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    both = F.size(F.array_intersect("grams", "centre"))
    return (members.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))).join(centres, ["ball", "part"])
            .join(sets, "row")
            .filter(both >= (1 + similarity) / 2 * (F.size("grams") + F.size("centre") - both))
            .select("row", "ball"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY,
                           recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class), copies
    (documents with the same n-grams, itself included) and links (other texts with
    different n-grams, of which at least ``similarity`` are common to both).

    A class holds what links connect, over others too. Texts under five words have one
    n-gram; texts without words, and null ones, equal each other. Rows that repeat a
    doc_id are documents of their own. Other columns are ignored; an empty table gives an
    empty result.
    """
    def similar(sets: list[np.ndarray], _: np.ndarray) -> np.ndarray:
        size = np.array([len(s) for s in sets], dtype=np.float32)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        both = common(np.repeat(np.arange(len(sets)), size.astype(int)), column, count, len(sets))
        return both >= similarity * (size[:, None] + size[None, :] - both) - 1e-4

    texts = ngram_sets(docs, similarity, repeats(recall))
    sets = texts.groupBy("same").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = texts.select("row", "doc_id", "same").join(sets, "same").drop("same").checkpoint()
    firsts = members.filter("row = first").select("row")
    keys = texts.select("row", "keys").join(firsts, "row").select("row", F.explode("keys").alias("key"))
    shared = shared_groups(keys)
    balls = balls_of_copies(shared, texts.select("row", "grams"), similarity).checkpoint()
    found = (find_links(shared, texts.select("row", F.col("grams").alias("payload")), similar, balls)
             .select("row", "links", "other").unionAll(ball_links(balls)).checkpoint())
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    placed = (members.join(join_classes(found).withColumnRenamed("row", "first"), "first", "left")
              .withColumn("root", F.coalesce("root", "first"))
              .join(links.withColumnRenamed("row", "first"), "first", "left"))
    names = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (placed.join(names, "root")
            .select("doc_id", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest doc_id.

    Exactly one row stays, also where rows share a doc_id or have none.
    """
    rows = named_rows(docs)
    return without(rows, near_duplicate_classes(rows, similarity).filter("doc_id <> class_id").select("doc_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")))
