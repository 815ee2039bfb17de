"""Mix sources to target weights by repeating documents a random number of times.

Each source has a mean repetition rate that brings its text to its target share. A
document's number of copies is drawn from a Poisson distribution with that mean, by
inverting it at a number hashed from the document and a seed: no state, no order, and
the same draw on every run. The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.frames import broadcast_if_small
from tablewarden.sources.tables import table_path

#: Draws with a larger mean are sums of draws with at most this one.
PART_MEAN = 16.0
#: Terms of the distribution; beyond them less than 2**-53 is left at PART_MEAN.
TERMS = 80
#: So many sources' rates are sent to every executor; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def poisson_table(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution with this mean."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))
    step = lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["cdf"], F.array(F.element_at(s["cdf"], -1) + s["p"] * mean / k)).alias("cdf"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda s: s["cdf"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temper: float = 0.5,
                 epochs: float = 1.0) -> DataFrame:
    """Per source its mean repetition rate: source, rate, parts, cdf.

    ``weights`` (source, weight) are the target shares of text, in any unit; a source
    without a weight gets none. Without ``weights`` a source's target is its own share
    raised to ``temper``, which lifts small sources. The mix holds ``epochs`` times the
    corpus's text. Sources without any text keep a rate of ``epochs``.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(F.coalesce("text", F.lit(""))).cast("double")).alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        targets = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        wanted = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    every = Window.partitionBy(F.lit(0))  # one row per source
    rate = (F.lit(epochs) * F.sum("size").over(every) * F.col("weight")
            / F.sum("weight").over(every) / F.col("size"))
    return (wanted.withColumn("rate", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0)))
                              .otherwise(F.lit(epochs)))
            .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN).cast("int")))
            .select("source", "rate", "parts",
                    poisson_table(F.col("rate") / F.col("parts")).alias("cdf")))


def uniform(*key: Column) -> Column:
    """A number from 0 to 1, exclusive, hashed from ``key``."""
    return F.pmod(F.xxhash64(*key), F.lit(2**52)) / F.lit(float(2**52))


def mix(docs: DataFrame, weights: DataFrame | None = None, temper: float = 0.5,
        epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated as its source's rate asks, in random order.

    The column ``copy_no`` counts a row's copies from 1 (and replaces one of that name).
    A null source is a source of its own; null and empty texts take part; rows equal in
    doc_id and text get equally many copies. An empty table gives an empty result.
    """
    rates = broadcast_if_small(source_rates(docs, weights, temper, epochs), BROADCAST_SOURCES)
    rates = rates.select(F.col("source").alias("_source"), "parts", "cdf").select(
        "_source", F.struct("parts", "cdf").alias("_rate"))
    key = F.xxhash64(F.lit(seed), "_doc.doc_id", "_doc.text")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_rate.parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("_rate.cdf", lambda c: c <= uniform(F.col("_key"), part))))
    kept = [F.col(f"_doc.`{c}`") for c in docs.columns if c.lower() != "copy_no"]
    return (docs.select(F.struct("*").alias("_doc"))  # so that its columns can have any name
            .withColumn("_key", key).join(rates, F.col("_doc.source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).filter("_copies > 0")
            .select("_doc", "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .withColumn("_place", F.xxhash64("_key", "_copy"))
            .repartition("_place").sortWithinPartitions("_place").select(*kept, F.col("_copy").alias("copy_no")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the documents with small sources lifted, ready to train on."""
    return mix(spark.read.parquet(table_path(folder, "documents")))
