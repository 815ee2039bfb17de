"""Compare items that share a key, each pair once, and join linked items to classes.

Used by the similarity joins: they give every item a few keys so that similar items
share one, and a function that compares items. Small groups that hold the same items
under several keys are compared once. Large groups that hold much the same items are
merged, as near copies of one text share all of their keys. Items of a ball, which are
known to be similar to each other, never meet; the others of a large group are cut into
blocks, and every pair of blocks is a task's work. A task returns a count and one link per
item, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a block. A task compares two blocks at most, and about BUNDLE items in all.
BLOCK = 1_024
BUNDLE = 1_000


def shared_keys(keys: DataFrame) -> DataFrame:
    """Distinct rows (key, row) of the keys that more than one row has.

    ``keys`` are dealt out once for both steps, so they should hold few repeats.
    """
    dealt = keys.repartition("key")
    ends = dealt.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    shared = ends.filter("first < last").select("key").hint("shuffle_hash")
    return dealt.join(shared, "key").select("key", "row").distinct()


def merge_large(shared: DataFrame) -> DataFrame:
    """``shared`` with one key for large groups that hold much the same rows.

    Groups are merged if the same row has the lowest hash in both, which is the likelier the
    more rows they have in common. All pairs that shared a key still do.
    """
    sizes = shared.groupBy("key").agg(F.count(F.lit(1)).alias("size"),
                                      F.min(F.struct(F.xxhash64("row").alias("hash"), "row")).alias("least"))
    large = sizes.filter(F.col("size") > BLOCK).select("key", F.xxhash64(F.lit("merged"), "least.row").alias("merged"))
    return (shared.join(large, "key", "left")
            .select(F.coalesce("merged", "key").alias("key"), "row").distinct())


def shared_groups(keys: DataFrame) -> DataFrame:
    """Rows (key, row) of the groups in which to look for similar items; ``keys`` has row and key."""
    return merge_large(shared_keys(keys).checkpoint()).checkpoint()


def groups_to_compare(members: DataFrame) -> DataFrame:
    """Rows (key, cell, block, row) that bring together all pairs with a common key and no common ball.

    ``members`` has key, row and ball (0: in none). A pair's smallest common key is among the
    keys that it meets under, in one cell. Of a large group's most common ball, the items meet
    only the items outside of it, so the work grows with those.
    """
    balls = members.groupBy("key", "ball").agg(F.count(F.lit(1)).alias("n"))
    sizes = (balls.groupBy("key")
             .agg(F.sum("n").alias("size"), F.max(F.when(F.col("ball") != 0, F.struct("n", "ball"))).alias("main"))
             .select("key", "size", F.coalesce("main.n", F.lit(0)).alias("inside"),
                     F.coalesce("main.ball", F.lit(0)).alias("main"))
             .filter("inside < size").checkpoint())
    open_groups = members.join(sizes, "key")
    small = (open_groups.filter(F.col("size") <= BLOCK)
             .groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .groupBy("rows").agg(F.min("key").alias("key"))
             .select("key", F.lit("").alias("cell"), F.lit(0).alias("block"),
                     F.explode("rows").alias("row")))
    inside = (F.col("main") != 0) & (F.col("ball") == F.col("main"))
    spread = F.xxhash64("row")
    large = (open_groups.filter(F.col("size") > BLOCK)
             .withColumn("outer", F.ceil((F.col("size") - F.col("inside")) / BLOCK).cast("int"))
             .withColumn("inner", F.ceil(F.col("inside") / BLOCK).cast("int"))
             .withColumn("own", F.when(inside, F.col("outer") + F.pmod(spread, F.greatest("inner", F.lit(1))))
                         .otherwise(F.pmod(spread, F.col("outer"))).cast("int"))
             .withColumn("other", F.explode(F.sequence(
                 F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))))
             .select("key", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     F.col("own").alias("block"), "row"))
    return small.unionAll(large)


def met_before(keys: list[np.ndarray], key: int) -> np.ndarray:
    """Which pairs share a key smaller than ``key``, and are compared there."""
    smaller = [k[k < key] for k in keys]
    flat = np.concatenate(smaller)
    values, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in smaller])
    return common(owner, column, count, len(keys)) > 0


def common(owner: np.ndarray, column: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """How many values each pair of ``n`` owners has in common; ``column`` numbers the values."""
    number = np.cumsum(count > 1) - 1
    held = count[column] > 1
    owner, column = owner[held], number[column[held]]
    out = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        has = np.zeros((n, min(step, int(column[b - 1]) + 1 - start)), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        out += has @ has.T
    return out


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each one is linked to, directly or over others."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def find_links(shared: DataFrame, items: DataFrame, similar: Callable[[list, np.ndarray], np.ndarray],
               balls: DataFrame | None = None) -> DataFrame:
    """Links between similar items: row, links (how many items it is linked to, in part),
    other (a smaller row that it is linked to, over others perhaps, or itself) and
    least (the smallest row that it is linked to directly, in part).

    ``shared`` comes from ``shared_groups``; ``items`` has row and payload, and may repeat a
    row's. ``similar`` takes payloads and a matrix of the pairs in question, and returns a
    matrix of those that are similar. ``balls`` (row, ball) names sets of items of which any
    two are similar; their links aren't looked for (see ``ball_links``).
    """
    if balls is None:
        members = shared.withColumn("ball", F.lit(0).cast("long"))
    else:
        members = (shared.join(balls, "row", "left")
                   .select("key", "row", F.coalesce("ball", F.lit(0)).alias("ball")).checkpoint())
    together = groups_to_compare(members).checkpoint()
    bundles = together.count() // BUNDLE + 1
    compared = members.groupBy("row").agg(F.collect_list("key").alias("keys"), F.max("ball").alias("ball"))
    work = (together.join(items.join(compared, "row").dropDuplicates(["row"]), "row")
            .withColumn("bundle", F.pmod(F.xxhash64("key", "cell"), F.lit(bundles))))

    def compare(bundle: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (key, cell), at in bundle.groupby(["key", "cell"], sort=False).indices.items():
            at = at[np.argsort(bundle["row"].to_numpy()[at])]
            rows = bundle["row"].to_numpy()[at]
            fresh = ~met_before([bundle["keys"].iat[i] for i in at], key)
            block = bundle["block"].to_numpy()[at]
            if block.min() != block.max():  # pairs within a block meet in its own cell
                fresh &= block[:, None] != block[None, :]
            ball = bundle["ball"].to_numpy()[at]
            fresh &= (ball[:, None] != ball[None, :]) | (ball[:, None] == 0)
            np.fill_diagonal(fresh, False)
            if not fresh.any():
                continue
            linked = similar([bundle["payload"].iat[i] for i in at], fresh) & fresh
            links = linked.sum(axis=1)
            some = links > 0
            out.append(pd.DataFrame({"row": rows, "links": links, "other": rows[local_roots(linked)],
                                     "least": rows[linked.argmax(axis=1)]})[some])
        return pd.concat(out) if out else pd.DataFrame({"row": [], "links": [], "other": [], "least": []},
                                                       dtype="int64")

    return work.groupBy("bundle").applyInPandas(compare, "row long, links long, other long, least long")


def ball_links(balls: DataFrame) -> DataFrame:
    """The links within ``balls`` (row, ball): row, links and other, as in ``find_links``.

    Every item is linked to all others of its ball, so its size says how many there are.
    """
    sizes = balls.groupBy("ball").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("other"))
    return balls.join(sizes, "ball").filter("n > 1").select("row", (F.col("n") - 1).alias("links"), "other")


def join_classes(links: DataFrame) -> DataFrame:
    """The smallest row of every linked row's class: row, root (for rows that aren't it).

    Rounds of large and small stars: each row's neighbours are tied to its smallest one,
    first the larger ones, then the smaller, until nothing changes.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("row").agg(F.least(F.min("other"), F.col("row")).alias("root"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("row", "other") % 1_000_000_007)).first())

    edges = links.filter("other < row").select("row", "other").distinct().checkpoint()
    before, now = None, state(edges)
    while before != now:
        both = edges.unionAll(edges.select(F.col("other").alias("row"), F.col("row").alias("other")))
        large = (both.join(lowest(both), "row").filter("other > row")
                 .select(F.col("other").alias("row"), F.col("root").alias("other")).distinct())
        least = lowest(large)
        small = (large.join(least, "row").filter("other > root")
                 .select(F.col("other").alias("row"), F.col("root").alias("other")))
        edges = small.unionAll(least.withColumnRenamed("root", "other")).distinct().checkpoint()
        before, now = now, state(edges)
    return edges.withColumnRenamed("other", "root")
