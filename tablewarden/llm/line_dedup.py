"""Find lines that repeat over all documents, with up to a few characters changed.

Of two lines within K edits, one cut into K + 1 segments has a segment that the other
holds unchanged, at nearly the same place. So each line is looked up by its own segments
and by the substrings where a shorter or equally long line's segments could lie. Lines
that meet are compared by an edit distance that follows the few diagonals within K, all
at once, as bits.

K grows with the length of the shorter line, as two edits make another word of a short one.
A line goes only if it is like one that stays, so likeness never adds up over a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.frames import broadcast_if_small
from tablewarden.functions.ranking import running_total
from tablewarden.llm.buckets import find_links, shared_groups
from tablewarden.llm.exact_dedup import WHITE_SPACE
from tablewarden.sources.tables import table_path

EDITS = 2
#: A line may differ by one edit for each so many characters, and by EDITS at most.
CHARACTERS_PER_EDIT = 10
#: Up to so many hashes of lines are sent to every executor.
BROADCAST_LINES = 1_000_000
#: So many lines are remembered by a task, about, and then forgotten at once.
REMEMBERED = 500_000


def allowed(length: int, edits: int) -> int:
    """Edits that may turn a line of ``length`` into one that is as long or longer."""
    return min(edits, length // CHARACTERS_PER_EDIT)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``edits`` + 1 even segments of a line, the longer ones last."""
    size, longer = divmod(length, edits + 1)
    ends = [0]
    for k in range(edits + 1):
        ends.append(ends[-1] + size + (k > edits - longer))
    return list(zip(ends, ends[1:]))


def places(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """Where a line of ``length`` may hold segments of a line that is at most as long:
    that line's length, the segment's number, and start and end in this line."""
    out = []
    for other in range(max(edits + 1, length - edits), length + 1):
        gap = length - other
        for k, (start, end) in enumerate(segments(other, edits)):
            low = max(0, start - k, start + gap - (edits - k))
            high = min(length - (end - start), start + k, start + gap + edits - k)
            out += [(other, k, at, at + end - start) for at in range(low, high + 1)]
    return out


def differing(a: str, b: str, step: int = 64) -> tuple[str, str]:
    """The two lines without their common beginning and end."""
    start, most = 0, min(len(a), len(b))
    while start < most and a[start:start + step] == b[start:start + step]:
        start += step
    start = min(start, most)
    while start < most and a[start] == b[start]:
        start += 1
    a, b, end, most = a[start:], b[start:], 0, most - start
    while end < most and a[-1 - end] == b[-1 - end]:
        end += 1
    return a[:len(a) - end], b[:len(b) - end]


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` characters inserted, dropped or replaced turn ``a`` into ``b``.

    Bit ``edits`` + d of a mask tells that the texts agree so far with b's place d further
    than a's; there is a mask for each number of edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    a, b = differing(a, b)
    masks = [1 << edits]
    for _ in range(edits):
        masks.append(masks[-1] | masks[-1] << 1)
    every = (1 << 2 * edits + 1) - 1
    for i, letter in enumerate(a):
        low = i - edits
        equal = sum(1 << d for d in range(max(0, -low), min(2 * edits + 1, len(b) - low)) if b[low + d] == letter)
        new = [masks[0] & equal]
        for e in range(1, edits + 1):
            before = masks[e - 1]
            new.append((masks[e] & equal | before | before >> 1 | new[-1] << 1) & every)
        masks = new
        if not masks[-1]:
            return False
    return bool(masks[-1] >> len(b) - len(a) + edits & 1)


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines of all texts that aren't blank: doc_id, line_no (from 0), line (trimmed), row (its hash)."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
            .filter("line <> ''").withColumn("row", F.xxhash64("line")))


def line_keys(lines: DataFrame, edits: int) -> DataFrame:
    """A row (row, key) for every place of a line at which it may share a segment.

    A task leaves out the keys of lines that it has had lately, as the hottest would
    otherwise fill a few tasks of the next step.
    """
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[int, list] = {}
        seen: set[int] = set()
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            out = []
            if len(seen) > REMEMBERED:
                seen.clear()
            for line in batch:
                digest = xxhash.xxh3_64_intdigest(line)
                if digest in seen:
                    out.append(none)
                    continue
                seen.add(digest)
                n = len(line)
                if n not in known:
                    known[n] = [(other * 64 + k, a, b) for e in range(1, edits + 1)
                                for other, k, a, b in places(n, e) if allowed(other, edits) == e]
                out.append(np.array([xxhash.xxh3_64_intdigest(line[a:b], seed) for seed, a, b in known[n]],
                                    dtype=np.uint64).view(np.int64))
            yield pd.Series(out, dtype=object)

    found = F.pandas_udf(keys, "array<long>")
    return lines.select("row", F.explode(found("line")).alias("key"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """The distinct lines (row) that are like an earlier one that stays.

    Lines are taken by their first occurrence. One that is like no earlier line stays, and
    those whose earliest like it is go; then the same is asked of the rest.
    """
    def similar(texts: list[str], asked: np.ndarray) -> np.ndarray:
        out = np.zeros_like(asked)
        for i, j in zip(*np.nonzero(np.triu(asked))):
            a, b = texts[i], texts[j]
            out[i, j] = out[j, i] = within(a, b, allowed(min(len(a), len(b)), edits))
        return out

    def links(some: DataFrame) -> DataFrame:
        shared = shared_groups(line_keys(some, edits))
        return find_links(shared, some.select("row", F.col("line").alias("payload")), similar)

    linked = broadcast_if_small(links(lines).select("row").distinct(), BROADCAST_LINES)
    firsts = (lines.join(linked, "row").groupBy(F.col("row").alias("hash"))
              .agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.first("line").alias("line")))
    left = running_total(firsts, [F.col("place")], F.lit(1).cast("long"), "row").select("row", "hash", "line").checkpoint()
    gone = [left.select("hash").limit(0)]
    while True:
        least = links(left).groupBy("row").agg(F.min("least").alias("least")).checkpoint()
        later = least.filter("least < row")
        if later.isEmpty():
            return reduce(DataFrame.unionAll, gone).withColumnRenamed("hash", "row")
        stay = least.filter("least > row").select(F.col("row").alias("least"))
        left = (left.join(least.select("row"), "row")
                .join(later.join(stay, "least").select("row", F.lit(True).alias("near")), "row", "left").checkpoint())
        gone.append(left.filter("near").select("hash"))
        left = left.filter("near is null").drop("near")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """One row per document: doc_id, n_lines and repeats (the numbers of lines to drop).

    A line repeats if it equals an earlier one, by doc_id and number, or if a few character
    edits turn it into an earlier line that stays: one for each ten characters of the
    shorter line, ``edits`` at most. White space at a line's ends doesn't count. Blank lines
    don't count either; lines are numbered from 0 with them. Null texts have no lines. Rows
    that repeat a doc_id are one document, and its lines repeat. Extra columns are ignored.
    """
    lines = text_lines(docs)
    near = near_lines(lines, edits).withColumn("near", F.lit(True))
    placed = lines.select("doc_id", "line_no", "row").join(near, "row", "left").checkpoint()
    firsts = (placed.groupBy("row")
              .agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("row", "first").checkpoint())
    repeat = F.col("near").isNotNull() | (
        F.col("first").isNotNull() & ~F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
    counts = (placed.join(firsts, "row", "left").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.sort_array(F.collect_list(F.when(repeat, F.col("line_no")))).alias("repeats")))
    return (docs.select("doc_id").join(counts, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats")))


def drop_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeats`` (doc_id, repeats) lists."""
    lists = repeats.filter(F.size("repeats") > 0).select("doc_id", F.col("repeats").alias("_repeats"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeats", i))
    return (docs.join(lists, "doc_id", "left")
            .withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .select(docs.columns))


def document_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document another one, or an earlier line, already has."""
    return repeated_lines(spark.read.parquet(table_path(folder, "documents")))
