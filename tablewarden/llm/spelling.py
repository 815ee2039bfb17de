"""Group spelling variants of words: forms that are one typing mistake apart.

Each word picks two pairs of neighbouring letters that are rare over all words and don't
overlap: its pivots. One mistake spoils at most one of them. Two words can therefore only
be near if one of them has a pivot that is among the other's rarest pairs, at the same
place from the start or from the end, with nothing changed on that side; and of the other
side, one half hasn't changed either. Words meet on exactly that, so on half of their
letters at least. Those that meet are compared in full, so no near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of Latin letters. Only A to Z are lower-cased, so that every letter keeps its length.
LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent a word's right form must be.
DOMINANCE = 5


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_letters`` letters with their number n of occurrences, if ``min_count`` or more."""
    long_enough = F.lit(f"{LETTER}{{{min_letters},}}")
    words = docs.select(F.explode(F.regexp_extract_all("text", long_enough, F.lit(0))).alias("word"))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def rare_pairs(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int]]:
    """Where a word's three rarest letter pairs are (with ties), and its two pivots among them.

    The pivots are the two pairs without a common letter that have the least ranks in sum,
    found from left to right with the best single pair so far.
    """
    rank = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    limit = sorted(rank)[2]
    rare = [i for i, r in enumerate(rank) if r <= limit]
    least, pivots, best, waiting = None, [], None, iter(rare)
    behind = next(waiting)
    for i in rare:
        while behind < i - 1:
            best = behind if best is None or rank[behind] < rank[best] else best
            behind = next(waiting)
        if best is not None and (least is None or rank[i] + rank[best] < least):
            least, pivots = rank[i] + rank[best], [best, i]
    return rare, pivots


def letter_keys(word: str, at: int, mark: str) -> dict[str, bool]:
    """What near words have in common if both have a pair of letters at ``at`` and differ only after it.

    The letters after it are halved, and one half is the same. A near word may have one
    letter more or less, so its halves may end elsewhere: keys for its halves are false,
    those for the word's own are true.
    """
    head, after = word[:at + 2], len(word) - at - 2
    keys = {}
    for other in (after - 1, after + 1, after):
        half = other // 2
        if 0 <= other and half <= after:
            keys[f"{mark}{head}{word[at + 2:at + 2 + half]}"] = other == after
        if 0 <= other - half <= after:
            keys[f"{mark}{head}-{word[len(word) - other + half:]}"] = other == after
    return keys


def meeting_keys(words: DataFrame) -> DataFrame:
    """Per word its keys: (word, n, key, pivot). Near words share a key that is a pivot's own in one of them.

    The letter pairs' ranks go to every task; there are at most 90 letters, so 8,100 pairs.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                                               lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    counted = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).collect()
    ranks = {r.pair: k for k, r in enumerate(sorted(counted, key=lambda r: (r.n, r.pair)))}

    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for word in batch:
                rare, pivots = rare_pairs(word, ranks)
                back = word[::-1]
                out.append([(xxhash.xxh3_64_intdigest(key) >> 2) * 2 + (own and i in pivots)  # last bit: a pivot's own
                            for i in rare
                            for side in (letter_keys(word, i, "<"), letter_keys(back, len(word) - 2 - i, ">"))
                            for key, own in side.items()])
            yield pd.Series(out)

    found = F.explode(F.pandas_udf(keys, "array<long>")("word"))
    return words.select("word", "n", found.alias("key")).select(
        "word", "n", F.shiftright("key", 1).alias("key"), (F.col("key") % 2 == 1).alias("pivot"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both
    directions: (word, n, other, other_n). ``words`` has word and n, with at least 4 letters each."""
    keys = meeting_keys(words).checkpoint()
    pivots = keys.filter("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = keys.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = (pivots.join(other, "key")
           .filter((F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"),
                                      F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"),
                                      F.col("a").alias("other"), F.col("a_n").alias("other_n"))))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) followed to the end: (word, root). Each round doubles the steps taken;
    as every form is several times as frequent as the word before, few rounds are needed."""
    left = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = left.select(F.col("word").alias("root"), F.col("root").alias("further"))
        left = (left.join(ahead, "root", "left")
                .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
                .checkpoint())
        if left.filter("moved").isEmpty():
            return left.select("word", "root")
        left = left.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    n is the word's number of occurrences and n_near that of its near words. Its form is
    the most frequent of these (of equal ones the first in code-point order), if that is at
    least ``dominance`` times as frequent, else null; form_n is the form's n. The root is
    where the forms lead in the end, the word itself without any. Words are runs of Latin
    letters. Null texts have none; repeated rows count again; other columns are ignored. An
    empty table gives an empty result.
    """
    if min_letters < 5 or dominance < 2:
        raise ValueError("words need 5 letters, and their forms must be twice as frequent at least")
    words = word_counts(docs, min_letters, min_count).checkpoint()
    near = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top"))
            .select("word", "n_near", F.col("top.other").alias("form"), (-F.col("top.n")).alias("form_n")))
    known = words.join(near, "word", "left").checkpoint()
    better = F.col("form_n") >= dominance * F.col("n")
    roots = last_forms(known.filter(better).select("word", "form"))
    return (known.join(roots, "word", "left")
            .select("word", F.when(better, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("form_n")).alias("form_n")))
