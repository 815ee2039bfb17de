"""Find passages that repeat one piece over and over, and cut them down to that piece.

A run is a stretch of words in which every word equals the one a period later. To find
all runs whatever their period, texts are cut into blocks of 2, 4, 8, ... words. A run
with a period of two to four blocks holds a whole block that comes again one period
later. At each block length, a convolution adds up the squared differences between a block
and every place of the window after it, in exact whole numbers modulo a prime. Where the
sum is zero the block comes again, and from there the run is followed to both ends.

Long and short texts are searched together, as one sequence with a mark of its own
between any two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
#: A prime below 2^31 with roots of unity for lengths up to 2^27, and what generates them.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
#: Words that are searched together, and numbers that are convolved at once.
WORDS_AT_ONCE = 2**17
NUMBERS_AT_ONCE = 2**16


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; several times faster than numpy's remainder."""
    whole = x // np.uint64(PRIME)
    whole *= np.uint64(PRIME)
    return np.subtract(x, whole, out=whole)


@lru_cache(maxsize=64)
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, for ``n`` a power of 2."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, reduced(out * np.uint64(pow(base, len(out), PRIME)))])
    return out


def transformed(rows: np.ndarray, back: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; ``back`` undoes it. Between both the order is mixed."""
    n, prime = rows.shape[1], np.uint64(PRIME)
    halves = [n >> k for k in range(1, n.bit_length())]
    for half in reversed(halves) if back else halves:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        turn = powers(pow(root, -1, PRIME) if back else root, half)
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1]
        if back:
            high = reduced(high * turn)
        out = np.empty_like(pairs)
        total, differ = low + high, low + (prime - high)
        np.minimum(total, total - prime, out=out[:, 0])  # below 0, numbers wrap round to large ones
        out[:, 1] = np.minimum(differ, differ - prime) if back else reduced(differ * turn)
        rows = out
    rows = rows.reshape(-1, n)
    return reduced(rows * np.uint64(pow(n, -1, PRIME))) if back else rows


def zero_mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where in its window each block comes again: true at the places where it begins."""
    size, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    n = 1 << (windows.shape[1] - 1).bit_length()
    turned = np.zeros((len(blocks), n), dtype=np.uint64)
    turned[:, 0] = blocks[:, 0]
    turned[:, n - size + 1:] = blocks[:, :0:-1]
    filled = np.zeros_like(turned)
    filled[:, :windows.shape[1]] = windows
    products = transformed(reduced(transformed(turned) * transformed(filled)), back=True)[:, :places]
    squares = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.uint64)
    np.cumsum(reduced(windows * windows), axis=1, out=squares[:, 1:])
    own = reduced(blocks * blocks).sum(axis=1, keepdims=True)
    return reduced(own + squares[:, size:] - squares[:, :places]) == reduced(products * np.uint64(2))


def next_distance(words: np.ndarray, size: int) -> np.ndarray:
    """For each place, how far the next equal ``size`` words are; never more than that."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    bits = np.uint64(n.bit_length())
    ordered = np.sort(mixed >> bits << bits | np.arange(n, dtype=np.uint64))
    place = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    equal = ordered[1:] >> bits == ordered[:-1] >> bits
    out = np.full(n, len(words))
    out[place[:-1][equal]] = np.diff(place)[equal]
    return out


def seeds(words: np.ndarray, size: int, near: int, far: int, again: np.ndarray, gram: int) -> Iterator[tuple]:
    """Blocks of ``size`` words that come again ``near`` to ``far`` words later: (start, distance).

    ``again`` is the distance to the next equal ``gram`` words. A block that holds any
    without such a neighbour can't come again, and needs no convolution.
    """
    blocks = len(words) // size
    inner = np.full(blocks * size, 0)
    inner[:min(len(again), len(inner))] = again[:len(inner)]
    starts = np.flatnonzero(inner.reshape(blocks, size)[:, :size - gram + 1].max(axis=1, initial=0) <= far) * size
    padded = np.concatenate([words, np.full(far + size, words.max(initial=0) + 1)]).astype(np.uint64)
    window = np.arange(near, far + size)
    for part in np.array_split(starts, len(starts) * 4 * size // NUMBERS_AT_ONCE + 1):
        if len(part):
            hit = zero_mismatches(padded[part[:, None] + np.arange(size)], padded[part[:, None] + window])
            block, place = np.nonzero(hit)
            yield part[block], place + near


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common before they differ."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(n, at + step)] != b[at:min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(differ), step * 2
    return n


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers: (start, length, smallest period), by start and period.

    A run has at least ``min_words`` (no less than 6) words and two periods, and can't be
    made longer. ``longest`` is a bound on the length of any run.
    """
    if min_words < 6:
        raise ValueError(f"min_words must be at least 6, got {min_words}")
    found: dict[tuple[int, int], int] = {}
    period, until = np.zeros((2, len(words)), dtype=np.int64)  # of a run known at each word
    size, near = 2, 1
    again = {gram: next_distance(words, gram) for gram in (2, 4)}
    while 2 * near <= longest:
        far, gram = 4 * size - 2, min(size, 4)
        some = [np.concatenate(x) for x in zip(*seeds(words, size, near, far, again[gram], gram))]
        start, distance = some or np.zeros((2, 0), dtype=np.int64)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        # neighbouring blocks with one distance are of one run
        first = np.flatnonzero(np.diff(start, prepend=-1) != size) if len(start) else start
        first = np.union1d(first, np.flatnonzero(np.diff(distance, prepend=0)))
        last = start[np.append(first[1:], len(start)) - 1] if len(start) else start
        for at, end, d in zip(start[first].tolist(), last.tolist(), distance[first].tolist()):
            if period[at] and d % period[at] == 0 and end + size + d <= until[at]:
                continue  # a multiple of a known run's period
            begin = at - equal_words(words[:at][::-1], words[:at + d][::-1])
            stop = at + d + equal_words(words[at:], words[at + d:])
            if stop - begin >= max(min_words, 2 * d) and found.setdefault((begin, stop), d) == d:
                period[begin:stop], until[begin:stop] = d, stop
        size, near = 2 * size, far + 1
    return sorted((begin, stop - begin, d) for (begin, stop), d in found.items())


def searched(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and the text without what its runs repeat."""
    numbers = defaultdict(count(len(texts)).__next__)
    parts = []
    for k, words in enumerate(texts):
        parts += [np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)), np.array([k])]
    runs = find_runs(np.concatenate(parts), max(map(len, texts)), min_words)
    begin, at = 0, 0
    for words in texts:
        own, dropped = [], None
        while at < len(runs) and runs[at][0] < begin + len(words):
            start, length, period = runs[at]
            own.append({"start": start - begin, "length": length, "period": period})
            dropped = np.zeros(len(words), dtype=bool) if dropped is None else dropped
            dropped[start - begin + period:start - begin + length] = True
            at += 1
        kept = words if dropped is None else [words[k] for k in np.flatnonzero(~dropped)]
        yield own, b" ".join(kept).decode()
        begin += len(words) + 1


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with runs, an array of (start, length, period) in words, and collapsed, the text
    with single spaces and without the words that a run has after its first period.

    Words are what ASCII white space separates. Columns of these names are replaced, all
    others stay. A null or empty text has no runs and an empty collapsed text. Runs may
    overlap. Repeated rows are handled one by one; an empty table gives an empty result.
    """
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting, words = [], [], 0
            for text in batch:
                waiting.append((text or "").encode().split())
                words += len(waiting[-1])
                if words >= WORDS_AT_ONCE:
                    out += searched(waiting, min_words)
                    waiting, words = [], 0
            if waiting:
                out += searched(waiting, min_words)
            yield pd.DataFrame(out, columns=["runs", "collapsed"])

    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    found = F.pandas_udf(search, kind)(F.col("text"))
    kept = [docs[c] for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*kept, found.alias("_found")).select(*[F.col(f"`{c}`") for c in docs.columns
                                                              if c.lower() not in ("runs", "collapsed")],
                                                            "_found.runs", "_found.collapsed")


def run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: doc_id, n_runs, its longest run (start, length, period, exponent_milli: how
    many thousandths of its period it lasts; nulls without a run), and digests of all runs
    and of the collapsed text. Of equally long runs the first, then that of the smallest
    period counts."""
    found = collapse_runs(docs.select("doc_id", "text"), min_words)
    order = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"),
                                                               r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (found.withColumn("top", order)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start",
                    (-F.col("top.length")).alias("length"), "top.period",
                    F.floor(-1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256)
                    .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
