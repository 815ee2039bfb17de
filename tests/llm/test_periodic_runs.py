"""Runs against a direct search over all periods, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from tablewarden.llm import periodic_runs as pr


def expected(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(least, 2 * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up(rng):
    """Random words with periodic stretches of any period and length between them."""
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(0, 40))
        piece = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([1, 2, 3, 5, 8, 13, 31, 60]))
        words += (piece * 9)[:rng.randint(1, 4 * len(piece) + 9)]
    return words


def test_products_are_exact():
    rng = np.random.default_rng(1)
    x = rng.integers(0, pr.PRIME, (3, 32), dtype=np.uint64)
    assert (pr.transformed(pr.transformed(x), back=True) == x).all()
    blocks, windows = rng.integers(0, 2, (50, 4), dtype=np.uint64), rng.integers(0, 2, (50, 11), dtype=np.uint64)
    want = [[(w[k:k + 4] == b).all() for k in range(8)] for b, w in zip(blocks, windows)]
    assert (pr.zero_mismatches(blocks, windows) == want).all()


@pytest.mark.parametrize("seed", range(150))
def test_runs_equal_direct_search(seed):
    words = made_up(random.Random(seed))
    assert pr.find_runs(np.array([ord(w) for w in words]), len(words)) == expected(words)


def test_texts_are_searched_apart(make_docs, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(made_up(rng)) for _ in range(60)] + ["a " * 11, "a\n" * 12, None, "", " \t", "é é " * 12]
    rows = [(k, t) for k, t in enumerate(texts)]
    monkeypatch.setattr(pr, "WORDS_AT_ONCE", 500)
    got = {r.doc_id: r for r in pr.collapse_runs(make_docs(rows + rows[:3])).collect()}
    report = {r.doc_id: r for r in pr.run_report(make_docs(rows)).collect()}
    for k, text in rows:
        words = (text or "").encode().split()
        runs = expected(words)
        assert [tuple(r) for r in got[k].runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got[k].collapsed == kept.decode() and got[k].kept == "x"
        top = min(((-n, s, q) for s, n, q in runs), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(report[k]) == (k, len(runs), *((top[1], -top[0], top[2], 1000 * -top[0] // top[2]) if top
                                                    else [None] * 4),
                                    hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert pr.collapse_runs(make_docs([])).count() == 0


def test_long_texts():
    same = np.zeros(200_000, dtype=np.int64)
    assert pr.find_runs(same, len(same)) == [(0, len(same), 1)]
    far = np.tile(np.random.default_rng(2).integers(0, 10**6, 60_000), 3)[:150_000]
    assert pr.find_runs(far, len(far)) == [(0, 150_000, 60_000)]
