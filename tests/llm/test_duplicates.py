"""Deduplication against plain Python on small rows made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np

from tablewarden.llm import exact_dedup, line_dedup, near_duplicates

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


def test_exact_groups(make_docs):
    long = prose(3000) + ". " + prose(3000)
    rows = [(1, "a b\tc"), (2, "abc"), (3, "a b\tc"), (4, None), (5, ""), (6, " \n\x0b"), (7, long),
            (8, long.replace(" ", "\n\r")), (9, long + "x"), (10, "a bc"), (2, "abc")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(make_docs(rows)).collect()}
    assert got == {(1, 1, 4, True), (2, 1, 4, False), (3, 1, 4, False), (4, 6, 3, False), (5, 6, 3, False),
                   (6, 6, 3, True), (7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True), (10, 10, 1, True)}
    shas = {r.doc_id: r.text_sha256 for r in exact_dedup.exact_groups(make_docs(rows)).collect()}
    assert shas[1] == hashlib.sha256(b"abc").hexdigest() and shas[4] == hashlib.sha256(b"").hexdigest()


def test_exact_stage_keeps_columns_and_one_row_of_each_text(make_docs):
    docs = make_docs([(1, "a"), (2, "a "), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "a ")])
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "b"), (2, "a "), (2, "c")]
    assert exact_dedup.exact_groups(make_docs([])).count() == 0


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(rows):
    root = {d: d for d, _ in rows}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    links = dict.fromkeys(root, 0)
    sets = {d: shingles(t) for d, t in rows}
    for a, b in combinations(sets, 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root[max(find(a), find(b))] = min(find(a), find(b))
    for d in sets:
        links[d] = len({frozenset(s) for s in sets.values()
                        if s != sets[d] and len(s & sets[d]) >= 0.8 * len(s | sets[d])})
    return {(d, find(d), links[d]) for d in sets}


def test_near_duplicates_match_all_pairs(make_docs):
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One, two!"), (5, "one two three")]
    for _ in range(12):
        base = prose(random.randint(60, 200)).split()
        for _ in range(random.randint(1, 5)):
            changed = list(base)
            for _ in range(random.randint(0, 2)):
                changed[random.randrange(len(base))] = "changed"
            rows.append((len(rows) + 1, " ".join(changed)))
    got = near_duplicates.near_duplicate_classes(make_docs(rows)).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in got} == expected_classes(rows)


def test_large_groups_are_compared_in_blocks(make_docs, monkeypatch):
    from tablewarden.llm import buckets
    monkeypatch.setattr(buckets, "BLOCK", 7)
    base = prose(150).split()
    rows = [(i, " ".join([*base[:3 * i], f"new{i}", *base[3 * i + 1:]])) for i in range(40)]
    got = near_duplicates.near_duplicate_classes(make_docs(rows)).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in got} == expected_classes(rows)


def test_large_group_of_copies_keeps_every_link(make_docs):
    base = prose(200).split()
    texts = []
    for i in range(5000):  # copies with words replaced: most are close to the original, some are far from each other
        words = list(base)
        for k in random.sample(range(200), random.choice([1, 1, 1, 2, 2, 3, 5])):
            words[k] = f"new{i}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    usual = {gram: k for k, gram in enumerate(shingles(" ".join(base)))}
    has = np.zeros((len(texts), len(usual)), dtype=np.float32)  # other n-grams are in one text only
    for i, grams in enumerate(sets):
        has[i, [usual[g] for g in grams if g in usual]] = 1
    size = np.array([len(s) for s in sets])
    both = has @ has.T
    linked = both >= 0.8 * (size[:, None] + size[None, :] - both) - 1e-4
    np.fill_diagonal(linked, False)
    want = linked.sum(axis=1)
    got = near_duplicates.near_duplicate_classes(make_docs(list(enumerate(texts)))).collect()
    links = np.array([r.links for r in sorted(got)])
    first = int(np.argmax(want > 0))
    assert [r.class_id for r in sorted(got)] == [first if n else i for i, n in enumerate(want)]
    assert want.min() == 0 and want.max() > 4000
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum(), (links.sum(), want.sum(), (links == want).mean())


def test_near_duplicate_stage(make_docs):
    text = prose(100)
    docs = make_docs([(1, text), (2, text + " more"), (3, prose(50)), (None, text), (3, prose(40)), (3, text)])
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 3, 3]
    assert near_duplicates.near_duplicate_classes(make_docs([])).count() == 0


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[-1] + 1))
        last = row
    return last[-1]


def changed(line, edits):
    line = list(line)
    for _ in range(edits):
        k = random.randrange(len(line) + 1)
        line[k:k + random.randint(0, 1)] = random.choice(["", "a", "b"])
    return "".join(line)


def test_edit_distance_and_segments():
    for _ in range(3000):
        a = "".join(random.choices("ab", k=random.choice([4, 9, 150])))
        b = changed(a, random.randint(0, 4))
        for edits in (1, 2):
            near = distance(a, b) <= edits if len(a) < 20 or random.random() < 0.02 else None
            if near is not None:
                assert line_dedup.within(a, b, edits) == near
            if near and min(len(a), len(b)) > edits:
                keys = [{(n, k, t[i:j]) for n, k, i, j in line_dedup.places(len(t), edits)} for t in (a, b)]
                assert keys[0] & keys[1]


def test_repeated_lines(make_docs):
    line = prose(20)
    rows = [(1, f"{line}\n\nab\n  {line}!"), (2, f"ab\nac\n{line[:30]}{line[32:]}"), (3, None), (4, "\n \n"),
            (5, prose(12)), (6, line[:30] + "XYZ" + line[30:])]
    got = {r.doc_id: (r.n_lines, r.repeats) for r in line_dedup.repeated_lines(make_docs(rows)).collect()}
    assert got == {1: (3, [3]), 2: (3, [0, 2]), 3: (0, []), 4: (0, []), 5: (1, []), 6: (1, [])}
    left = line_dedup.drop_lines(make_docs(rows), line_dedup.repeated_lines(make_docs(rows)))
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[1] == f"{line}\n\nab" and texts[2] == "ac" and texts[3] is None and texts[4] == "\n \n"
    assert line_dedup.repeated_lines(make_docs([])).count() == 0


def test_lines_go_only_if_like_one_that_stays(make_docs):
    texts = ["Ensch.", "Ensth.", "Haath.", "Haanth.", "Ensch."]  # each within two edits of the next
    for _ in range(25):
        line = "".join(random.choices("abcdefgh ", k=random.choice([8, 12, 19, 30, 60]))).strip()
        for _ in range(random.randint(1, 8)):
            texts.append(line)
            line = changed(line, 2).strip() or "a"
    stay, want = [], []
    for i, a in enumerate(texts):
        if any(distance(a, b) <= min(2, len(a) // 10, len(b) // 10) for b in stay):
            want.append(i)
        else:
            stay.append(a)
    got = line_dedup.repeated_lines(make_docs(list(enumerate(texts)))).collect()
    assert sorted(r.doc_id for r in got if r.repeats) == want and want[0] == 4
