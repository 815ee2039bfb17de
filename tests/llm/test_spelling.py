"""Spelling variants against a comparison of all words, on words made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from tablewarden.llm import spelling

random.seed(11)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def mistyped(word, letters):
    i = random.randrange(len(word) + 1)
    return random.choice([word[:i] + random.choice(letters) + word[i:], word[:i] + word[i + 1:],
                          word[:i] + random.choice(letters) + word[i + 1:]])


def expected(n):
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def variants(docs):
    return {tuple(r) for r in spelling.spelling_variants(docs).collect()}


def test_variants_equal_full_comparison(make_docs):
    words = set()
    for letters in ("abc", "abcdefghij", "aéßxyz"):  # few letters make many ties and near words
        first = ["".join(random.choices(letters, k=random.randint(6, 12))) for _ in range(60)]
        second = [mistyped(w, letters) for w in first for _ in range(4)]
        words |= {*first, *second, *[mistyped(w, letters) for w in second if len(w) > 6]}
    n = {w: random.choice([5, 6, 25, 30, 125, 700]) for w in words if len(w) >= 6}
    text = [w if random.random() < 0.5 else w.replace("a", "A") for w in n for _ in range(n[w])]
    random.shuffle(text)
    docs = make_docs([(k, " ".join(text[k::40])) for k in range(40)])
    want = expected(n)
    assert sum(w[1] is not None and w[1] != w[2] for w in want) > 9  # some forms have forms themselves
    assert variants(docs) == want


def test_which_words_count(make_docs):
    rows = [(1, "Letter-LETTER letter,letter\nÀLETTER àletter short " * 5), (2, None), (3, ""), (4, "lettre " * 4)]
    n = Counter({"letter": 20, "Àletter": 5, "àletter": 5})
    assert variants(make_docs(rows)) == expected(n)
    assert variants(make_docs(rows + rows)) == expected(Counter({w: 2 * k for w, k in n.items()} | {"lettre": 8}))
    assert variants(make_docs([])) == set()
