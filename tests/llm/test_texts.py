"""Scores, counts, spans and mixes on small rows made up for the tests."""

import base64
import hashlib
import json
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm import decontamination, language, mixing, page_text, secret_spans, token_counts, toxicity

random.seed(7)
WORDS = ["".join(random.choices("klmnoprstu", k=random.randint(3, 8))) for _ in range(300)]


def prose(n, words=WORDS):
    return " ".join(random.choices(words, k=n))


def test_benchmark_leaks(make_docs, spark):
    item, short = prose(30), prose(9)
    words = item.split()
    replaced = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    rows = [(1, prose(50) + " " + item.upper()), (2, f"{prose(5)}, {replaced} {prose(9)}"), (3, prose(80)), (4, None),
            (5, " ".join(words[:13])), (6, " ".join(words[:9])), (7, f"x {short}!"), (8, "")]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "few words")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.word_at) for r in decontamination.benchmark_leaks(make_docs(rows), items).collect()}
    assert got == {(1, 1, 50), (2, 1, 5), (5, 1, 0), (7, 2, 1)}
    kept = decontamination.drop_leaks(make_docs(rows), items)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 6, 8} and "lang" in kept.columns
    assert decontamination.benchmark_leaks(make_docs([]), items).count() == 0
    assert decontamination.benchmark_leaks(make_docs(rows), items.limit(0)).count() == 0


def test_leaks_are_found_wherever_words_are_replaced(make_docs, spark):
    texts = {n: " ".join(f"{chr(97 + n)}{i}" for i in range(n)) for n in (1, 3, 7, 8, 9, 10, 13)}
    items = spark.createDataFrame(list(texts.items()), "item_id int, text string")
    docs, want = [], set()
    for n, most in ((1, 0), (3, 0), (7, 0), (8, 1), (9, 1), (10, 2), (13, 2)):
        for count in range(most + 2):
            for places in combinations(range(n), count):
                words = ["other" if i in places else w for i, w in enumerate(texts[n].split())]
                if count <= most:
                    want.add((len(docs), n, n - count))
                docs.append((len(docs), " ".join(words)))
    got = decontamination.benchmark_leaks(make_docs(docs), items).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in got} == want


def test_long_documents_full_of_leaks_need_little_memory(make_docs, spark):
    # with a copy of the whole document for each of its leaks, these would be 29 GB
    items = spark.createDataFrame([(1, "common")], "item_id int, text string")
    got = decontamination.benchmark_leaks(make_docs([(1, "common " * 60_000)]), items).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 0)]


def test_mix_meets_weights(make_docs, spark):
    rows = [(i, "text", None, "big" if i % 10 else None) for i in range(20_000)]
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    docs = make_docs(rows)
    mixed = mixing.mix(docs, weights, epochs=2.0)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 10_000) < 500 and abs(count[None] - 30_000) < 700
    copies = np.array([r["count"] for r in mixed.filter("source is null").groupBy("doc_id").count().collect()])
    assert abs(copies.var() - 15) < 2.5  # a Poisson variance is its mean
    assert mixed.select("doc_id", "copy_no").distinct().count() == mixed.count()
    assert set(mixed.columns) == {*docs.columns, "copy_no"}
    assert mixing.mix(make_docs([])).count() == 0
    clashing = ["_source", "_key", "_rate", "_copies", "_place", "_doc", "copy_no"]
    named = docs.withColumns({c: F.lit(c) for c in clashing})
    assert sorted(mixing.mix(named).columns) == sorted(named.columns)
    assert {tuple(r) for r in mixing.mix(named).select(clashing[:-1]).distinct().collect()} == {tuple(clashing[:-1])}


def test_token_counts_match_greedy_search(make_docs):
    pieces = {"▁", "▁ab", "abc", "b", "c", "cab", "▁abca", "a"}

    def greedy(word):
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            n, word = n + (1 if size else len(word[0].encode())), word[size or 1:]
        return n

    counter = token_counts.PieceCounter(pieces)
    for _ in range(3000):
        word = "▁" + "".join(random.choices("abcdé", k=random.randint(0, 12)))
        assert counter.count(word) == greedy(word)
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = make_docs([(1, "the the"), (2, None), (3, " \n"), (4, "the " * 50_000)])
    got = token_counts.count_tokens(docs, os.path.join(folder, token_counts.VOCABULARY_FILE)).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {1: 2, 2: 0, 3: 0, 4: 50_000}


def field(tag, body):
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


def test_secrets(make_docs):
    # keys and tokens made up for the test: the right structure around zeros
    number = field(2, b"\0" * 60)
    key = base64.b64encode(field(0x30, field(2, b"\0") + number * 8)).decode()
    wire = base64.b64encode(b"\0\0\0\x0bssh-ed25519" + b"\0\0\0\x20" + b"\1" * 32).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    signed = f'{part({"alg": "none"})}.{part({"sub": "nobody"})}.'
    folded = "\n".join(key[i:i + 64] for i in range(0, len(key), 64))
    texts = [None, "", "é password = 'abcdefghijkl' token: short", "AKIA" + "A" * 14 + " " + "0f" * 8,
             f"x {key} y", f"-----\n{folded}\n-----", f"ssh-ed25519 {wire} me", f"see {signed}", "Z" * 100,
             "token=secret: abcdefghijklmno"]
    got = {r.doc_id: r for r in secret_spans.find_secrets(make_docs(list(enumerate(texts)))).collect()}
    spans = {i: r.spans for i, r in got.items()}
    assert spans == {0: "", 1: "", 2: "assign:2:26", 3: "access:0:18,hex:19:35", 4: f"key:2:{2 + len(key)}",
                     5: f"key:6:{6 + len(folded)}", 6: f"key:12:{12 + len(wire)}", 7: f"signed:4:{4 + len(signed)}",
                     8: "", 9: ""}
    assert got[3].base_sha256 == hashlib.sha256(spans[3].encode()).hexdigest()
    assert (got[3].n_access, got[3].n_hex, got[2].n_assign, got[4].n_assign) == (1, 1, 1, 0)


def test_encoded_keys_in_common_layouts():
    # keys made up for the test: the right structure around zeros, without padding
    key = base64.b64encode(field(0x30, field(2, b"\0") + field(2, b"\0" * 60) * 8 + field(2, b"\0" * 2))).decode()
    wire = base64.b64encode(b"\0\0\0\x0bssh-ed25519" + b"\0\0\0\x20" + b"\1" * 32).decode()
    part = lambda x: len(x).to_bytes(4, "big") + x
    private = base64.b64encode(b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(b"\1" * 51)
                               + part(b"\2" * 136)).decode()
    assert not {key[-1], wire[-1], private[-1]} & {"="}
    lines = lambda text, between: between.join(text[i:i + 64] for i in range(0, len(text), 64))
    for body in (key, private):
        for before, between, after in (("PRIVATE_KEY=", "", ""), ('"-----BEGIN KEY-----\\n', "\\n", '\\n-----END KEY-----"'),
                                       ("key: |\n    -----\n    ", "\n    ", "\n    -----END"), ("KEY-----", "", "-----END"),
                                       ("a\r\n", "\r\n", "\r\n-----END"), ("Z" * 64 + "\n", "\n", "\n" + "Z" * 64)):
            folded = lines(body, between)
            assert secret_spans.structure_spans(before + folded + after) == [(len(before), 3, len(before + folded))]
    for several in ([key] * 3, [wire] * 3, [private, wire, key]):
        text, want = "", []
        for one in several:
            want.append((len(text), 3, len(text + one)))
            text += one + "\n"
        assert secret_spans.structure_spans(text) == want


def test_letters_of_every_plane_count():
    assert [language.letter_codes(c).any() for c in ("a", "\U00030000", "\U000323af", "1", "\U000e0001")] == [
        True, True, True, False, False]


def test_languages(make_docs):
    kinds = {"aa": ["baka", "kaba", "abak"], "bb": ["miti", "timi", "itim"]}
    labelled = make_docs([(i, prose(20, w), lang) for lang, w in kinds.items() for i in range(60)] + [(99, None, "aa")])
    docs = make_docs([(1, prose(9, kinds["aa"])), (2, prose(9, kinds["bb"])), (3, None), (4, "12 !"), (5, "qqq 😀")])
    got = {r.doc_id: r for r in language.predict_languages(docs, labelled).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert got[5].rejected and not got[1].rejected and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.predict_languages(docs, make_docs([])).collect()} == {"und"}


def test_toxicity(make_docs, spark):
    # the insults are made-up words
    insults = ["zwaggot", "vexhole", "gribface"]

    def text(toxic):
        words = prose(40).split()
        for k in range(3 * toxic):
            words[k * 11] = random.choice(insults)
        return " ".join(words)

    labelled = spark.createDataFrame([(text(i % 2), i % 2) for i in range(240)], "text string, toxic int")
    rows = [(i, text(i % 2)) for i in range(60)]
    rows += [(100, " ".join([*prose(40).split(), "zwag-got vexh0le", "gribfface"])), (101, None), (102, "")]
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(make_docs(rows), labelled).collect()}
    assert sum(got[i] == i % 2 for i in range(60)) >= 57
    assert (got[100], got[101], got[102]) == (1, 0, 0)
    assert toxicity.drop_toxic(make_docs(rows), labelled).filter("doc_id = 100").isEmpty()
    for shared in (None, 7):  # rows that nothing but their text tells apart
        kept = toxicity.drop_toxic(make_docs([(shared, t) for _, t in rows]), labelled).collect()
        assert sorted(r.text or "" for r in kept) == sorted(t or "" for i, t in rows if not got[i])
    none = toxicity.score_toxicity(make_docs(rows), labelled.filter("toxic = 0"))
    assert none.agg(F.max("score")).first()[0] == 0


def test_page_texts(spark):
    def page(i):
        body = "".join(f"<p>{prose(30)} &amp; {prose(5)}.<p>" for _ in range(3))
        return (f'<html><nav><ul><li><a href="/">{prose(2)}</a><li><a href="/">{prose(1)}</a></ul></nav>'
                f'<script>var a = "</p>"</script><article><h1>Title {i}</h1>{body}</article>'
                f'<footer>&copy; {prose(4)}</footer></html>')

    rows = [(i, "u", page(i)) for i in range(80)]
    loose = [f"{prose(40)}, {prose(9)}." for _ in range(4)]
    bare = [(110, "u", "<br>".join(loose)), (111, "u", f"<h1>{loose[0]}</h1>{loose[1]}<br><b>{loose[2]}</b><p>{loose[3]}"),
            (112, "u", f"<html><body><p>{loose[0]}</p></body></html>{loose[1]}<br>{loose[2]}<p>{loose[3]}</p>"),
            (113, "u", f"<title>a</title>{loose[0]}<br>{loose[1]}<br>{loose[2]}<p>{loose[3]}</p>"
                       f'<footer><a href="/">{prose(2)}</a></footer>')]
    odd = [*bare, (100, "u", None), (101, None, ""), (102, "u", "<"), (103, "u", "<article><p>a\n b<br>c &lt;<b>d</b></p>")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string")
    got = {r.page_id: r for r in page_text.extract_text(pages, page_text.page_sample(pages)).collect()}
    for i, _, source in rows:
        main = re.search("<article>(.*)</article>", source)[1]
        want = " ".join(re.sub("<[^>]+>", " ", main).replace("&amp;", "&").split())
        assert got[i].text == want and got[i].n_chars == len(want)
    assert [got[i].text for i in (100, 101)] == ["", ""]
    assert all(got[i].text == " ".join(loose) for i, _, _ in bare)
    plain = {r.page_id: r.text for r in page_text.extract_text(pages, pages.limit(0)).collect()}
    assert plain[103] == "a b c <d"


@pytest.mark.parametrize("source,blocks", [
    ("<p title=it's>Hello world</p><p>Don't go</p><p>Third</p>", ["Hello world", "Don't go", "Third"]),
    ('<p class="a"">one</p><p title = \'x > y\'>two</p>', ["one", "two"]),
    ("<p>3 < 4</p>5 > 2 <!-- never closed", ["3 < 4", "5 > 2 "]),
    ('<p>one</p>two<a href="cut', ["one", "two"]),
])
def test_untidy_tags(source, blocks):
    assert [text for _, _, text in page_text.parse(source).pieces] == blocks


@pytest.mark.parametrize("piece", ["<a ", '<p title="', "<a b='", "<!-- ", "<script "])
def test_unclosed_tags_take_no_longer_than_others(piece):
    start = time.monotonic()
    for end in ("", ">"):
        page_text.parse(piece * (1_000_000 // len(piece)) + end)
    assert time.monotonic() - start < 10
