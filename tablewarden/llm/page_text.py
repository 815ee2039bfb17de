"""Extract a page's main text with boosted trees over its elements.

A page becomes a tree of block elements, each described by its text, its links, what its
tag and attributes say, and its place among its siblings. Boosted trees estimate whether
an element holds main text. Decoding then goes down from the root: an element stays only
with its parent, and may stay for its children's sake, so no choice contradicts another.

Training needs no labelled pages. Pages whose markup names the article give prose and
page furniture; both are put together anew in many layouts, whose parts are then known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.tables import table_path

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>""", re.I | re.S)
#: A tag or comment that the page breaks off in.
BROKEN_OFF = re.compile(r"<[a-z/!?][^>]*\Z", re.I)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that stand outside a page's body, and the body.
OUTER = {"html", "head", "body"}
#: Elements that end an open one of the kinds named.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}

MAIN_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "header", "aside", "form", "button", "menu", "dialog"}
MAIN_NAMES = {"article", "content", "post", "entry", "story", "body", "text", "main", "blog", "page"}
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "form", "header", "login",
               "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination",
               "popup", "promo", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar",
               "signup", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget", "widgets"}

#: Pages to learn from, about, and layouts made of each one's parts.
SAMPLE = 150
LAYOUTS = 3
#: Odds (as a logarithm) that an element stays if nothing but its parent speaks for it.
TOGETHER = 1.0


@dataclass
class Element:
    tag: str
    names: set[str]
    parent: int
    depth: int
    place: int
    children: int = 0
    own: int = 0
    text: int = 0
    links: int = 0
    marks: int = 0
    within: int = 1
    paragraphs: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", set(), -1, 0, 0)])
    #: Pieces of text: the element that holds it, the number of its block, the text itself.
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str | None) -> Page:
    """The tree of a page's block elements. Missing and stray end tags are tolerated.

    What stands outside the page's body belongs to it; if there is none, one is implied. A
    quote begins an attribute's value only right after its equals sign.
    """
    source, page = (source or "").removeprefix("\ufeff"), Page()
    end = source.rfind(">") + 1  # there are no tags beyond, and looking for their ends would take long
    broken = BROKEN_OFF.search(source, end)
    source = source[:broken.start()] if broken else source
    elements, stack, block, at, linked, body = page.elements, [0], 0, 0, 0, 0

    def enter_body() -> None:
        nonlocal body
        if len(stack) == 1:
            if not body:
                body = len(elements)
                elements.append(Element("body", set(), 0, 1, elements[0].children))
                elements[0].children += 1
            stack.append(body)

    for m in [*TAG.finditer(source, 0, end), None]:
        text = html.unescape(source[at:m.start() if m else len(source)])
        if text and not text.isspace():
            enter_body()
            e, n = elements[stack[-1]], len(text)
            e.own, e.text, e.links = e.own + n, e.text + n, e.links + n * (linked > 0)
            e.marks += sum(map(text.count, ".,!?;:"))
        if text:
            page.pieces.append((stack[-1], block, text))
        if m is None:
            break
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            linked += 0 if tag != "a" else -1 if m[2] and linked else not m[2]
            continue
        block += 1
        if tag in VOID:
            continue
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if elements[stack[k]].tag == tag:
                    del stack[k:]
                    break
            linked = 0
            continue
        ends = ENDS.get(tag, {"p"})
        while len(stack) > 1 and (elements[stack[-1]].tag == "p" or elements[stack[-1]].tag in ends):
            stack.pop()
        if tag in OUTER:
            body = len(elements) if tag != "head" else body
        else:
            enter_body()
        up = elements[stack[-1]]
        names = {w.lower() for a in ATTRIBUTE.findall(m[4]) for w in NAME.findall(a)} if m[4] else set()
        elements.append(Element(tag, names, stack[-1], up.depth + 1, up.children))
        up.children += 1
        stack.append(len(elements) - 1)
    for e in reversed(elements[1:]):
        up = elements[e.parent]
        up.text, up.links, up.marks, up.within = (up.text + e.text, up.links + e.links, up.marks + e.marks,
                                                  up.within + e.within)
        up.paragraphs += e.paragraphs + (e.tag == "p")
    return page


def features(page: Page) -> np.ndarray:
    """A row of numbers for each element."""
    elements, seen = page.elements, 0
    total, out, above = max(1, elements[0].text), [], []
    for e in elements:
        main = (e.tag in MAIN_TAGS) + bool(e.names & MAIN_NAMES)
        other = (e.tag in OTHER_TAGS) + bool(e.names & OTHER_NAMES)
        up = above[e.parent] if e.parent >= 0 else (0, 0)
        above.append((up[0] + main, up[1] + other))
        siblings = elements[e.parent].children if e.parent >= 0 else 1
        text = max(1, e.text)
        out.append((e.depth, np.log1p(e.text), e.text / total, e.links / text, e.marks / text, e.own / text,
                    np.log(text / e.within), e.paragraphs, e.within, siblings, e.place / siblings, seen / total,
                    main, other, up[0], up[1], e.tag == "p", e.tag[:1] == "h" and e.tag[1:].isdigit(),
                    e.tag in ("li", "ul", "ol"), e.text / max(1, elements[max(0, e.parent)].text)))
        seen += e.own
    return np.array(out, dtype=np.float32)


def kept(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements stay: the choice of the highest total odds in which each has its parent."""
    best = odds.astype(float) + TOGETHER
    for k in range(len(page.elements) - 1, 0, -1):
        best[page.elements[k].parent] += max(0.0, best[k])
    stays = np.ones(len(best), dtype=bool)
    for k, e in enumerate(page.elements):
        stays[k] = e.parent < 0 or bool(stays[e.parent] and best[k] > 0)
    return stays


def joined(page: Page, stays: np.ndarray) -> str:
    """The text of the elements that stay: white space to single spaces, blocks in page order."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if element and stays[element]:
            blocks.setdefault(block, []).append(text)
    return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def parts(page: Page) -> tuple[list[str], list[str]]:
    """Texts of the blocks that the markup names as main text, and of those that it names as other."""
    main, other, state = [], [], []
    for e in page.elements:
        up = state[e.parent] if e.parent >= 0 else 0
        state.append(-1 if up < 0 or e.tag in OTHER_TAGS or e.names & OTHER_NAMES else up or int(e.tag in MAIN_TAGS))
    blocks: dict[tuple[int, int], list[str]] = {}
    for element, block, text in page.pieces:
        blocks.setdefault((state[element], block), []).append(text)
    for (kind, _), texts in blocks.items():
        if kind and (text := " ".join("".join(texts).split())):
            (main if kind > 0 else other).append(text)
    return main, other


def layout(main: list[str], other: list[str], prose: list[str], random: np.random.Generator) -> str:
    """A page of known parts: everything in elements named x-main is main text.

    ``prose`` fills what reads like an article but is none, such as comments.
    """
    def pick(*choices):
        return choices[random.integers(len(choices))]

    def some(texts: list[str], least: int, most: int) -> list[str]:
        return [texts[i] for i in random.integers(len(texts), size=random.integers(least, most + 1))] if texts else []

    def wrap(tag_names: str, inner: str) -> str:
        tag, _, names = tag_names.partition(".")
        return f'<{tag} {pick("class", "id")}="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"

    def lines(texts: list[str], tag: str) -> str:
        return "".join(f"<{tag}>{html.escape(t)}</{tag}>" for t in texts)

    def links(texts: list[str]) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{html.escape(t[:40])}</a></li>' for t in texts) + "</ul>"

    short = [t[:60] for t in other + main]
    advert = wrap(pick("div.ad", "div.advert", "div.sponsored", "aside", "div"), lines(some(short, 1, 1), pick("p", "span")))
    body = [f"<x-main><{t}>{html.escape(text)}</{t}></x-main>" for text in main
            for t in [pick("p", "p", "p", "p", "div", "li", "h2") if len(text) < 200 else "p"]]
    body.insert(0, f"<x-main><h1>{html.escape(main[0][:60])}</h1></x-main>")
    if random.random() < 0.3:
        body.insert(int(random.integers(1, len(body) + 1)), advert)
    article = wrap(pick("article", "main", "div.content", "div.post-body", "div.entry", "section.story", "div", "div"),
                   "".join(body))
    for _ in range(random.integers(3)):
        article = wrap(pick("div", "div.container", "div.wrapper", "section"), article)
    before = [wrap(pick("nav", "div.menu", "div.navbar", "div", "ul.nav"), links(some(short, 3, 9))),
              wrap(pick("header", "div.header", "div.masthead"), lines(some(short, 1, 2), pick("p", "h2", "span"))),
              wrap(pick("div.cookie-notice", "div.alert", "div.banner"), lines(some(short, 1, 2), "p")), advert]
    after = [wrap(pick("aside", "div.sidebar", "div.related", "div.widget"), links(some(short, 2, 8)) + lines(some(prose, 0, 2), "p")),
             wrap(pick("section.comments", "div.comment-list", "ol.comments", "div.replies"),
                  "".join(wrap(pick("div.comment", "li", "div"), lines([t], "p")) for t in some(prose, 1, 6))),
             wrap("form", lines(some(short, 1, 2), "label") + "<input><button>Send</button>"),
             wrap(pick("footer", "div.footer", "div.copyright", "div"), "&copy; " + lines(some(short, 1, 2), pick("p", "span")))]
    shown = lambda pieces: "".join(p for p in pieces if random.random() < 0.6)
    return f"<html><body>{shown(before)}{article}{shown(after)}</body></html>"


def examples(sources: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Features of elements in new layouts of the pages' parts, and whether they hold main text."""
    random = np.random.default_rng(seed)
    named = [(m, o) for m, o in (parts(parse(s)) for s in sources) if m]
    prose = [t for m, _ in named for t in m]
    x, y = [], []
    for main, other in named * LAYOUTS:
        source = layout(main, other, prose, random)
        marked = parse(source)
        holds = np.array([e.tag == "x-main" for e in marked.elements])
        for k in range(len(holds) - 1, 0, -1):
            holds[marked.elements[k].parent] |= holds[k]
        for k, e in enumerate(marked.elements):
            holds[k] |= e.parent >= 0 and marked.elements[e.parent].tag == "x-main"
        bare = parse(re.sub("</?x-main>", "", source))
        x.append(features(bare))
        y.append(holds[[e.tag != "x-main" for e in marked.elements]])
    return (np.concatenate(x), np.concatenate(y)) if x else (np.zeros((0, 0)), np.zeros(0))


def read_trees(model) -> tuple[np.ndarray, ...]:
    """The trees of a boosted model as arrays: feature, threshold, the nodes below, value, and roots."""
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def node(lines: Iterator[str], weight: float) -> int:
        line, k = next(lines), len(feature)
        for column, start in ((feature, 0), (threshold, np.inf), (left, k), (right, k), (value, 0.0)):
            column.append(start)
        if line.startswith("Predict"):
            value[k] = weight * float(line.split(":")[1])
        else:
            _, _, number, _, limit = line.strip("()").split()[:5]
            feature[k], threshold[k] = int(number), float(limit.strip(")"))
            left[k] = node(lines, weight)
            next(lines)  # Else
            right[k] = node(lines, weight)
        return k

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(node(iter([s.strip() for s in tree.toDebugString.splitlines()[1:] if s.strip()]), weight))
    return tuple(map(np.array, (feature, threshold, left, right, value, roots)))


def log_odds(x: np.ndarray, trees: tuple[np.ndarray, ...]) -> np.ndarray:
    feature, threshold, left, right, value, roots = trees
    at = np.repeat(roots[None, :], len(x), axis=0)
    while True:
        below = np.where(np.take_along_axis(x, feature[at], 1) <= threshold[at], left[at], right[at])
        if (below == at).all():
            return 2 * value[at].sum(axis=1)
        at = below


def learn(sample: DataFrame) -> tuple[np.ndarray, ...] | None:
    """Trees learned from a bounded sample of pages; None if no page names its article."""
    x, y = examples([row[0] for row in sample.select("html").collect()])
    if not len(x):
        return None
    rows = sample.sparkSession.createDataFrame(pd.DataFrame({"x": x.astype(float).tolist(), "label": y.astype(float)}))
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(
        rows.select(array_to_vector("x").alias("features"), "label"))
    return read_trees(model)


def page_sample(pages: DataFrame, size: int = SAMPLE) -> DataFrame:
    """About ``size`` pages whose markup names an article, picked by a hash."""
    usable = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    share = size / max(1, usable.count())
    return usable.filter(F.pmod(F.xxhash64("page_id", "html"), F.lit(1_000_000)) < share * 1_000_000)


def extract_text(pages: DataFrame, sample: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (its main text) and n_chars.

    ``sample`` (html) is learned from on the driver and should be bounded. If none of its
    pages names its article, elements are judged by their tags and names alone. Null and
    empty pages have an empty text. Whole pages are read; repeated rows give repeated
    results. Extra columns are ignored.
    """
    trees = pages.sparkSession.sparkContext.broadcast(learn(sample))

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            out: list[str] = []
            for start in range(0, len(sources), 50):
                some = [parse(s) for s in sources[start:start + 50]]
                x = [features(p) for p in some]
                every = np.concatenate(x)
                odds = (log_odds(every, trees.value) if trees.value is not None
                        else np.where(every[:, 13] + every[:, 15] > 0, -1.0, 1.0))
                ends = np.cumsum([len(f) for f in x])
                out += [joined(p, kept(p, o)) for p, o in zip(some, np.split(odds, ends[:-1]))]
            yield pd.Series(out, dtype=object)

    return (pages.select("page_id", "url", F.pandas_udf(texts, "string")("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return extract_text(pages, page_sample(pages))
