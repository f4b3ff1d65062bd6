"""Main text of web pages, from containers that the pages of a host agree on.

Every page is read into blocks of text, each with the path of elements around it. A page then
scores its containers: the best holds most of the page's running text and little else. Scores are
added up per host over generalised paths (tags and classes without digits), and each page's text
is taken from its host's winning path. A page that has most of its running text elsewhere uses its
own best container.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out wherever they stand, by their element or by the words in their class, id or
role. Such words don't count on an element that holds the article itself, as in "right-sidebar" on
a wrapper around the page. If other words stand beside them, as in "category-social" or
"related-work", they don't count either on an element with much running text. Null and blank pages have an empty text; pages whose address has no host
are a host of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.staging import staged

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*)>"
    r"|<[!?][^<>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that never hold the article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "header"}
# Words in a class, id or role that mark what surrounds an article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner",
    "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe",
    "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer",
    "header", "masthead", "comment", "comments", "respond", "disqus", "share", "social", "related",
    "complementary", "search", "login", "signup",
}
# Those that also name a page's layout, so that a wrapper around its text may have them.
LAYOUT_WORDS = {"sidebar", "menu", "nav", "navbar", "navigation", "footer", "header", "masthead"}
# With these beside it, a word of an aside still names the element: "share-buttons", "site-header".
BESIDE_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global",
    "group", "icons", "inner", "left", "link", "links", "list", "main", "media", "page", "panel",
    "posts", "primary", "reader", "right", "section", "site", "slot", "top", "widget", "wrap",
    "wrapper",
}
# The header of one of these is that of the article.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
LONG_TEXT = 200
"""Characters of running text that a named element must have to count as part of an article."""
DEEPEST = 300
"""Paths and names are not told apart below this depth, as in browsers that stop nesting."""
# Classes such as "no-sidebar" speak of the page, not of the element.
ABOUT_PAGE = re.compile(r"^(?:has|no|with|without|is)[-_]", re.I)
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
    "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark", "meta", "link", "q", "rp",
    "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
CONTAINERS = {"body", "div", "section", "article", "main", "td", "center"}
# What an opening tag ends if it is still open, as browsers read it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}


class Element(NamedTuple):
    """An open element: its tag, the container path it lies in, and what it means for text.

    ``marked`` and ``article`` number the innermost element around it, or itself, whose names speak
    of an aside, and the outermost article; 0 is none.
    """

    tag: str
    path: str
    aside: bool
    link: bool
    marked: int
    article: int


class Marked(NamedTuple):
    """An element whose names speak of an aside: the numbers of all such elements around it and its
    own, whether they only speak of layout, the article around it, and whether its names may speak of
    something else."""

    chain: tuple[int, ...]
    layout: bool
    article: int
    vague: bool


class Block(NamedTuple):
    """A block's text with its container path; ``linked`` counts its characters in links."""

    path: str
    aside: bool
    text: str
    linked: int


def _aside_words(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """An element's class, the words in its names that speak of an aside, and whether they all stand
    beside words that may change their meaning."""
    names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(attributes)} \
        if attributes and tag not in INLINE | {"p"} or "class" in attributes else {}
    if not names or tag in ("html", "body", "h1"):
        return names.get("class", ""), set(), False
    found: set[str] = set()
    vague = True
    for name in " ".join(names.values()).split():
        if ABOUT_PAGE.match(name):
            continue
        words = {w.lower() for w in WORDS.findall(name)}
        aside = words & ASIDE_WORDS
        if words & ARTICLE_WORDS:
            aside -= {"header"}
        if aside:
            found |= aside
            vague = vague and not words <= ASIDE_WORDS | BESIDE_WORDS | ARTICLE_WORDS
    return names.get("class", ""), found, vague


def _true_asides(blocks: list[tuple[Block, int, int]], marked: list[Marked],
                 articles: list[int]) -> set[int]:
    """The marked elements that are asides: not those around the longest article or main element,
    nor those named after a layout with most of the running text. If there is an article elsewhere,
    most is nine tenths, as a sidebar can be longer than a short article. Adverts, comments and the
    like are decided first, and are the page's text only if there is no other. Elements with vague
    names are no asides if they have most of the text, or a long one within the article."""
    asides: set[int] = set()
    for layout in (False, True):
        held, sizes, total = [0] * len(marked), [0] * len(articles), 0
        for block, mark, article in blocks:
            if not block.aside and asides.isdisjoint(marked[mark].chain):
                good = max(0, len(block.text) - block.linked)
                total += good
                sizes[article] += good
                for m in marked[mark].chain:
                    held[m] += good
        longest = max(range(1, len(articles)), key=sizes.__getitem__, default=0)
        around = marked[articles[longest]].chain
        for m in range(1, len(marked)):
            if marked[m].layout == layout and m not in around:
                inside = marked[m].article == longest
                most = held[m] > (0.5 if inside else 0.9) * total
                if marked[m].vague and not most:
                    most = held[m] > 0.5 * total or inside and longest > 0 and held[m] > LONG_TEXT
                if not (most if layout or marked[m].vague else held[m] == total > 0):
                    asides.add(m)
    return asides


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; references are decoded and white space is single."""
    stack = [Element("", "", False, False, 0, 0)]
    blocks: list[tuple[Block, int, int]] = []
    marked, articles_in = [Marked((), False, 0, False)], [0]
    standing: dict[str, int] = defaultdict(int)
    pieces: list[str] = []
    linked = at = articles = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            top = stack[-1]
            blocks.append((Block(top.path, top.aside, text, linked), top.marked, top.article))
        pieces.clear()
        linked = 0

    def opened(tag: str, attributes: str) -> Element:
        outer = stack[-1]
        aside = outer.aside or tag in ASIDE and not (tag == "header" and articles > 0)
        classes, found, vague = _aside_words(tag, attributes) if len(stack) < DEEPEST \
            else ("", set(), False)
        mark, article, path = outer.marked, outer.article, outer.path
        if tag in ("article", "main"):
            if not (aside or article or found):
                article = len(articles_in)
                articles_in.append(mark)
        elif not aside and (found - {"header"} or found and not articles):
            mark = len(marked)
            marked.append(Marked((*marked[outer.marked].chain, mark), found <= LAYOUT_WORDS,
                                 article, vague))
        if tag in CONTAINERS and len(stack) < DEEPEST:
            classes = ".".join(sorted(re.sub(r"\d+", "", classes).split()))
            path = f"{path}/{tag}.{classes}" if classes else f"{path}/{tag}"
        return Element(tag, path, aside, outer.link or tag == "a", mark, article)

    def close(depth: int) -> None:
        nonlocal articles
        for e in stack[depth:]:
            articles -= e.tag in ("article", "main")
            standing[e.tag] -= 1
        del stack[depth:]

    for found in MARKUP.finditer(html):
        if found.start() > at:
            pieces.append(html[at:found.start()])
            linked += stack[-1].link * (found.start() - at)
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1) if standing[tag] else ():
                if stack[depth].tag == tag:
                    this, inner, outer = stack[depth], stack[-1], stack[depth - 1]
                    if (this.aside, this.marked, this.path) != (inner.aside, inner.marked, inner.path) \
                            or (this.aside, this.marked) != (outer.aside, outer.marked):
                        end_block()
                    close(depth)
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, and an item the one before it.
            ends = ENDS.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS | ASIDE | {"ul", "ol", "dl", "table"}:
                    break
        if tag in EMPTY or found[4].endswith("/") and tag in ("path", "g"):
            continue
        inner = opened(tag, found[4])
        if (inner.aside, inner.marked) != (stack[-1].aside, stack[-1].marked):
            end_block()
        articles += tag in ("article", "main")
        standing[tag] += 1
        stack.append(inner)
    pieces.append(html[at:])
    end_block()
    asides = _true_asides(blocks, marked, articles_in) if len(marked) > 1 else set()
    return [block._replace(aside=True) if not asides.isdisjoint(marked[mark].chain) else block
            for block, mark, _ in blocks]


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """Each container's share of the page's running text, squared, times the part of its own text
    that is running text; asides count for neither. Containers with less than half of the running
    text are left out, and so are those around one that scores as well: else what all templates
    share, such as the body, would win for a host with several."""
    running: dict[str, float] = defaultdict(float)
    everything: dict[str, float] = defaultdict(float)
    for block in blocks:
        if block.aside:
            continue
        size = len(block.text)
        good = max(0, size - block.linked)
        end = len(block.path)
        while end > 0:
            running[block.path[:end]] += good
            everything[block.path[:end]] += size
            end = block.path.rfind("/", 0, end)
    total = max(running.values(), default=0)
    scores: dict[str, float] = {}
    # Each of these holds most of the text, so they lie within each other.
    for path in sorted((p for p, good in running.items() if good > 0.5 * total), key=len,
                       reverse=True):
        score = (running[path] / total) ** 2 * running[path] / everything[path]
        if score > max(scores.values(), default=0):
            scores[path] = score
    return scores


def text_within(blocks: list[Block], path: str | None) -> str:
    """The article's blocks inside the host's container path, if that holds most of the page's
    running text. Otherwise they come from the page's own best container, together with what
    running text the host's path has: it may be a short article among longer notes."""
    blocks = [b for b in blocks if not b.aside]

    def within(path: str) -> list[bool]:
        return [b.path == path or b.path.startswith(path + "/") for b in blocks]

    def running(chosen: list[bool]) -> int:
        return sum(max(0, len(b.text) - b.linked) for b, c in zip(blocks, chosen) if c)

    chosen = within(path) if path else [False] * len(blocks)
    found = running(chosen)
    if not any(chosen) or 2 * found < running([True] * len(blocks)):
        scores = container_scores(blocks)
        own = within(max(scores, key=lambda p: (scores[p], len(p), p), default=""))
        links = 2 * found < sum(len(b.text) for b, c in zip(blocks, chosen) if c)
        chosen = own if links else [a or b for a, b in zip(own, chosen)]
    return "\n".join(b.text for b, c in zip(blocks, chosen) if c)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 text_col: str = "text") -> DataFrame:
    """Add the main text of every page; a column that has the name already is replaced."""
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1),
                              F.lit("")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                for path, vote in container_scores(read_blocks(html.as_py() or "")).items():
                    votes[name, path] += vote
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array(votes.values(), pa.float64())], ["host", "path", "vote"])

    votes = pages.select(host.alias("host"), F.col(html_col).alias("html")).mapInArrow(
        score, "host string, path string, vote double")
    # Rounded, so that the order of adding up can't decide between equals.
    totals = votes.groupBy("host", "path").agg(F.round(F.sum("vote"), 6).alias("vote"))
    winners = staged(totals.groupBy(F.col("host").alias("_host")).agg(
        F.max(F.struct("vote", F.length("path"), "path"))["path"].alias("_path")), "page-paths")

    @F.arrow_udf("string")
    def text(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([text_within(read_blocks(h.as_py() or ""), p)
                         for h, p in zip(html, path.to_pylist())], pa.string())

    kept = [c for c in pages.columns if c != text_col]
    return pages.join(winners, host == F.col("_host"), "left").select(
        *kept, text(F.col(html_col), F.col("_path")).alias(text_col))
