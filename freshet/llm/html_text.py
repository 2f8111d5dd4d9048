"""Main text of web pages by the maximum-scoring run of words and tags.

A page becomes a row of tokens, words and tags.  Words score positive, tags
negative, and each by a weight learned from pages whose main part is marked up;
one linear scan (Kadane's) finds the contiguous run with the highest sum.  Where a
page marks its main part, words outside it score negative and tags within it cost
nothing, so that no part of a marked article is lost.  Parts that are never article
text, such as scripts, menus, forms and adverts, each count as one tag and are left
out of the run.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.words import text_function

#: Elements whose contents are markup, not text.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "xmp", "noembed")
#: Elements beside the article.
ASIDE = ("nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head")
#: Elements that never have an end tag.
EMPTY = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param")
#: Elements that stand in a line of text and don't end a block.
INLINE = ("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "nobr", "input")
#: Words in a class or role that name something beside the article.
NAMES = ("ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
         "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "sidebar", "widget", "cookie",
         "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search",
         "comment", "comments", "disqus", "replies", "respond", "share", "sharing", "social", "related", "recommended",
         "pagination", "pager", "toolbar", "masthead", "complementary", "contentinfo", "dialog", "alert", "skip")
#: Words that such a name may have besides, as in "site-nav"; with any other word it names something else.
PLACES = ("site", "page", "main", "top", "bottom", "left", "right", "primary", "secondary", "global", "box", "block", "bar",
          "list", "area", "section", "wrapper", "wrap", "container", "inner", "outer", "item", "items", "slot", "unit", "link",
          "links", "button", "buttons", "icons", "post", "posts", "article", "articles", "stories", "header", "form", "panel",
          "thread", "body", "reader", "user")
#: Elements whose id counts as a name too; that of a heading or section is made from its title.
BOXES = ("div", "ul", "ol", "table")
#: Open elements that a start tag ends, by its name; every other block ends an open paragraph.
ENDS = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
        "tr": ("p", "td", "th", "tr"), "tbody": ("p", "td", "th", "tr", "thead", "tbody")}
#: Marked main parts, the pages with which serve as labelled ones.
MAIN = ("article", "main")
#: Labelled pages that the weights are fitted on, at most.
LABELLED_PAGES = 2_000
#: Tags with weights of their own.
TAGS = (*INLINE, "address", "blockquote", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
        "h3", "h4", "h5", "h6", "header", "hr", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "th",
        "thead", "tr", "ul", "article", "main", *ASIDE)
#: Weights of what no labelled page has, and the bounds of learned ones.
WORD, TAG = 1.0, -0.5
LEAST_WORD, DEAREST_TAG = 0.5, (-2.0, -0.01)
#: What stands for a part that is left out.
GAP = "/beside"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?|<[!?/][^>]*>?|(?P<text>[^<]+|<)",
    re.S,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _beside(name: str, rest: str, within: bool) -> bool:
    """Whether an element stands beside the article by its name, its class, id or role, or because it is hidden."""
    if name in ASIDE or name == "header" and not within:
        return True
    if not rest or name in ("html", "body"):
        return False
    if _HIDDEN.search(rest):
        return True
    for kind, *value in _NAMED.findall(rest):
        if kind.lower() == "id" and (within or name not in BOXES):
            continue
        for given in "".join(value).split():
            words = {w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", given).lower()) if len(w) > 1}
            if name in MAIN:
                if given.lower() in ("comment", "reply"):
                    return True
            elif not words.isdisjoint(NAMES) and words <= {*NAMES, *PLACES}:
                return True
    return False


class _Open:
    """The open elements of a page: blocks, and inline ones that stand beside the article."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.main: list[int] = []  # places of marked main parts
        self.beside: int | None = None  # place of the element beside the article

    def push(self, name: str) -> None:
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)

    def cut(self, size: int) -> None:
        """Close all but the outermost ``size`` elements."""
        while len(self.names) > size:
            self.places[self.names.pop()].pop()
        while self.main and self.main[-1] >= size:
            self.main.pop()
        if self.beside is not None and self.beside >= size:
            self.beside = None

    def start(self, name: str) -> None:
        """Close what the start tag of a block ends without an end tag."""
        size = len(self.names)
        for k in range(size - 1, -1, -1):
            if self.names[k] in ENDS.get(name, ("p",)):
                size = k
            elif self.names[k] not in INLINE:
                break
        self.cut(size)

    def end(self, name: str) -> None:
        """Close an element and all within it; a stray end tag doesn't close a main part."""
        place = self.places.get(name)
        if place and (not self.main or place[-1] >= self.main[-1]):
            self.cut(place[-1])


def _tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Tags and texts of a page: (tag or empty, text, whether in a marked main part, whether beside the article)."""
    at, size, seen, within = 0, len(page), False, _Open()
    while at < size:
        m = _TOKEN.match(page, at)
        at = m.end()
        if m["text"]:
            yield "", m["text"], bool(within.main), within.beside is not None
            continue
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["end"]:
            beside = within.beside is not None
            within.end(name)
            yield "/" + name, "", bool(within.main), beside
            continue
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = closing.end() if closing else size
            continue
        if name not in INLINE:
            within.start(name)
        aside = name not in EMPTY and _beside(name, m["rest"], bool(within.main))
        if name in MAIN and not aside and not seen:
            within.beside = None  # an element that was never closed, or a wrapper, doesn't swallow the article
        inner = within.beside is not None
        if name not in EMPTY and (name not in INLINE or aside or inner and name == within.names[within.beside]):
            if aside and not inner:
                within.beside = len(within.names)
            elif name in MAIN and not inner:
                within.main.append(len(within.names))
                seen = True
            within.push(name)
        yield name, "", bool(within.main), within.beside is not None


def learn_weights(pages: DataFrame, html: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Fit token weights on pages that mark their main part with an ``article`` or ``main`` element.

    At most ``most`` labelled pages are used, those with the lowest hashes.  A
    token's weight is the logarithm of how much more frequent it is within the
    main parts than beside them; words stay positive and tags negative, so a tag
    usual within articles costs next to nothing.  Without labelled pages, and
    for tags that none of them has, fixed weights hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for page in batch.column(0).to_pylist():
                for name, text, main, _ in _tokens(page):
                    if name not in MAIN and not name.startswith("/"):
                        found[name if name in TAGS or not name else "other", main] += 1 if name else len(text.split())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.bool_()),
                 pa.array(list(found.values()), pa.int64())], ["token", "main", "n"]
            )

    labelled = pages.where(F.col(html).rlike(r"(?i)<(article|main)[\s>]")).select(F.col(html).alias("html"))
    # hashes choose the sample, so that only numbers are sorted
    last = labelled.select(F.xxhash64("html").alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    if last is None:
        return {"": WORD}
    counts = labelled.where(F.xxhash64("html") <= last).mapInArrow(count, "token string, main boolean, n bigint")
    main, beside = Counter(), Counter()
    for row in counts.groupBy("token", "main").agg(F.sum("n").alias("n")).collect():
        (main if row["main"] else beside)[row["token"]] += row["n"]
    n, m = sum(main.values()) + 1, sum(beside.values()) + 1
    odds = {t: math.log((main[t] + 1) / n) - math.log((beside[t] + 1) / m) for t in {*main, *beside}}
    return {t: max(LEAST_WORD, w) if not t else min(DEAREST_TAG[1], max(DEAREST_TAG[0], w)) for t, w in odds.items()}


def best_run(scores: list[float]) -> tuple[int, int]:
    """The contiguous run with the highest sum, as (start, end exclusive); the longest one that ends last if several have it."""
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for k, score in enumerate(scores):
        total += score
        if total < 0:
            start, total = k + 1, 0.0
        elif total >= best_sum:
            best, best_sum = (start, k + 1), total
    return best


def scored(page: str, weights: dict[str, float]) -> tuple[list[tuple[str, str]], list[float]]:
    """The tokens of a page, (tag, text), and the score of each; a part beside the article is one token."""
    tokens = list(_tokens(page))
    marked = any(main and text.strip() and not beside for _, text, main, beside in tokens)
    parts: list[tuple[str, str]] = []
    scores: list[float] = []
    for name, text, main, beside in tokens:
        if beside:
            if parts and parts[-1][0] == GAP:
                continue
            name, text = GAP, ""
        text = unescape(text)
        score = 0.0
        if not name:
            score = weights.get("", WORD) * len(text.split()) * (-1 if marked and not main else 1)
        elif marked and main or name in MAIN:
            pass
        elif name == GAP:
            score = TAG
        elif not name.startswith("/"):
            score = weights.get(name, weights.get("other", TAG) if name not in TAGS else TAG)
        parts.append((name, text))
        scores.append(score)
    return parts, scores


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    parts, scores = scored(page, weights)
    start, stop = best_run(scores)
    blocks, line = [], []
    for name, text in parts[start:stop]:
        if not name:
            line.append(text)
        elif name == "br":
            line.append(" ")
        elif name.lstrip("/") not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return "\n".join(x for x in (" ".join(b.split()) for b in blocks) if x)


def main_text(html: str | Column, weights: dict[str, float]) -> Column:
    """The main text of a column of pages.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order, one a line.  Null and
    empty pages, and pages without text, give an empty string.
    """
    return text_function(lambda pages: pa.array([extract(p or "", weights) for p in pages.to_pylist()], pa.string()), "string")(html)
