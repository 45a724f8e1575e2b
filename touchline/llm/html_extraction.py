"""Main text of web pages by the text ratios of their tag paths.

Every piece of text belongs to a path of tags from the root. Article text
shares paths that hold long, punctuated text, while menus, adverts and footers
sit on paths of short, plain fragments. Text length and punctuation are summed
per path, smoothed over the paths of the same container, fused, and compared
with the best path of the page. The paths that pass select the elements that hold
the article, and all text in these is kept: lists, tables and captions too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table

#: Share of the best path's score that a path needs.
THRESHOLD = 0.1
#: Attributes up to the end of a tag; a quote that never closes counts as a letter.
_ATTRIBUTES = r"(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)"
_MARKUP = re.compile(
    r"<!--.*?(?P<comment_end>-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b{_ATTRIBUTES}>.*?(?P<raw_end></(?P=raw)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
_APART = set("head nav footer aside button select option menu dialog fieldset object audio video canvas".split())
#: Words in class, id or role that mark such parts in other elements.
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo|promotion|related|replies|search|share|sharing|sidebar|social|sponsored?|subscribe|toolbar|widget)(?:$|[\s_-]|\d)",
    re.I,
)
#: Names that tell what else is on the page, as in "page has-sidebar".
_MENTIONS = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.I)
#: Names of parts whose articles are not the page's own.
_OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|comments?|promo|promotion|related|replies|sidebar|sponsored?|widget)(?:$|[\s_-]|\d)", re.I)
#: How far an element is left out: not at all, until an article or <main> begins, until <main> begins, or with all it holds.
SHOWN, WRAPPED, OTHERS, APART = range(4)
#: An open element of the first kind ends when one of the second begins.
_ENDED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
_CONTAINERS = ("article", "main")
#: Elements that hold whole pages.
_PAGE = ("html", "body", "form")
#: Elements that hold other blocks even where text stands right in them.
_AREAS = ("div", "section", "td")
_POINTS = re.compile(r"[.,;:!?…。、，]")


class Element(NamedTuple):
    """An open element: its tag, how far it is left out, the place of the form around it or 0, and its own place."""

    tag: str
    left_out: int
    form: int
    place: int


class Block(NamedTuple):
    """A piece of text with the tags around it, the place of the form around it or 0, and the places of the tags."""

    path: tuple[str, ...]
    text: str
    form: int
    places: tuple[int, ...]


def _left_out(tag: str, attributes: str, path: list[Element], every_article: bool) -> int:
    outer = path[-1].left_out if path else SHOWN
    if tag == "main" or tag == "article" and every_article:
        return APART if outer == APART else SHOWN
    if tag == "article":
        return SHOWN if outer == WRAPPED else outer
    if outer == APART or tag in _APART or tag == "header" and not any(e.tag in _CONTAINERS for e in path):
        return APART
    if tag in ("html", "body", "header") or not attributes:
        return outer
    if _HIDDEN.search(attributes):
        return APART
    for kind, *values in _NAMES.findall(attributes):
        names = _MENTIONS.sub("", "".join(values))
        if _APART_NAMES.search(names):
            outer = max(outer, APART if kind.lower() in ("role", "aria-label") else OTHERS if _OTHERS_NAMES.search(names) else WRAPPED)
    return outer


def text_blocks(page: str, every_article: bool = False) -> list[Block]:
    """The blocks of text outside menus, adverts and the like, in page order.

    An article or <main> counts although a form or an element named like such a
    part lies around it. Articles among comments, adverts or related pages do so
    only with `every_article`. A form counts if it holds most of the text.
    """
    path: list[Element] = []
    blocks: list[Block] = []
    pending: list[str] = []
    where: list[Element] = []
    blank = True

    def close() -> None:
        nonlocal blank
        text = " ".join(html.unescape("".join(pending)).split())
        if text:
            blocks.append(Block(tuple(e.tag for e in where), text, where[-1].form if where else 0, tuple(e.place for e in where)))
        pending.clear()
        blank = True

    def read(text: str) -> None:
        nonlocal where, blank
        if text and not (path and path[-1].left_out):
            if blank:
                where = [e for e in path if e.tag not in _INLINE]
            blank = blank and text.isspace()
            pending.append(text)

    at, last = 0, page.rfind(">") + 1  # no tag begins after the last one has ended
    page = page[:last] + page[last:].partition("<!--")[0]
    for m in _MARKUP.finditer(page, 0, last):
        read(page[at : m.start()])
        at = m.end()
        if "" in (m["comment_end"], m["raw_end"]):  # never closed: it hides the rest of the page
            at = len(page)
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            read(" ")
            continue
        if tag not in _INLINE:
            close()
        if m["closing"]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
        elif tag not in _VOID:
            if tag not in _INLINE:
                for i in range(len(path) - 1, -1, -1):
                    if tag in _ENDED_BY.get(path[i].tag, ()):
                        del path[i:]
                        break
                    if path[i].tag not in _INLINE:
                        break
            if not m["attributes"].rstrip().endswith("/"):
                form = at if tag == "form" else 0 if tag in _CONTAINERS or not path else path[-1].form
                path.append(Element(tag, _left_out(tag, m["attributes"], path, every_article), form, at))
    read(page[at:])
    close()
    held: dict[int, int] = defaultdict(int)
    for block in blocks:
        held[block.form] += len(block.text)
    return [b for b in blocks if not b.form or 2 * held[b.form] > sum(held.values())]


def _in_article(blocks: list[Block], good: list[bool]) -> list[bool]:
    """Which blocks are in the article, given those that surely are.

    The article is all that the outermost <article>, or else <main>, around a
    sure block holds. On pages without either it is what the elements right
    around sure blocks hold, and the smallest one with more than half of their
    text. Where only the page is around them, it reaches from the first of them
    to the last.
    """
    chosen: set[int] = set()
    loose: list[int] = []
    held: dict[int, int] = defaultdict(int)
    for i, (block, is_good) in enumerate(zip(blocks, good)):
        if not is_good:
            continue
        container = next((block.path.index(t) for t in _CONTAINERS if t in block.path), None)
        if container is not None:
            chosen.add(block.places[container])
            continue
        outer = block.path if block.path and block.path[-1] in _AREAS else block.path[:-1]
        around = [place for tag, place in zip(outer, block.places) if tag not in _PAGE]
        chosen.update(around[-1:])
        loose += [] if around else [i]
        for place in around:
            held[place] += len(block.text)
    most = [place for place, n in held.items() if 2 * n > sum(len(b.text) for b, g in zip(blocks, good) if g)]
    chosen.update([max(most)] if most else [])
    return [g or not chosen.isdisjoint(b.places) or bool(loose) and loose[0] < i < loose[-1] for i, (b, g) in enumerate(zip(blocks, good))]


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty for null, and for pages without text."""
    blocks = text_blocks(page or "")
    within = [b for b in blocks if any(t in _CONTAINERS for t in b.path)]
    if not within and not any(_POINTS.search(b.text) for b in blocks):
        within = [b for b in text_blocks(page or "", every_article=True) if any(t in _CONTAINERS for t in b.path)]
    blocks = within or blocks
    length, points, number = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, *_ in blocks:
        for part in {path, path[:-1]}:
            length[part] += len(text)
            points[part] += len(_POINTS.findall(text))
            number[part] += 1

    def ratio(part: tuple[str, ...]) -> float:
        return length[part] / number[part] * (1 + points[part] / number[part])

    scores = {path: (ratio(path) + ratio(path[:-1])) / 2 for path in {b.path for b in blocks}}
    least = THRESHOLD * max(scores.values(), default=0)
    inside = _in_article(blocks, [scores[b.path] >= least for b in blocks])
    return " ".join(b.text for b, is_inside in zip(blocks, inside) if is_inside)


def extract_text(page: Column) -> Column:
    """Main text of a column of HTML."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under `root`."""
    pages = table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
