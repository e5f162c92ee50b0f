"""Main text of web pages, without the templates of their sites.

Every site repeats its own menus, footers and adverts. One pass hashes the subtree of each
element; Spark counts on how many different pages of a host each subtree occurs, and those
on many pages are deleted before the text is taken. Inside an article, only what stands in most
of the host's articles goes (share boxes, notices, with or without paragraphs); a list or table
that some articles share is theirs. Copies of an article count once, so that it is not taken for
a template itself.

What a page marks as a menu, form, advert and so on goes too, so hosts with few pages come
out clean as well. A mere word in a name never hides an article or its prose.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize

#: A subtree on so many different pages of a host belongs to the site's template.
TEMPLATE_PAGES = 10
#: Inside articles it must also stand in at least this share of the host's different articles.
TEMPLATE_SHARE = 0.5

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style noscript template textarea iframe title svg".split())
#: Elements that run on in the line; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end where the next of their kind begins.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(["article", "main"])
#: Paragraphs and headings are content, however often a host repeats them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre html body".split())
#: Elements, and words in class, id and role, that mark what is not main text.
ASIDE_TAGS = RAW | frozenset("head nav footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer form "
    "masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Names made of these, and of words for layout or readers, are given to what is no part of an
#: article even where it has paragraphs or articles of its own.
APART_WORDS = ASIDE_WORDS - frozenset("complementary contentinfo dialog footer form menu nav navbar navigation search".split())
LAYOUT_WORDS = frozenset(
    "area articles body box container content customer inner item list posts reader readers section user users "
    "visitor wrap wrapper".split()
)


class Aside(IntEnum):
    """How surely an element is no main text."""

    NO = 0
    HINT = 1  # a word in a name, as in "no-sidebar" or "related-work"; content outweighs it
    NAME = 2  # a whole name, as in "comments" or "related-posts"
    TAG = 3


@dataclass
class _Element:
    tag: str
    attributes: str
    start: int  # its first piece of text
    in_main: bool
    aside: Aside
    parts: list[bytes] = field(default_factory=list)
    holds_main: bool = False
    holds_prose: bool = False


@dataclass
class Subtree:
    """An element after its end: which pieces of text it spans, and its content's digest."""

    tag: str
    start: int
    end: int
    digest: int
    in_main: bool
    holds_main: bool  # or is it
    holds_prose: bool  # or is it
    aside: Aside


def _aside(tag: str, attributes: str, in_main: bool) -> Aside:
    if tag in ASIDE_TAGS or (tag == "header" and not in_main):
        return Aside.TAG
    found = Aside.NO
    if tag in ("html", "body") or not attributes:
        return found
    for match in _ATTRIBUTE.finditer(attributes):
        for name in (match[2] or match[3] or match[4] or "").lower().split():
            words = [word for word in re.split(r"[^a-z]+", name) if word]
            if ASIDE_WORDS.isdisjoint(words):
                continue
            found = max(found, Aside.HINT)
            # A paragraph or heading of an article may be called a notice and yet be part of it.
            if APART_WORDS | LAYOUT_WORDS >= {*words} and not (in_main and tag in PROSE):
                found = Aside.NAME
    return found


def parse(html: str) -> tuple[list[str | None], list[Subtree]]:
    """The pieces of text of a page in order (None: a new block) and its elements."""
    pieces: list[str | None] = []
    closed: list[Subtree] = []
    stack = [_Element("", "", 0, in_main=False, aside=Aside.NO)]

    def add_text(text: str) -> None:
        if text:
            pieces.append(unescape(text))
            stack[-1].parts.append(text.encode("utf-8", "replace"))

    def close() -> None:
        element = stack.pop()
        if element.tag not in INLINE:
            pieces.append(None)
        content = b"\0".join([element.tag.encode(), element.attributes.encode("utf-8", "replace"), *element.parts])
        digest = blake2b(content, digest_size=8).digest()
        holds_main = element.holds_main or element.tag in MAIN
        stack[-1].parts.append(digest)
        stack[-1].holds_main |= holds_main
        holds_prose = element.holds_prose or element.tag in PROSE
        stack[-1].holds_prose |= holds_prose
        closed.append(
            Subtree(
                element.tag, element.start, len(pieces), int.from_bytes(digest, "little", signed=True),
                element.in_main, holds_main, holds_prose, element.aside,
            )
        )

    place = 0
    while found := _MARKUP.search(html, place):
        add_text(html[place : found.start()])
        place = found.end()
        if found["tag"] is None:
            continue
        tag, attributes = found["tag"].lower(), found["attributes"]
        if found["end"]:
            if any(element.tag == tag for element in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in VOID:
            pieces.append(" " if tag in INLINE else None)
            continue
        if tag == "body":
            while any(element.tag == "head" for element in stack):
                close()
        elif tag in OPEN_ENDED:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag not in INLINE:
                    break
        if tag not in INLINE:
            pieces.append(None)
        in_main = stack[-1].in_main or tag in MAIN
        aside = _aside(tag, attributes, in_main)
        stack.append(_Element(tag, attributes, len(pieces), in_main, aside))
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, place)
            stack[-1].parts.append(html[place : end.start() if end else None].encode("utf-8", "replace"))
            place = end.end() if end else len(html)
            close()
        elif attributes.endswith("/") and tag in RAW:
            close()
    add_text(html[place:])
    while len(stack) > 1:
        close()
    return pieces, closed


def main_text(html: str | None, template: Collection[int] = ()) -> str:
    """The text of the article (or of the page, if it marks none), one line for each block.

    ``template`` has the keys of subtrees to delete. White space within a block becomes
    one blank.
    """
    pieces, subtrees = parse(html or "")
    text, scoped = _shown_text(pieces, subtrees, template, Aside.NAME)
    if not (scoped and text) and any(s.tag in MAIN for s in subtrees):
        # All articles, or all parts of one, are set apart by a name; they may be the page's own all the same.
        text = max(text, _shown_text(pieces, subtrees, template, Aside.TAG)[0], key=len)
    return text


def _shown_text(
    pieces: list[str | None], subtrees: list[Subtree], template: Collection[int], least: Aside
) -> tuple[str, bool]:
    """The text without what is aside, and whether an article is left.

    What is aside by less than ``least`` stays if it is or holds an article, or if it has
    headings or paragraphs within one.
    """
    shown = [True] * len(pieces)
    for subtree in subtrees:
        content = subtree.holds_main or (subtree.in_main and subtree.holds_prose)
        aside = subtree.aside >= least or (subtree.aside and not content)
        if aside or (_template_key(subtree) in template and _may_be_template(subtree)):
            shown[subtree.start : subtree.end] = [False] * (subtree.end - subtree.start)
    scopes = [s for s in subtrees if s.tag in MAIN and shown[s.end - 1]]  # its own last piece
    if scopes:
        inside = [False] * len(pieces)
        for scope in scopes:
            inside[scope.start : scope.end] = shown[scope.start : scope.end]
        shown = inside
    blocks, block = [], []
    for piece, kept in zip([*pieces, None], [*shown, True]):
        if piece is not None:
            if kept:
                block.append(piece)
        elif block:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
    return "\n".join(blocks), bool(scopes)


def _may_be_template(subtree: Subtree) -> bool:
    """Regions of a page; paragraphs, list items, table cells and inline elements go with theirs."""
    part = subtree.tag in PROSE or subtree.tag in OPEN_ENDED or subtree.tag in INLINE
    return not (subtree.holds_main or part)


def _template_key(subtree: Subtree) -> int:
    """A subtree inside an article is counted apart from the same one elsewhere."""
    return ~subtree.digest if subtree.in_main else subtree.digest


def _template_candidates(html: str, page: int) -> set[tuple[int | None, int, bool]]:
    """(key, place, inside) of each subtree that may be template: its place is the page, or the
    digest of the outermost article that it is inside of. Each such article is listed with the
    key None."""
    found, article = set(), None
    for subtree in reversed(parse(html)[1]):  # parents come before their children
        if subtree.tag in MAIN and (article is None or subtree.start < article.start):
            article = subtree
            found.add((None, article.digest, True))
        if _may_be_template(subtree):
            place = article.digest if subtree.in_main else page
            found.add((_template_key(subtree), place, subtree.in_main))
    return found


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, (page, html) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            candidates = _template_candidates(html or "", page)
            rows += [row] * len(candidates)
            found += candidates
        keys, places, inside = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                *(c.take(pa.array(rows, pa.int64())) for c in batch.columns[:2]),
                pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(inside, pa.bool_()),
            ],
            names=["host", "page", "subtree", "place", "inside"],
        )


def main_texts(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    url_col: str = "url",
    html_col: str = "html",
    template_pages: int = TEMPLATE_PAGES,
    template_share: float = TEMPLATE_SHARE,
) -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` (code points) for each row of ``pages``.

    A part of a site's pages that stands on ``template_pages`` of them is template; inside
    articles it must also stand in the share ``template_share`` of the site's articles. Pages with
    equal html, and equal articles, count once. Null or empty html gives an empty text; pages
    without a readable host share one. Repeated rows are kept, and columns not named are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    keyed = pages.select(
        *(F.col(name).alias(f"_{k}") for k, name in enumerate(keep)),
        F.xxhash64(host).alias("host"), F.xxhash64(host, html_col).alias("page"),
        F.col(html_col).alias("html"),
    )  # if two pages ever share a number, each is merely offered the other's template too
    subtrees = materialize(
        keyed.select("host", "page", "html").mapInArrow(_subtrees, "host long, page long, subtree long, place long, inside boolean")
    )
    distinct = subtrees.distinct()
    places = distinct.groupBy("host", "subtree", "inside").agg(F.count_distinct("place").alias("n"))
    articles = places.where("subtree IS NULL").select("host", F.col("n").alias("articles"))
    template = (
        places.where("subtree IS NOT NULL").where(F.col("n") >= template_pages).join(articles, "host", "left")
        .where(~F.col("inside") | (F.col("n") >= template_share * F.col("articles")))
        .select("host", "subtree")
    )
    by_page = (
        distinct.join(template, ["host", "subtree"])
        .groupBy("page").agg(F.collect_set("subtree").alias("template"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), frozenset(template.as_py() or ()))
                for html, template in zip(batch.column(len(keep)), batch.column(len(keep) + 1))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keep, "text", "n_chars"],
            )

    kinds = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)
    return (
        keyed.join(by_page, "page", "left")
        .select(*(f"_{k}" for k in range(len(keep))), "html", "template")
        .mapInArrow(extract, f"{kinds}, text string, n_chars long")
    )
