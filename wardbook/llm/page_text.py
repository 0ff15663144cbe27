"""Main text of web pages, using what the pages of a host have in common.

Each page proposes the container that holds its running text, as a path of
tags and classes in which digits are generalised. The pages of a host vote, and
every page is then read again at the winning path. A page without
it keeps its own proposal.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.tables import stored
from wardbook.llm.url_rules import url_host
from wardbook.sources.tables import read_table

CONTAINERS = frozenset("html body main article section div aside nav header footer form table tbody tr td center "
                       "fieldset dialog figure details".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre address hr th caption figcaption summary".split())
# Elements that never belong to the main text, and words in a class, id or role that say the same.
ASIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies footer header menu modal nav navbar navigation newsletter notice popup promo related "
                        "share sidebar social sponsor sponsored subscribe".split())
# Class names like `with-sidebar` tell what stands beside or inside a container, not what it is.
_LAYOUT = re.compile(r"(?:with|has|no|without)[-_]")
# A deeper container is preferred if it holds this share of the text.
MAIN_SHARE = 0.7

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(title|script|style|template|noscript|svg|math|textarea|select|button|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+[^>]*)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Container:
    label: str  # tag and classes
    parent: int
    tag: str
    aside: bool
    in_article: bool
    size: int = 0  # characters of running text inside, links left out
    speaks: bool = False  # has running text beside its inner containers


@dataclass
class Page:
    containers: list[Container] = field(default_factory=lambda: [Container("", -1, "", False, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)  # container and text


def _enter(page: Page, parent: int, tag: str, attributes: str) -> int:
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    above = page.containers[parent]
    label = ".".join([tag, *sorted(re.sub(r"\d+", "N", c) for c in names.get("class", "").split())])
    said = " ".join(n for value in names.values() for n in value.lower().split() if not _LAYOUT.match(n))
    words = ASIDE_WORDS & set(re.split(r"[^a-z]+", said))
    if above.in_article and tag == "header":
        words -= {"header"}
    aside = (above.aside or tag in ASIDE_TAGS or tag == "header" and not above.in_article
             or tag not in ("html", "body", "article", "main") and bool(words))
    in_article = above.in_article or tag in ("article", "main") or "article" in above.label
    page.containers.append(Container(label, parent, tag, aside, in_article))
    return len(page.containers) - 1


def _closed_by(page: Page, at: int, tag: str) -> int:
    """Where a new cell or row of a table goes: it ends the open cell or row before it."""
    up = at
    while up and page.containers[up].tag not in ("table", tag):
        up = page.containers[up].parent
    return page.containers[up].parent if page.containers[up].tag == tag else at


def path_of(page: Page, container: int) -> str:
    """The labels from the top down to a container, each after a slash."""
    labels = []
    while container:
        labels.append(page.containers[container].label)
        container = page.containers[container].parent
    return "".join(f"/{label}" for label in reversed(labels))


def parse(source: str) -> Page:
    """The containers of a page, and its text blocks in order; unclosed and stray tags are tolerated."""
    page, at, last, links = Page(), 0, 0, 0
    text: list[str] = []
    running = 0

    def flush() -> None:
        nonlocal running
        block = " ".join("".join(text).split())
        if block:
            page.blocks.append((at, block))
            page.containers[at].size += running
            page.containers[at].speaks |= 2 * running > len(block)
        text.clear()
        running = 0

    def say(raw: str) -> None:
        nonlocal running
        if raw:
            said = html.unescape(raw) if "&" in raw else raw
            text.append(said)
            running += 0 if links else len(said.strip())

    for m in _TOKEN.finditer(source):
        say(source[last : m.start()])
        last = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            text.append("\n")
        elif tag in BLOCKS:
            flush()
            links = 0
        elif tag in CONTAINERS:
            flush()
            links = 0
            if not m[2]:
                at = _enter(page, _closed_by(page, at, tag) if tag in ("td", "tr") else at, tag, m[4])
                continue
            up = at
            while up and page.containers[up].tag != tag:
                up = page.containers[up].parent
            at = page.containers[up].parent if up else at
    say(source[last:])
    flush()
    for c in reversed(page.containers[1:]):
        if not c.aside:
            page.containers[c.parent].size += c.size
    return page


def main_container(page: Page) -> int:
    """The container of the page's article.

    The way leads down while one child holds MAIN_SHARE of the running text. It
    ends at an article or main element, and at a container with running text
    of its own: what stands beside the child there belongs to the article.
    """
    heaviest = [0] * len(page.containers)  # the child with the most running text, the first of equal ones
    for i, c in enumerate(page.containers[1:], 1):
        if not c.aside and (not heaviest[c.parent] or c.size > page.containers[heaviest[c.parent]].size):
            heaviest[c.parent] = i
    best = 0
    while page.containers[best].tag not in ("article", "main") and not page.containers[best].speaks:
        inner = heaviest[best]
        if not inner or page.containers[inner].size < max(1, MAIN_SHARE * page.containers[best].size):
            break
        best = inner
    return best


def text_at(page: Page, path: str | None) -> str:
    """The blocks inside the containers at the path, or inside the page's own main container if they hold none."""

    def inside(chosen: set[int]) -> str:
        held = [False] * len(page.containers)
        for i, c in enumerate(page.containers):
            held[i] = not c.aside and (i in chosen or c.parent >= 0 and held[c.parent])
        return "\n\n".join(block for at, block in page.blocks if held[at])

    labels = (path or "").split("/")
    depth = [0] * len(page.containers)  # how many labels of the path lead to a container; -1 if it lies off the path
    for i, c in enumerate(page.containers[1:], 1):
        level = depth[c.parent] + 1
        depth[i] = level if 0 < level < len(labels) and labels[level] == c.label else -1
    voted = {i for i, level in enumerate(depth) if level == len(labels) - 1} if path else set()
    return inside(voted) or inside({main_container(page)})


@F.arrow_udf(T.StringType())
def main_path(pages: pa.Array) -> pa.Array:
    """The path of each page's own main container; null if the page has no running text."""
    found = []
    for source in pages:
        page = parse(source.as_py() or "")
        found.append(path_of(page, main_container(page)) if page.containers[0].size else None)
    return pa.array(found, pa.string())


@F.arrow_udf(T.StringType())
def text_by_path(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([text_at(parse(s.as_py() or ""), p.as_py()) for s, p in zip(pages, paths, strict=True)], pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text and n_chars.

    White space inside a block becomes one space, and blocks are joined by an
    empty line. A null or empty page has an empty text. Pages without a host
    take no part in a vote; of paths with equal votes the last in order wins.
    """
    pages = pages.select("page_id", "url", "html", F.nullif(url_host("url"), F.lit("")).alias("host"))
    votes = pages.where("host is not null").select("host", main_path("html").alias("path")).where("path is not null")
    counts = votes.groupBy("host", "path").count()
    winners = stored(counts.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path")), "host_paths")
    texts = pages.join(winners, "host", "left").select("page_id", "url", text_by_path("html", "path").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(read_table(spark, root, "pages"))
