"""Main text of web pages, cleaned with a site style tree.

The pages of a host are merged into one tree: elements with the same path of
tags, classes and ids are one node.  A node matters if its pages differ: in the
sequence of its children (presentation) and in the texts below it (content),
both measured as entropy.  Branches that say the same on most pages of a host
are removed, but never text of an article.  What tags and class names tell plainly
(menus, forms, comments, an article element) needs no statistics and holds for hosts
with few pages too; they tell nothing about an element that holds the article itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr input source track area".split()
)
VOID = frozenset("base col embed hr link meta param".split())
#: What a new element ends if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOISE_TAGS = frozenset("head nav footer aside menu dialog".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
#: What authors call the element round an article, where they don't use its tag.
ARTICLE_NAMES = frozenset("article entry post story".split())
#: Tables of low branches are dealt out with the pages of their host, which may hold most of all pages.
SPLITS = 32
#: Different pages from which on the shapes of a branch are taken to be all known.
SHAPE_PAGES = 500


class Element(NamedTuple):
    """``noise`` is certain; each of ``doubts`` may be an element that only looks like noise."""

    tag: str
    path: str
    noise: bool
    doubts: frozenset[int]
    main: bool
    article: bool


class Block(NamedTuple):
    """A piece of text, the path of the elements around it, and if it lies in an article."""

    text: str
    path: str
    main: bool


ROOT = Element("", "", False, frozenset(), False, False)


def _open(parent: Element, tag: str, attributes: str, number: int) -> Element:
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = {w.lower() for value in given.values() for w in WORDS.findall(value)}
    main = tag in MAIN_TAGS or given.get("role") == "main"
    # The head of a page is noise, the head of an article holds its title.
    head = not (parent.article or parent.main) and (tag == "header" or "header" in names)
    named_noise = tag == "form" or not names.isdisjoint(NOISE_NAMES)
    doubtful = not main and tag not in ("html", "body") and (head or named_noise)
    doubts = parent.doubts | {number} if doubtful else parent.doubts
    named = main or tag not in ("html", "body") and not names.isdisjoint(ARTICLE_NAMES)
    article = parent.article or named and not (head or named_noise)
    label = ".".join([tag, *sorted(given.get("class", "").split()), *([f"#{given['id']}"] if given.get("id") else [])])
    return Element(tag, f"{parent.path}/{label}", parent.noise or tag in NOISE_TAGS, doubts, parent.main or main, article)


def blocks(page: str | None) -> list[Block]:
    """The page's blocks of text in order, without those in plain noise.

    If the article, or else the first headline, lies only in elements that look like
    noise, the page is inside them, and they are none.
    """
    found: list[tuple[Block, frozenset[int]]] = []
    holders: dict[bool, list[frozenset[int]]] = {True: [], False: []}
    stack, count = [ROOT], 0
    pieces: list[str] = []

    def end_block() -> None:
        if pieces and not stack[-1].noise and (text := " ".join("".join(pieces).split())):
            found.append((Block(text, stack[-1].path, stack[-1].main), stack[-1].doubts))
        pieces.clear()

    page, at = page or "", 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag == "br":
            pieces.append(" ")
        if tag in INLINE or tag == "br":
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            while stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
                stack.pop()
            count += 1
            stack.append(_open(stack[-1], tag, token[4], count))
            if not stack[-1].noise and (tag == "h1" or stack[-1].article and not stack[-2].article):
                holders[stack[-1].article].append(stack[-1].doubts)
    pieces.append(html.unescape(page[at:]))
    end_block()
    around = holders[True] or holders[False]
    cleared = around[0] if around and all(around) else frozenset()
    return [block for block, doubts in found if doubts <= cleared]


def main_text(page: str | None, low: frozenset[str] | set[str] = frozenset()) -> str:
    """The blocks of the article, or of the whole page if it has none, outside ``low`` branches."""
    found = blocks(page)
    if any(b.main for b in found):
        found = [b for b in found if b.main]
    if low:
        found = [b for b in found if not any(b.path.startswith(p) and b.path[len(p) : len(p) + 1] in ("", "/") for p in low)]
    return "\n".join(b.text for b in found)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def tree_rows(host: str, page: str | None) -> Iterator[tuple]:
    """(host, path, kind, value, page) for the nodes of one page that statistics may remove."""
    found = blocks(page)
    own = _hash("\n".join(b.text for b in found))
    below: dict[str, list[str]] = {}
    for block in found:
        value = _hash(block.text)
        labels = block.path.split("/")
        for depth in range(1, len(labels)):
            path = "/".join(labels[: depth + 1])
            below.setdefault(path, []).append(labels[depth + 1] if depth + 1 < len(labels) else "")
            yield (host, path, "main", 0, 0) if block.main else (host, path, "text", value, own)
    for path, children in below.items():
        yield host, path, "children", _hash("/".join(children)), own


def low_branches(pages: DataFrame, min_pages: int = 5, threshold: float = 0.3, decay: float = 0.9) -> DataFrame:
    """(host, low): the branches of each host's style tree that matter less than ``threshold``.

    Pages with equal texts count once, so copies don't make an article look like
    a template.  Nodes on fewer than ``min_pages`` different pages are not judged,
    and those with text of an article never are.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["host", "path", "kind", "value", "page"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                each = {r for host, page in zip(part["host"], part["html"], strict=True) for r in tree_rows(host, page)}
                yield pd.DataFrame(list(each), columns=names)

    node = ["host", "path"]
    each = (
        pages.where("host is not null")
        .select("host", "html")
        .mapInPandas(rows, "host string, path string, kind string, value long, page long")
        .distinct()
    )
    values = each.groupBy(*node, "kind", "value").agg(F.count("*").alias("n"))
    children, text = F.col("kind") == "children", F.col("kind") == "text"
    # Both entropies come from sums, so a node on very many pages is summed up by many tasks.
    sums = values.groupBy(*node).agg(
        F.sum(F.when(children, F.col("n"))).alias("pages"),
        F.count_if(children).alias("shapes"),
        F.sum(F.when(children, F.col("n") * F.log("n"))).alias("shape_logs"),
        F.avg(F.when(text, F.log("n"))).alias("text_log"),
        F.bool_or(F.col("kind") == "main").alias("main"),
    )
    judged = sums.where((F.col("pages") >= min_pages) & ~F.col("main"))
    log_pages = F.log("pages")
    # A text on every page tells nothing.
    content = 1 - F.least(F.col("text_log") / log_pages, F.lit(1.0))
    # The entropy of shapes stops growing with the host, so its measure must stop too.
    log_shapes = F.log(F.least("pages", F.lit(SHAPE_PAGES)))
    presentation = F.least((log_pages - F.col("shape_logs") / F.col("pages")) / log_shapes, F.lit(1.0))
    inner = 1 - F.pow(F.lit(decay), F.col("shapes") - 1)
    # Regular shapes don't make texts that differ less important.
    importance = F.greatest(content, inner * presentation + (1 - inner) * content)
    last = F.substring_index("path", "/", -1)
    return (
        judged.where((importance < threshold) & ~F.split(last, r"\.")[0].isin("html", "body", *MAIN_TAGS))
        .groupBy("host")
        .agg(F.collect_set("path").alias("low"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    A null html counts as empty and gives an empty text.  Pages whose url has no
    host are cleaned by tags and names alone.  White space inside a block becomes
    one space; blocks are joined by line feeds in page order.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    @F.pandas_udf("string")
    def text(page: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set(x) if x is not None else set()) for p, x in zip(page, low, strict=True)], dtype=object)

    low = low_branches(pages).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    pages = pages.withColumn("split", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPLITS)).cast("int"))
    return pages.join(low, ["host", "split"], "left").select("page_id", "url", text("html", "low").alias("text"))
