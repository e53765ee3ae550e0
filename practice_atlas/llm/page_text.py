"""The main text of web pages, with each site's templates removed.

Menus, notices and the like stand on many pages of a site in the same form.
Every element is hashed with all that it holds; Spark counts on how many pages
of its site each such subtree stands, and subtrees that recur are deleted, inside
articles too. What the page itself marks as a menu, an advert or a comment goes as
well, so that sites with few pages lose theirs.

Several things keep the text of articles whole. Pages that share long passages are
near copies and count as one page, so what they share doesn't recur. An element with
most of a page's text says nothing about templates. Paragraphs, headings, list items
and table cells are never templates on their own, however many articles quote
them, nor are lists and tables of an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import map_batches, text_slices
from practice_atlas.session import materialise
from practice_atlas.sources.tables import read_table

#: A subtree is a template if it stands on this many different pages of a site
#: at least, and on this share of them. A host is a site, and so is each of its
#: top folders, so that the menu of one section of a large host is found.
MIN_PAGES, MIN_SHARE = 5, 0.1
#: Blocks of this many characters tell which pages are near copies.
LONG_BLOCK = 60

_LISTS = frozenset("ul ol dl table".split())
#: Prose, and parts of lists and tables: only the box around them can recur.
_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure li dt dd tr td th thead tbody tfoot caption".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup "
    "time tt u var".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT = frozenset(["article", "main"])
#: Elements that hold no article text.
_OTHER = frozenset("head nav footer aside form button select dialog menu object noscript template svg canvas".split())
#: Elements without markup inside, of which nothing is shown in the page's text.
_RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)
    for tag in ("script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")
}
#: Classes, ids and roles that say the same. Only the whole name counts:
#: "social" is a box of buttons, "social-history" may be a chapter.
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "cookie-banner cookie-notice disqus_thread footer menu modal nav navbar navigation newsletter notice popup promo related "
    "share sharing sidebar social sponsored subscribe".split()
)
#: An open element of the same kind ends where the next one begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_ATTRIBUTE = r"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+"
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>", re.I | re.A)
#: A tag whose quotes never close ends at the next angle bracket.
_LOOSE_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.I | re.A)
_NAMED = re.compile(r"(?<![^\s/\"'])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Text before each tag with the tag's slash, name and attributes; lastly what
    follows the last tag. Every character is looked at a fixed number of times."""
    at, text_from, last, tag_at = 0, 0, html.rfind(">"), _TAG
    while (at := html.find("<", at)) >= 0:
        begin = html[at + 1 : at + 3]
        letter = begin.lstrip("/")[:1]
        if begin[:1] in ("!", "?") or begin[:1] == "/" and not (letter.isascii() and letter.isalpha()):
            comment = html.startswith("<!--", at)
            end = html.find("-->" if comment else ">", at + 2)
            yield html[text_from:at], "", "", ""
            at = text_from = len(html) if end < 0 else end + (3 if comment else 1)
            continue
        if at > last:
            break
        if not (letter.isascii() and letter.isalpha()):
            at += 1
            continue
        tag = tag_at.match(html, at)
        if not tag:
            tag_at = _LOOSE_TAG
            tag = tag_at.match(html, at)
            if not tag:
                at += 1
                continue
        yield html[text_from:at], tag[1], tag[2].lower(), tag[3]
        at = text_from = tag.end()
        if not tag[1] and (raw := _RAW.get(tag[2].lower())):
            end = raw.search(html, at)
            at = text_from = end.end() if end else len(html)
    yield html[text_from:], "", "", ""


class _Element:
    __slots__ = ("tag", "other", "content", "article", "listed", "named", "holds", "boxes", "several", "parts", "start")

    def __init__(self, tag: str, other: bool, named: bool, start: int, above: _Element | None = None):
        self.tag, self.other, self.named, self.start = tag, other, named, start
        self.content = tag in _CONTENT or above is not None and above.content
        self.article = tag == "article" or above is not None and above.article
        #: Whether it stands in a list or table, holds other elements, and holds more than one text.
        self.listed = above is not None and (above.listed or above.tag in _LISTS)
        self.boxes = self.several = False
        self.holds = tag in _CONTENT
        self.parts: list[str] = [tag]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int, int | None]], int]:
    """The page's text blocks, its subtrees, and the hash of the whole page.

    A subtree that could be a template is given by its hash, the first block that
    it holds and the one after its last, and a hash that tells the page from others
    by what it says outside the subtree; this is None if that is too little to tell.
    If the page marks its article, only blocks of the article are returned.
    """
    root = _Element("", False, False, 0)
    stack, open_tags = [root], Counter()
    #: Each subtree with whether it stands in an article or other content, and whether it may go there.
    found: list[tuple[int, int, int, bool, bool, bool]] = []
    blocks: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    muted: list = []  # an inline advert: its tag, how often it is open, and where

    def end_block() -> None:
        if text:
            block = _SPACE.sub(" ", unescape("".join(text))).strip(" ")
            text.clear()
            if block:
                stack[-1].parts.append(block)
                if not stack[-1].other:
                    blocks.append((block, stack[-1].content, stack[-1].article))

    def close(depth: int) -> None:
        while len(stack) > depth:
            end_block()
            element = stack.pop()
            open_tags[element.tag] -= 1
            digest = _digest("\x00".join(element.parts))
            above = stack[-1]
            above.parts.append(str(digest))
            above.boxes = True
            above.holds |= element.holds
            element.several |= len(element.parts) > 2
            above.several |= element.several
            if element.tag in _PARTS or element.tag in ("html", "body") or element.holds or element.listed and not element.several:
                continue
            inside = element.tag not in _LISTS and not element.listed and (element.boxes or element.named)
            found.append((digest, element.start, len(blocks), element.article, element.content, inside))
        if muted and muted[2] > len(stack):
            muted.clear()

    for before, slash, tag, attributes in _tokens(html):
        if before and not muted:
            text.append(before)
        if not tag or tag in _VOID or tag in _RAW:
            if tag == "br":
                text.append(" ")
            elif tag == "hr":
                end_block()
            continue
        names = _NAMED.findall(attributes) if attributes and not slash else ()
        marked = any(not _OTHER_NAMES.isdisjoint("".join(n).lower().split()) for n in names)
        if tag in _INLINE:
            if muted and muted[0] == tag:
                muted[1] += -1 if slash else 1
                if not muted[1]:
                    muted.clear()
            elif marked and not muted:
                muted[:] = [tag, 1, len(stack)]
            continue
        end_block()
        if slash:
            if open_tags[tag]:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        while stack[-1].tag == "p" or stack[-1].tag in _CLOSED_BY.get(tag, ()):
            close(len(stack) - 1)
        above = stack[-1]
        other = above.other or tag in _OTHER or tag == "header" and not above.content or marked and tag not in _CONTENT and tag != "body"
        stack.append(_Element(tag, other, bool(names), len(blocks), above))
        open_tags[tag] += 1
    close(1)
    end_block()
    return _subtrees(blocks, found, _digest("\x00".join(root.parts)))


def _subtrees(blocks: list, found: list, page: int) -> tuple[list[str], list[tuple[int, int, int, int | None]], int]:
    marked = any(content for _, content, _ in blocks)
    # A main element may hold other boxes beside its articles.
    articles = any(article for _, _, article in blocks)
    kept = [text for text, content, _ in blocks if content or not marked]
    place = [0, *accumulate(int(content or not marked) for _, content, _ in blocks)]
    size = [0, *accumulate(map(len, kept))]
    long = sorted((_digest(text), i) for i, text in enumerate(kept) if len(text) >= LONG_BLOCK)
    subtrees = []
    for digest, start, end, article, content, inside in found:
        if (article if articles else content) and not inside:
            continue
        start, end = place[start], place[end]
        own = size[end] - size[start]
        around = None
        if own < LONG_BLOCK or 2 * own <= size[-1]:
            around = next((block for block, i in long if not start <= i < end), page)
        subtrees.append((digest, start, end, around))
    return kept, subtrees, page


_PAGE = "_blocks array<string>, _subtrees array<struct<subtree: long, start: int, end: int, around: long>>, _page long"
_SUBTREES = pa.list_(pa.struct([("subtree", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("around", pa.int64())]))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.name for field in _SUBTREES.value_type]
    for batch in text_slices(batches, "_html"):
        read = [read_page(h or "") for h in batch.column("_html").to_pylist()]
        subtrees = [dict(zip(names, s)) for _, own, _ in read for s in own]
        bounds = pa.array([0, *accumulate(len(own) for _, own, _ in read)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("_input"),
                batch.column("_url"),
                pa.array([blocks for blocks, _, _ in read], pa.list_(pa.string())),
                pa.ListArray.from_arrays(bounds, pa.array(subtrees, _SUBTREES.value_type)),
                pa.array([page for _, _, page in read], pa.int64()),
            ],
            ["_input", "_url", "_blocks", "_subtrees", "_page"],
        )


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the blocks of the main text one to a line, in place
    of ``html`` and of any ``text`` it had. A null page has an empty text; pages
    without a host in their URL are one site.

    Each page gets the templates that it holds by a join on site and subtree.
    Texts only move for pages with blocks that may be part of one.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    packed = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("_input"), F.col(url).alias("_url"), F.col(html).alias("_html")
    )
    schema = packed.select("_input", "_url").schema
    for field in packed.sparkSession.createDataFrame([], _PAGE).schema:
        schema.add(field)
    read = map_batches(packed, _read_pages, schema)
    # Row numbers hold from here on.
    read = materialise(read.withColumn("_row", F.monotonically_increasing_id()), "page_blocks")
    host = F.lower(F.coalesce(F.regexp_extract("_url", r"^[a-zA-Z][^:/]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    section = F.regexp_extract("_url", r"^[a-zA-Z][^:/]*://[^/?#]*/([^/?#]+)/", 1)
    sites = F.array_compact(F.array(host, F.when(section != "", F.concat(host, F.lit("/"), section))))
    narrow = read.select("_row", "_page", F.explode(sites).alias("_site"), "_subtrees")
    sizes = narrow.groupBy("_site").agg(F.count_distinct("_page").alias("_pages"))
    templates = (
        narrow.select("_site", F.inline("_subtrees"))
        .groupBy("_site", "subtree")
        .agg(F.count_distinct("around").alias("_found"))
        .where(F.col("_found") >= MIN_PAGES)
        .join(sizes, "_site")
        .where(F.col("_found") >= MIN_SHARE * F.col("_pages"))
        .select("_site", "subtree")
    )
    holds_text = F.exists("_subtrees", lambda s: s["start"] < s["end"])
    found = (
        narrow.where(holds_text)
        .select("_row", "_site", F.inline("_subtrees"))
        .where("start < end")
        .join(templates, ["_site", "subtree"])
        .groupBy("_row")
        .agg(F.collect_set(F.struct("start", "end")).alias("_templates"))
    )
    # As a table, its size is known: if it is small, no text is shuffled to it.
    found = materialise(found, "page_templates")
    own = F.filter("_blocks", lambda _, i: ~F.exists(F.coalesce("_templates", F.array()), lambda t: (t["start"] <= i) & (i < t["end"])))
    joined = read.where(holds_text).join(found, "_row", "left").withColumn("_blocks", own).drop("_templates")
    return joined.unionByName(read.where(~holds_text)).select(
        *[F.col(f"_input.`{c}`").alias(c) for c in others], F.array_join("_blocks", "\n").alias("text")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    texts = main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
