"""Reading directory pages inside Python workers.

This module runs on executors (inside ``mapInArrow``) and depends only on
the standard library. It builds a small element tree with
``html.parser`` and locates the elements each page kind needs, returning
their text nodes and attributes. It does no field cleaning: labels, number
and date parsing, whitespace rules and the weekday map are Spark
expressions applied to what is returned here.

Most pages hold nothing but plain markup. One pattern cuts these into tags in a
fraction of the time that ``html.parser`` takes, which reads all other pages from
their start. Both build the same tree.

Tree rules: an end tag closes the nearest open element of its name and a
stray end tag is ignored; void elements hold nothing; ``p`` and ``li`` never
close implicitly; no ``tbody`` is added; entities are decoded; comments,
scripts and styles hold no text. A text node made only of ASCII whitespace
is kept as a single newline (if it has one) or a single space, except
inside ``pre`` and ``textarea``.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose content is not page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style"})
# Elements inside which whitespace is kept as written.
PRESERVE_WHITESPACE = frozenset({"pre", "textarea"})
ASCII_SPACES = " \n\t\x0c\r"

# Patterns the reviews page is searched with.
STAR_RATING_ID = re.compile(r"star-rating-\d+")
BYLINE = re.compile(r"by .* - Posted on")

_GAP = r"[ \t\n\r\f]"
_ATTRIBUTE = r'([a-zA-Z][a-zA-Z0-9_:-]*+)(?:="([^"<>]*+)")?+'
_ATTRIBUTES = f"((?:{_GAP}++{_ATTRIBUTE})*+){_GAP}*+".replace("([", "(?:[")
# A text and the tag after it: an end tag, a start tag, a whole script or style, a comment,
# a document type, or else the rest of the page, which isn't plain. Elements that
# parsers read by rules of their own are plain only if they hold no markup.
_PLAIN = re.compile(
    rf"""([^<]*+)(?:
      </([a-z][a-z0-9-]*+){_GAP}*+>
    | <((?!(?:script|style|title|textarea|pre|xmp|iframe|noembed|noframes|noscript|plaintext|svg|math)[^a-z0-9-])
        [a-z][a-z0-9-]*+ | title(?=>[^<]*+</title>)){_ATTRIBUTES}(/?+)>
    | <(?P<hidden>script|style){_ATTRIBUTES}>([^<]*+(?:<(?![/!])[^<]*+)*+)</(?P=hidden)>
    | <!--(?![->])([^-]*+(?:-[^-]++)*+)-->
    | <!(?:doctype|DOCTYPE){_GAP}[^<>]*+>
    | (<[\s\S]*+)
    | \Z)""",
    re.VERBOSE,
)
_PLAIN_ATTRIBUTE = re.compile(_ATTRIBUTE)


class Hidden(str):
    """A text node that is not page text (comment, script or style)."""


class Element:
    """An element; ``flat`` is every element of its document in document
    order, and its descendants are ``flat[index + 1:end]``. Attributes may be
    given as they stand in plain markup; they are read when asked for."""

    __slots__ = ("tag", "_attrs", "children", "flat", "index", "end")

    def __init__(self, tag: str, attrs: dict | str, flat: list, index: int):
        self.tag = tag
        self._attrs = attrs
        self.children: list = []
        self.flat = flat
        self.index = index
        self.end = index + 1

    @property
    def attrs(self) -> dict:
        if isinstance(self._attrs, str):
            self._attrs = {name.lower(): unescape(value) for name, value in _PLAIN_ATTRIBUTE.findall(self._attrs)}
        return self._attrs

    def has_class(self, name: str) -> bool:
        value = self.attrs.get("class")
        if value is None:
            return False
        return name in value.split() or value == name


class _TreeBuilder(HTMLParser):
    """Builds the tree; an element's descendants are the elements started
    while it is open, so each element's ``end`` is the element count at the
    moment it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.flat: list[Element] = []
        self.root = Element("[document]", {}, self.flat, -1)
        self.stack = [self.root]
        self.open_count: dict[str, int] = {}
        self.preserving = 0
        self.pending: list[str] = []

    def _flush(self, hidden: bool = False):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if not self.preserving and not text.strip(ASCII_SPACES):
            text = "\n" if "\n" in text else " "
        if hidden or self.stack[-1].tag in NON_TEXT_ELEMENTS:
            text = Hidden(text)
        self.stack[-1].children.append(text)

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        self._open(tag, values)

    def _open(self, tag: str, attrs: dict | str):
        element = Element(tag, attrs, self.flat, len(self.flat))
        self.flat.append(element)
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1
            if tag in PRESERVE_WHITESPACE:
                self.preserving += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def _pop(self) -> Element:
        element = self.stack.pop()
        element.end = len(self.flat)
        self.open_count[element.tag] -= 1
        if element.tag in PRESERVE_WHITESPACE:
            self.preserving -= 1
        return element

    def handle_endtag(self, tag):
        self._flush()
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            if self._pop().tag == tag:
                break

    def updatepos(self, i, j):
        # Line and column tracking only serves error messages, which this
        # reader never asks for.
        return j

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()
        self.stack[-1].children.append(Hidden(data))


    def read_plain(self, html: str) -> bool:
        """Build the tree of a page of plain markup. False if it isn't plain; the tree is of no use then."""
        for text, end, start, attrs, closed, hidden, hidden_attrs, content, comment, rest in _PLAIN.findall(html):
            if text:
                self.pending.append(unescape(text) if "&" in text else text)
            if end:
                self.handle_endtag(end)
            elif start:
                if self.pending:
                    self._flush()
                self._open(start, attrs)
                if closed and start not in VOID_ELEMENTS:
                    self.handle_endtag(start)
            elif hidden:
                self._flush()
                self._open(hidden, hidden_attrs)
                if content:
                    self.pending.append(content)
                self.handle_endtag(hidden)
            elif comment:
                self.handle_comment(comment)
            elif rest:
                return False
        return True


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    if not builder.read_plain(html):
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
    builder._flush()
    while len(builder.stack) > 1:
        builder._pop()
    builder.root.end = len(builder.flat)
    return builder.root


# ------------------------------------------------------------------ queries


def iter_elements(element: Element):
    """Descendant elements in document order."""
    flat = element.flat
    for i in range(element.index + 1, element.end):
        yield flat[i]


def find(element: Element | None, tag: str, test=None) -> Element | None:
    if element is None:
        return None
    flat = element.flat
    for i in range(element.index + 1, element.end):
        e = flat[i]
        if e.tag == tag and (test is None or test(e)):
            return e
    return None


def find_all(element: Element, tag: str, test=None) -> list[Element]:
    flat = element.flat
    return [e for e in flat[element.index + 1:element.end] if e.tag == tag and (test is None or test(e))]


def with_class(name):
    return lambda e: e.has_class(name)


def with_id(value):
    return lambda e: e.attrs.get("id") == value


def id_containing(part):
    return lambda e: part in (e.attrs.get("id") or "")


def strings(element: Element):
    """Page text nodes under ``element`` in document order."""
    stack = [iter(element.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                stack.append(iter(child.children))
                break
            if not isinstance(child, Hidden):
                yield child
        else:
            stack.pop()


def clean_nodes(element: Element | None) -> list[str] | None:
    """Text nodes each stripped of whitespace, empty ones dropped; None when
    the element is absent."""
    if element is None:
        return None
    return [s.strip() for s in strings(element) if s.strip()]


def raw_text(element: Element | None) -> str | None:
    """All text nodes joined with nothing; None when the element is absent."""
    if element is None:
        return None
    return "".join(strings(element))


def single_string(element: Element) -> str | None:
    """The element's only string: its sole child if that is text, or the
    single string of its sole child element."""
    while True:
        if len(element.children) != 1:
            return None
        child = element.children[0]
        if not isinstance(child, Element):
            return child
        element = child


# ------------------------------------------------------------------ page kinds


def read_search_page(html: str) -> dict:
    doc = parse(html)
    items = []
    lists_found = 0
    for list_id, in_catchment in (("catchment_gps_list", True), ("non_catchment_gps_list", False)):
        results = find(doc, "ol", with_id(list_id))
        if results is None:
            continue
        lists_found += 1
        for li in find_all(results, "li", with_class("results__item")):
            heading = find(li, "h2", with_class("results__name"))
            link = find(heading, "a", with_class("nhsapp-open-in-webview"))
            items.append(
                {
                    "is_in_catchment": in_catchment,
                    "id_nodes": clean_nodes(find(li, "p", id_containing("item_id_"))),
                    "has_link": link is not None,
                    "name_nodes": clean_nodes(link),
                    "href": None if link is None else link.attrs.get("href", ""),
                    "address_nodes": clean_nodes(find(li, "p", id_containing("address_"))),
                    "phone_nodes": clean_nodes(find(li, "p", id_containing("phone_"))),
                    "distance_nodes": clean_nodes(find(li, "p", id_containing("distance_"))),
                }
            )
    return {"lists_found": lists_found, "items": items}


def read_contact_page(html: str) -> dict:
    doc = parse(html)
    website = find(doc, "a", with_id("contact_info_panel_website_link"))
    table = find(doc, "table", with_id("table_0"))
    body = find(table, "tbody")
    rows = []
    if body is not None:
        for tr in find_all(body, "tr"):
            th, td = find(tr, "th"), find(tr, "td")
            if th is not None and td is not None:
                rows.append({"th_nodes": clean_nodes(th), "td_nodes": clean_nodes(td)})
    return {
        "name_nodes": clean_nodes(find(doc, "h2", with_class("nhsuk-caption-xl"))),
        "address_nodes": clean_nodes(find(doc, "address", with_id("address_panel_address"))),
        "website": None if website is None else website.attrs.get("href", ""),
        "has_table": table is not None,
        "has_tbody": body is not None,
        "hour_rows": rows,
    }


def _byline(li: Element) -> Element | None:
    def test(p):
        text = single_string(p)
        return text is not None and BYLINE.search(text) is not None

    return find(li, "p", test)


def read_reviews_page(html: str, with_text: bool = True) -> dict:
    doc = parse(html)
    listing = find(doc, "ol", with_class("nhsuk-list"))
    if listing is None:
        return {"has_list": False, "reviews": []}
    reviews = []
    for li in find_all(listing, "li"):
        rating = raw_text(find(li, "p", lambda e: STAR_RATING_ID.search(e.attrs.get("id") or "") is not None))
        if not with_text:
            reviews.append({"rating_text": rating})
            continue
        reviews.append(
            {
                "rating_text": rating,
                "title_text": raw_text(find(li, "h3", with_class("nhsuk-body-l"))),
                "date_text": raw_text(_byline(li)),
                "content_text": raw_text(find(li, "p", with_class("comment-text"))),
                "response_text": raw_text(
                    find(li, "div", lambda e: e.attrs.get("aria-label") == "Organisation review response")
                ),
            }
        )
    return {"has_list": True, "reviews": reviews}
