import random

import pytest

from practice_atlas.operators import html

# Pieces of markup, made up for the test. The first line is plain, the second is not.
PLAIN = ["<p>", "</p>", '<li class="a b" id="x">', "</li>", "<br>", "<br/>", "<div/>", " \n", "text", "a &lt; b", "<!-- note -->",
         '<a href="?a=1&amp;b=2">', "</a >", "<script>f('<b>')</script>", "<title>T &amp; U</title>", "<!DOCTYPE html>", "<x-y disabled>"]
OTHER = ["<", "<a href='x'>", '<a b="1"c="2">', "<A>", "<pre>", "</pre>", "<script>", "</script>", "<title>", "<!---->", "<!-- a -- b -->", "<?x?>", "</>"]


def tree(element):
    children = [tree(c) if isinstance(c, html.Element) else (type(c), str(c)) for c in element.children]
    return element.tag, element.attrs, element.index, element.end, children


def by_standard_parser(page):
    builder = html._TreeBuilder()
    builder.feed(page)
    builder.close()
    builder._flush()
    while len(builder.stack) > 1:
        builder._pop()
    builder.root.end = len(builder.flat)
    return builder.root


def test_plain_pages_are_read_without_the_slow_parser(monkeypatch):
    page = "".join(PLAIN)
    want = tree(by_standard_parser(page))
    monkeypatch.setattr(html._TreeBuilder, "feed", lambda *_: pytest.fail("read by html.parser"))
    assert tree(html.parse(page)) == want


def test_both_ways_of_reading_build_the_same_tree():
    pick = random.Random(1)
    for _ in range(5000):
        page = "".join(pick.choices(PLAIN + OTHER * (pick.random() < 0.5), k=pick.randrange(1, 15)))
        assert tree(html.parse(page)) == tree(by_standard_parser(page)), page
