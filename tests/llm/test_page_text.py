"""The main text of pages, on made-up pages of made-up hosts."""

import os
import re
import time
from html import unescape

import pyarrow.parquet as pq
import pytest

pytest.importorskip("practice_atlas.llm")

from practice_atlas.llm import page_text


def test_main_text_drops_marked_and_recurring_parts(spark):
    # Made-up pages: a box that no mark gives away stands on every page.
    html = "<body><div><div class='x'>Call us <b>now</b></div><p>Story {} &amp; more<p>Quoted by all<br>of them</div><nav>Home</nav>"
    rows = [(i, f"http://h.example/{i}", html.format(i)) for i in range(12)] + [(99, None, None)]
    texts = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 & more\nQuoted by all of them" and texts[99] == ""


def page_lines(spark, pages, urls=None):
    """The main text's lines of made-up pages of one host."""
    rows = [(i, urls[i] if urls else f"http://h.example/{i}", html) for i, html in enumerate(pages)]
    texts = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4))
    return [r.text.split("\n") for r in texts.orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><div><div>Call us</div><{0}><h1>Title {1}</h1><div><div>Story</div><div>{1}</div></div></{0}></div></body></html>"
    for tag in ("article", "div"):
        lines = page_lines(spark, [page.format(tag, max(0, i - 6)) for i in range(14)])
        assert all(found[0] == f"Title {max(0, i - 6)}" and found[-1] == str(max(0, i - 6)) for i, found in enumerate(lines))
    # Around the article, only the title differs.
    page = "<html><body><div><article><p>Same</p></article></div><div>{}</div></body></html>"
    assert page_lines(spark, [page.format(i) for i in range(9)]) == [["Same"]] * 9


def test_short_parts_of_articles_stay(spark):
    parts = "<ul><li>Salt</li><li>Oil</li></ul><table><tr><th>Hot</th><td>Yes</td></tr></table><dl><dt>Time<dd>1 h</dl><div>Serve</div>"
    short = ["Salt", "Oil", "Hot", "Yes", "Time", "1 h", "Serve"]
    for tag in ("article", "main"):
        lines = page_lines(spark, [f"<body><{tag}><h1>{i}</h1>{parts}</{tag}></body>" for i in range(12)])
        assert lines == [[str(i), *short] for i in range(12)]
    # Without a marked article, items stay in lists that differ; lists and tables that recur as a whole go.
    menu = "<table><tr><td>Home<td>News</table>"
    lines = page_lines(spark, [f"<body>{menu}<h1>{i}</h1><ul><li>Salt<li>{i} eggs</ul></body>" for i in range(12)])
    assert lines == [[str(i), "Salt", f"{i} eggs"] for i in range(12)]
    # Beside an article, boxes that recur go.
    lines = page_lines(spark, [f"<main><article><p>{i}</p></article><div><div>Call</div><div>us</div></div></main>" for i in range(12)])
    assert lines == [[str(i)] for i in range(12)]


def test_templates_of_a_section_go_however_large_the_host(spark):
    box = "<div><div>Call us</div></div>"
    urls = [f"http://h.example/{'shop' if i % 12 == 0 else 'news'}/{i}" for i in range(1500)]
    lines = page_lines(spark, [f"<body>{box if i % 12 == 0 else ''}<p>{i}</p></body>" for i in range(1500)], urls)
    assert lines == [[str(i)] for i in range(1500)]


RELEASE = ["The council has opened the new bridge over the river after two years of work.",
           "Cyclists and walkers can use it from Monday, cars will have to wait until the road is ready."]


def test_near_copies_keep_what_they_share(spark):
    for tag in ("article", "div"):
        for part in ("p", "div"):
            body = "".join(f"<{part}>{text}</{part}>" for text in RELEASE)
            contact = "<div class='press'><p>Press office</p><p>Room 4</p></div>"
            page = f"<body><{tag}><h1>Bridge</h1><p>{{}} March</p><div class='text'>{body}{contact}</div></{tag}></body>"
            lines = page_lines(spark, [page.format(i) for i in range(6)])
            assert lines == [["Bridge", f"{i} March", *RELEASE, "Press office", "Room 4"] for i in range(6)]


def test_recurring_boxes_go_inside_articles(spark):
    for box in ("<div class='x'>Call us</div>", "<section><p>Call us</p><p>Today</p></section>"):
        page = f"<body><article><h1>Story {{0}}</h1><p>{{0}} {RELEASE[0]}</p>{box}<p>{{0}} more</p></article></body>"
        lines = page_lines(spark, [page.format(i) for i in range(8)])
        assert lines == [[f"Story {i}", f"{i} {RELEASE[0]}", f"{i} more"] for i in range(8)]


@pytest.mark.parametrize(
    "html, want",
    [
        ("<article><div class='social-history'>Born 1950</div><p class=related-work>See</p><section id='notice-period'>A month</section></article>",
         ["Born 1950", "See", "A month"]),
        ("<article><p>Text <span class='big advert'>Buy <span>now</span> this</span> goes on</p><p class=social>Share</p></article>", ["Text goes on"]),
        ("<title>Name</title><p title=it's>Hello</p>", ["Hello"]),
        ("<p title='a > b' class=x>1 < 2 &lt; 3 <b data-x=\"<p>\">&amp;</b></p>", ["1 < 2 < 3 &"]),
        ("a<script>if (a<b) '</p>'</script>b<!-- <p>no</p> --><p>c<p title=\"open>d</p>e<hr>f", ["ab", "c", "d", "e", "f"]),
        ("<ul><li>one<li>two</ul><table><tr><td>1<td>2<tr><td>3</table></section>end <b", ["one", "two", "1", "2", "3", "end <b"]),
        ("<textarea><p>typed</p></textarea><noscript>off</noscript><é>kept", ["<é>kept"]),
    ],
)
def test_odd_markup(html, want):
    assert page_text.read_page(html)[0] == want


def test_reading_takes_time_in_proportion():
    for html in ("a <b " * 200_000, "<div>x" * 100_000, "<p title='>" * 100_000, "<div>" * 50_000 + "</section>" * 50_000, "<!-" * 300_000, "<a b=\"" * 150_000 + ">"):
        start = time.process_time()
        page_text.read_page(html)
        assert time.process_time() - start < 20


def test_no_pages_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "", "<p>x", "old", 5)], "_blocks long, url string, html string, text string, _row long")
    assert page_text.main_text(rows).collect() == [(1, "", 5, "x")]
    assert page_text.main_text(rows.limit(0)).count() == 0


def test_stored_pages(spark, data_root):
    """All stored pages mark their article, in which only paragraphs and headings stand."""
    folder = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(folder, "pages.parquet")).to_pylist()
    want = []
    for r in rows:
        article = re.search("<article>(.*)</article>", r["html"] or "", re.S)
        blocks = re.split("</?(?:h1|p)>", article[1]) if article else []
        texts = [unescape(re.sub("</?b>", "", b.replace("<br>", " "))) for b in blocks]
        text = "\n".join(filter(None, (re.sub(r"[\x20\x09-\x0D]+", " ", t).strip(" ") for t in texts)))
        want.append((r["page_id"], r["url"], text, len(text)))
    assert sorted(map(tuple, page_text.page_texts(spark, folder).collect())) == sorted(want)
