"""Extraction from small hand-written pages (all content made up for the tests)."""

import datetime as dt

import pyarrow as pa
import pytest

from practice_atlas.functions.urls import SEARCH_BASE
from practice_atlas.operators import extract

SEARCH_HTML = """
<ol id="catchment_gps_list">
  <li class="results__item card">
    <p id="item_id_0"> A001 </p>
    <h2 class="results__name"><a class="nhsapp-open-in-webview" href="https://directory.example/gp/A001"><span>navigates to more detail for</span> Alder Surgery</a></h2>
    <p id="address_0"><span>Address for this organisation is</span> 1 High St, Town</p>
    <p id="phone_0"><span>Phone number for this organisation is</span> 020 7946 0001</p>
    <p id="distance_0"><span>This organisation is</span> 0.4 miles away</p>
  </li>
  <li class="results__item"><p id="item_id_1">X000</p><h2 class="results__name">No link</h2></li>
  <li class="results__item"><h2 class="results__name"><a class="nhsapp-open-in-webview" href="https://directory.example/gp/B9">No Id Clinic</a></h2></li>
</ol>
<ol id="non_catchment_gps_list">
  <li class="results__item">
    <p id="item_id_2">A003</p>
    <h2 class="results__name"><a class="nhsapp-open-in-webview" href="https://directory.example/gp/A003">Cedar Clinic</a></h2>
    <p id="address_2">3 Mill Ln, Town<br>second line is ignored</p>
    <p id="distance_2"><span>This organisation is</span> 1 mile away</p>
  </li>
</ol>
"""

CONTACT_HTML = """
<h2 class="nhsuk-caption-xl"> Alder Surgery </h2>
<address id="address_panel_address">1 High St<br> Town </address>
<a id="contact_info_panel_website_link" href="https://alder.example">Website</a>
<table id="table_0"><thead><tr><th>Day</th><th>Hours</th></tr></thead><tbody>
  <tr><th>Monday</th><td><span>8am to 1pm</span><br><span>2pm&nbsp;to   6pm</span></td></tr>
  <tr><th>Tuesday</th><td>8am to 6pm</td></tr>
  <tr><th>Wednesday</th><td>8am to 6pm</td></tr>
  <tr><th>Thursday</th><td>8am to 6pm</td></tr>
  <tr><th>Friday</th><td>8am to 6pm</td></tr>
  <tr><th>FRIDAY</th><td>8am to 5pm</td></tr>
  <tr><th>Saturday</th><td>9am to 12pm</td></tr>
  <tr><th>Sunday</th><td>Closed</td></tr>
  <tr><th>Bank holiday</th><td>Closed</td></tr>
  <tr><th>Note</th></tr>
</tbody></table>
"""

REVIEWS_HTML = """
<ol class="nhsuk-list">
  <li>
    <h3 class="nhsuk-body-l"><span>Review titled</span> Great</h3>
    <p id="star-rating-1">Rated 5 stars out of 5</p>
    <p>by Anonymous - Posted on 5 March 2024</p>
    <p class="comment-text"> Quick &amp; kind. </p>
    <div aria-label="Organisation review response"><p>Thank you.</p></div>
  </li>
  <li>
    <h3 class="nhsuk-body-l">Good</h3>
    <p id="star-rating-2">Rated 4.5 stars out of 5</p>
    <p>by <b>Anonymous</b> - Posted on 6 March 2024</p>
    <p class="comment-text">Fine.</p>
    <div aria-label="Organisation review response">Alder Surgery has not yet replied.</div>
    <ul><li>Report this review</li></ul>
  </li>
  <li>
    <p id="star-rating-3">Rated 10 stars</p>
    <p>by A - Posted on 31 February 2024</p>
    <!-- a comment is not text -->
    <div aria-label="Organisation review response">We HAVE NOT YET REPLIED</div>
  </li>
</ol>
"""

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
    )


@pytest.fixture(scope="module")
def pages(spark):
    gp = "https://directory.example/gp/A001"
    return pages_df(
        spark,
        [
            (1, SEARCH_BASE + "ZZ11AA", T0, 200, SEARCH_HTML),
            (2, gp + "/contact-details-and-opening-times", T0, 200, CONTACT_HTML),
            (3, gp + "/ratings-and-reviews", T0, 200, REVIEWS_HTML),
            # an older fetch that arrives later must not win
            (4, gp + "/ratings-and-reviews", T0 - dt.timedelta(days=3), 200, "<ol class='nhsuk-list'><li>x</li></ol>"),
            # a newer failed fetch does not replace the page
            (5, SEARCH_BASE + "ZZ11AA", T0 + dt.timedelta(days=1), 503, None),
            (6, SEARCH_BASE + "ZZ22BB", T0, 200, "<ol id='catchment_gps_list'></ol>"),
            (7, SEARCH_BASE + "ZZ33CC", T0, 404, "not found"),
            (8, "https://directory.example/gp/A003/contact-details-and-opening-times", T0, 200,
             "<table id='table_0'><tr><th>Monday</th><td>9am</td></tr></table>"),
            (9, "https://directory.example/gp/A003/ratings-and-reviews", T0, 200, "<p>no list</p>"),
        ],
    )


def test_listings(pages):
    rows = {r["id"]: r.asDict() for r in extract.extract_listings(pages).collect()}
    assert set(rows) == {"A001", "A003"}
    a1 = rows["A001"]
    assert a1 == {
        "postcode": "ZZ11AA", "id": "A001", "name": "Alder Surgery",
        "nhs_url": "https://directory.example/gp/A001", "address": "1 High St, Town",
        "phone_number": "020 7946 0001", "distance_miles": 0.4, "is_in_catchment": True,
    }
    a3 = rows["A003"]
    assert a3["address"] == "3 Mill Ln, Town" and a3["phone_number"] is None
    assert a3["distance_miles"] is None and a3["is_in_catchment"] is False


def test_details_and_hours(pages):
    details = {r["nhs_url"]: r for r in extract.extract_details(pages).collect()}
    a1 = details["https://directory.example/gp/A001"]
    assert a1["name"] == "Alder Surgery"
    assert a1["address"] == "1 High St, Town"
    assert a1["website"] == "https://alder.example"
    assert a1["opening_times"].asDict() == {
        "monday": "8am to 1pm 2pm to 6pm", "tuesday": "8am to 6pm", "wednesday": "8am to 6pm",
        "thursday": "8am to 6pm", "friday": "8am to 5pm", "saturday": "9am to 12pm", "sunday": "Closed",
    }
    a3 = details["https://directory.example/gp/A003"]
    assert a3["name"] == "" and a3["website"] == ""
    assert all(v is None for v in a3["opening_times"].asDict().values())
    hours = {(r["nhs_url"][-4:], r["day"]): r["hours"] for r in extract.extract_opening_hours(pages).collect()}
    assert hours[("A001", "friday")] == "8am to 5pm"
    assert hours[("A001", "bank holiday")] == "Closed"
    assert ("A001", "note") not in hours and ("A001", "day") not in hours
    assert not any(k[0] == "A003" for k in hours)


def test_reviews(pages):
    rows = sorted(extract.extract_reviews(pages).collect(), key=lambda r: r["review_index"])
    assert [r["review_index"] for r in rows] == [0, 1, 2, 3]
    r0, r1, nested, r3 = rows
    assert (r0["rating"], r0["review_title"], r0["review_date"]) == (5, "Great", "05/03/2024")
    assert r0["review_content"] == "Quick & kind." and r0["review_response"] == "Thank you."
    assert r1["rating"] is None and r1["review_title"] == "Good"
    assert r1["review_date"] is None  # the byline holds a bold element, so it has no single string
    assert r1["review_response"] is None
    assert all(nested[c] is None for c in extract.REVIEW_OUTPUT)
    assert r3["rating"] == 10 and r3["review_date"] is None
    assert r3["review_response"] == "We HAVE NOT YET REPLIED"


def test_page_errors(pages):
    got = sorted((r["stage"], r["url"].rsplit("/", 1)[-1], r["reason"]) for r in extract.page_errors(pages).collect())
    assert got == [
        ("details", "contact-details-and-opening-times", "missing_tbody"),
        ("listings", "ZZ11AA", "missing_id"),
        ("listings", "ZZ22BB", "missing_list"),
        ("listings", "ZZ33CC", "missing_page"),
        ("reviews", "ratings-and-reviews", "missing_list"),
    ]


def test_page_reader_holds_few_pages_at_once():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": ["<ul></ul>"] * 1000})
    read = extract._batch_reader(extract.REVIEWS, False, extract._arrow_type(extract._reviews_page(False)), ["page_id"])
    parts = list(read([pages]))
    assert max(p.num_rows for p in parts) <= extract.PAGES_AT_ONCE
    assert [i for p in parts for i in p.column("page_id").to_pylist()] == list(range(1000))
