"""Collection jobs checked against a plain-Python collection of the same
stored requests and pages."""

import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from compare import normalise
from test_extract_bruteforce import WEEKDAYS, contact_rows, listing_rows

from practice_atlas.functions.urls import CONTACT_SUFFIX, REVIEWS_SUFFIX, SEARCH_BASE
from practice_atlas.operators import html as reader
from practice_atlas.plans import collect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _ok_fetches(folder, suffix_test, *later):
    tables = [f"{folder}/{name}.parquet" for name in ("web_pages", *later)]
    rows = duckdb.sql(
        f"select url, page_id, fetched_at, html from read_parquet({tables}) where http_status = 200"
    ).fetchall()
    by_url = defaultdict(list)
    for url, page_id, fetched_at, html in rows:
        if suffix_test(url):
            by_url[url].append((fetched_at, page_id, html or ""))
    return {u: (min(v), max(v)) for u, v in by_url.items() if len(v) >= 2}


def test_search_result_changes(spark, folder):
    def ids(html):
        return {r[1] for r in listing_rows({SEARCH_BASE + "x": html})}

    want = []
    for url, (first, last) in _ok_fetches(folder, lambda u: u.startswith(SEARCH_BASE)).items():
        a, b = ids(first[2]), ids(last[2])
        want.append((url, len(b - a), len(a - b), len(a & b)))
    assert normalise(collect.search_result_changes(spark, folder).collect()) == normalise(want)


def test_review_page_growth(spark, folder):
    def is_reviews_page(u):
        return not u.startswith(SEARCH_BASE) and u.endswith(REVIEWS_SUFFIX)

    want = [(url, first[0], last[0], len(reader.read_reviews_page(first[2])["reviews"]),
             len(reader.read_reviews_page(last[2])["reviews"]))
            for url, (first, last) in _ok_fetches(folder, is_reviews_page).items()]
    assert normalise(collect.review_page_growth(spark, folder).collect()) == normalise(want)


def test_practice_hours_changes(spark, folder):
    def is_contact_page(u):
        return not u.startswith(SEARCH_BASE) and u.endswith(CONTACT_SUFFIX)

    def hours(url, html):
        return contact_rows({url: html})[0][4]

    want = []
    for url, (first, last) in _ok_fetches(folder, is_contact_page, "contact_refetches").items():
        for day, a, b in zip(WEEKDAYS, hours(url, first[2]), hours(url, last[2])):
            if a != b:
                want.append((url[: -len(CONTACT_SUFFIX)], first[0], last[0], day, a, b))
    assert normalise(collect.practice_hours_changes(spark, folder).collect()) == normalise(want)
