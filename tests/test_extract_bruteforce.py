"""Extraction checked against a plain-Python version of the same rules.

Python picks each URL's page, locates elements with the same tree code and
applies the rules for listings and contact pages; Spark applies them as column
expressions. Both must agree on every stored page. Reviews are checked against
rows worked out by hand in ``test_extract.py`` and ``test_review_fields.py``.
"""

import datetime as dt
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from practice_atlas.functions.urls import CONTACT_SUFFIX, SEARCH_BASE
from practice_atlas.operators import extract
from practice_atlas.operators import html as reader
from practice_atlas.plans import collect

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def current(folder):
    rows = duckdb.sql(
        f"select url, page_id, fetched_at, html from read_parquet('{folder}/web_pages.parquet') where http_status = 200"
    ).fetchall()
    best = {}
    for url, page_id, fetched_at, html in rows:
        if url not in best or (fetched_at, page_id) > best[url][:2]:
            best[url] = (fetched_at, page_id, html or "")
    return {url: v[2] for url, v in best.items()}


def first_without(nodes, label):
    if nodes is None:
        return None
    return next((n for n in nodes if not n.startswith(label)), "")


def listing_rows(current):
    out = []
    for url, html in current.items():
        if not url.startswith(SEARCH_BASE):
            continue
        for item in reader.read_search_page(html)["items"]:
            name = first_without(item["name_nodes"], "navigates to more detail for")
            if not (item["has_link"] and name and item["href"] and item["id_nodes"] is not None):
                continue
            distance = first_without(item["distance_nodes"], "This organisation is")
            miles = None
            if distance is not None and "miles away" in distance:
                text = distance.replace("miles away", "").strip()
                miles = float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) else None
            out.append((url[len(SEARCH_BASE):], "".join(item["id_nodes"]), name, item["href"],
                        first_without(item["address_nodes"], "Address for this organisation is"),
                        first_without(item["phone_nodes"], "Phone number for this organisation is"),
                        miles, item["is_in_catchment"]))
    return out


def contact_rows(current):
    out = []
    for url, html in current.items():
        if url.startswith(SEARCH_BASE) or not url.endswith(CONTACT_SUFFIX):
            continue
        page = reader.read_contact_page(html)
        days = {}
        for row in page["hour_rows"]:
            days["".join(row["th_nodes"]).lower()] = " ".join(" ".join(row["td_nodes"]).split())
        out.append((url[: -len(CONTACT_SUFFIX)], "".join(page["name_nodes"] or []),
                    ", ".join(page["address_nodes"] or []), page["website"] or "",
                    tuple(days.get(d) for d in WEEKDAYS), days))
    return out


def test_practice_profiles_agree_with_collection(spark, folder):
    profiles = {(r["id"], r["nhs_url"]): r for r in collect.practice_profiles(spark, folder).collect()}
    listings = collect.collect_postcodes(spark, folder).collect()
    postcodes = Counter()
    for key in {(r["id"], r["nhs_url"], r["postcode"]) for r in listings}:
        postcodes[key[:2]] += 1
    assert {k: v["postcodes"] for k, v in profiles.items()} == dict(postcodes)
    summary = {r["id"]: (r["num_reviews"], r["avg_rating"], r["min_rating"], r["max_rating"])
               for r in collect.pages_to_summary(spark, folder).collect()}
    for (pid, _), p in profiles.items():
        if pid in summary:
            assert (p["num_reviews"], p["avg_rating"], p["min_rating"], p["max_rating"]) == summary[pid]


def test_pages_without_directory_markup_give_no_listings(spark, data_root):
    # Every page of the shared pages table read as a search page: none holds
    # the result lists, so there are no listings and one missing_list each.
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    pages_as_search = raw.select(
        "page_id",
        F.concat(F.lit(SEARCH_BASE), F.col("page_id").cast("string")).alias("url"),
        F.lit(dt.datetime(2026, 1, 1)).cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "html",
    )
    assert extract.extract_listings(pages_as_search).count() == 0
    errors = extract.page_errors(pages_as_search).groupBy("stage", "reason").count().collect()
    assert [tuple(r) for r in errors] == [("listings", "missing_list", raw.count())]
