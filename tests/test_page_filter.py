"""Reading only the pages that a job needs, on fetches made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from test_extract import CONTACT_HTML, T0, pages_df

from practice_atlas.functions.urls import SEARCH_BASE
from practice_atlas.operators import extract, page_filter
from practice_atlas.operators.extract import DETAILS, SEARCH
from practice_atlas.plans import collect


def test_few_unwanted_pages_pass_and_all_wanted_ones(spark):
    pages = spark.range(100_000).select(F.col("id").alias("page_id"), F.lit("body").alias("html"))
    left = page_filter.only_wanted(pages, pages.where("page_id % 100 = 7").select("page_id"))
    assert left.columns == pages.columns
    passed = left.agg(F.count("*"), F.count_if(F.col("page_id") % 100 == 7)).first()
    assert passed[1] == 1000 and passed[0] < 1050
    assert page_filter.only_wanted(pages, pages.limit(0)).count() == 0


def test_no_page_body_is_shuffled_for_a_few_postcodes(spark):
    pages = pages_df(spark, [(i, f"{SEARCH_BASE}P{i}", T0, 200, "<ul></ul>") for i in range(200)])
    urls = spark.createDataFrame([(f"{SEARCH_BASE}P7",), (f"{SEARCH_BASE}gone",)], "url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = extract.current_pages_of_all_kinds(pages, kinds=(SEARCH,), urls=urls)
        assert [r.url for r in read.collect()] == [f"{SEARCH_BASE}P7"]
        plan = read._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part or ") Sort" in part]
        assert exchanges and not any("html" in part for part in exchanges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_equal_bodies_are_read_once(spark, monkeypatch):
    asked = []
    read_pages = extract.read_pages
    monkeypatch.setattr(extract, "read_pages", lambda pages, *a, **k: asked.append(pages) or read_pages(pages, *a, **k))
    url = "https://directory.example/gp/A/contact-details-and-opening-times"
    fetches = [(i, url, T0 + dt.timedelta(i), 200, [CONTACT_HTML, CONTACT_HTML + " ", None][i % 3]) for i in range(12)]
    read = extract.read_bodies_once(pages_df(spark, fetches), DETAILS, keep=("page_id", "fetched_at"))
    rows = {r.page_id: r.page for r in read.collect()}
    assert sorted(rows) == list(range(12)) and rows[0].address_nodes == rows[9].address_nodes == rows[1].address_nodes
    assert asked[0].count() == 3


def test_search_pages_alone_are_read_for_listings(spark, data_root):
    c = collect.collect(spark, f"{data_root}/sf0.001", kinds=(SEARCH,))
    assert c.details is None and c.reviews is None and c.listings.count() > 0
    c.discard()
