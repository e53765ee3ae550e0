import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import normalise
from pyspark.sql import types as T

from practice_atlas.functions.urls import SEARCH_BASE
from practice_atlas.plans import collect, crawl
from practice_atlas.streaming import jobs, summary_stream
from practice_atlas.streaming.tables import KeyedTable


def split_tables(src: str, parts: int, names=("search_requests", "web_pages"), upto: int | None = None, into=None):
    """Copy tables into folders of ``parts`` files in stored row order (the
    first ``upto`` files only, when given)."""
    base = into or tempfile.mkdtemp(prefix="stream-src-")
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        n = table.num_rows
        for i in range(parts if upto is None else upto):
            target = os.path.join(folder, f"part-{i:03d}.parquet")
            if not os.path.exists(target):
                pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), target)
                time.sleep(0.02)
    return base


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split(small):
    return split_tables(small, 3)


def test_restart_counts_every_request_once(spark, small):
    base = split_tables(small, 4, names=("search_requests",), upto=2)
    out = tempfile.mkdtemp(prefix="intake-")
    jobs.request_intake(spark, base, out=out, max_files=1)
    split_tables(small, 4, names=("search_requests",), into=base)
    table = jobs.request_intake(spark, base, out=out, max_files=1)
    assert normalise(table.read().collect()) == normalise(crawl.requested_postcodes(spark, small).collect())


def test_late_older_fetch_never_replaces_newer(spark):
    # made-up fetches of one search page: the newest arrives first
    url = SEARCH_BASE + "ZZ11AA"
    page = "<ol id='catchment_gps_list'><li class='results__item'><p id='item_id_0'>{}</p>" \
           "<h2 class='results__name'><a class='nhsapp-open-in-webview' href='https://directory.example/gp/{}'>" \
           "{} Surgery</a></h2></li></ol><ol id='non_catchment_gps_list'></ol>"
    t0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    rows = [
        [(2, url, t0, 200, page.format("NEW", "NEW", "New"))],
        [(1, url, t0 - dt.timedelta(days=3), 200, page.format("OLD", "OLD", "Old"))],
        [(3, url, t0 + dt.timedelta(days=1), 503, None)],
    ]
    base = tempfile.mkdtemp(prefix="late-")
    folder = os.path.join(base, "web_pages.parquet")
    os.makedirs(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                        ("http_status", pa.int32()), ("html", pa.string())])
    for i, batch in enumerate(rows):
        cols = list(zip(*batch))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(folder, f"part-{i}.parquet"))
        time.sleep(0.02)
    listings = jobs.page_extraction(spark, base, max_files=1).read().collect()
    assert [r["id"] for r in listings] == ["NEW"]
    latest = jobs.latest_pages(spark, base, max_files=1).read().collect()
    assert [(r["page_id"], r["fetches"], r["failed_fetches"]) for r in latest] == [(2, 3, 1)]
    assert jobs.page_problems(spark, base, max_files=1).read().count() == 0


def test_summary_stream_equals_batch(spark, small, split):
    state = summary_stream.summary_upsert(spark, split, max_files=1)
    assert normalise(state.read_summary().collect()) == normalise(collect.pages_to_summary(spark, small).collect())


def test_keyed_table_keeps_newest_rows_through_stops_and_merges(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, path, ["k"], schema, merge_after=2)

    def rows(*values):
        return spark.createDataFrame(values, schema)

    def stored(before=None):
        return sorted(((r.k or "", r.n) for r in table.read(before).collect()))

    assert stored() == []
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), 0)
    table.upsert(rows(("a", 5), (None, 6)), 1)
    assert stored() == [("", 6), ("a", 5), ("b", 3)]
    assert stored(before=1) == [("", 4), ("a", 1), ("a", 2), ("b", 3)]
    # a write that was cut off has no success file and doesn't count
    os.remove(next(os.path.join(path, n, "_SUCCESS") for n in os.listdir(path) if n.startswith("changes-1-")))
    assert stored() == [("", 4), ("a", 1), ("a", 2), ("b", 3)]
    table.upsert(rows(("a", 5), (None, 6)), 1)
    table.upsert(rows(), 2, keys_to_replace=rows(("b", 0)))
    assert stored() == [("", 6), ("a", 5)]
    for batch in range(3, 9):
        table.upsert(rows(("c", batch)), batch)
    table.upsert(rows(("c", 8)), 8)  # replayed after it was complete
    assert stored() == [("", 6), ("a", 5), ("c", 8)]
    assert len(os.listdir(path)) < 11


def test_summary_stream_reports_pages_never_fetched(spark, small):
    """A request (made up here) whose search page isn't stored is an error of the stream too."""
    base = split_tables(small, 1)
    pq.write_table(
        pa.table({"request_id": pa.array([1], pa.int64()), "postcode_text": ["ZZ9 9ZZ"],
                  "requested_at": pa.array([dt.datetime(2026, 1, 1)], pa.timestamp("us", tz="UTC"))})
        .cast(pq.read_schema(os.path.join(base, "search_requests.parquet", "part-000.parquet"))),
        os.path.join(base, "search_requests.parquet", "part-001.parquet"),
    )
    errors = summary_stream.summary_upsert(spark, base).errors.read().select("stage", "url", "reason")
    wanted = {tuple(r) for r in collect.collect_errors(spark, base).select("stage", "url", "reason").collect()}
    got = {tuple(r) for r in errors.collect()}
    assert any(url.endswith("ZZ99ZZ") and reason == "missing_page" for _, url, reason in got)
    assert got == wanted


def test_one_new_page_changes_only_postcodes_that_list_its_practice(spark, small):
    base, out = split_tables(small, 1), tempfile.mkdtemp(prefix="summary-")
    before = summary_stream.summary_upsert(spark, base, out=out).read_summary().collect()
    practice = next(r for r in before if r.num_reviews > 0 and sum(x.id == r.id for x in before) == 2)
    # A newer reviews page, made up for the test: the practice has lost its reviews.
    page = {"page_id": [10**9], "url": [practice.nhs_url + "/ratings-and-reviews"], "http_status": [200],
            "fetched_at": pa.array([dt.datetime(2030, 1, 1)], pa.timestamp("us", tz="UTC")),
            "html": ["<ol id='no_reviews'></ol>"]}
    schema = pq.read_schema(os.path.join(base, "web_pages.parquet", "part-000.parquet"))
    page = {f.name: page.get(f.name, pa.nulls(1, f.type)) for f in schema}
    pq.write_table(pa.table(page).cast(schema), os.path.join(base, "web_pages.parquet", "part-001.parquet"))

    state = summary_stream.summary_upsert(spark, base, out=out)
    written = spark.read.parquet(os.path.join(out, "summary", "changes-1-1"))
    listed = {r.postcode for r in before if r.id == practice.id}
    assert {(r.postcode, r.id) for r in written.collect()} == {(postcode, practice.id) for postcode in listed}
    after = state.read_summary().collect()
    assert {r.num_reviews for r in after if r.id == practice.id} == {0}
    assert normalise(after) == normalise(collect.pages_to_summary(spark, base).collect())
