"""Which stored fetch stands for each URL, and crawl health.

A URL's *page* is its fetch with HTTP status 200 and the latest
``fetched_at``, ties going to the larger ``page_id``. Everything here reads
only the narrow columns of ``web_pages`` (never ``html``), so choosing pages
costs a small shuffle of URLs, and arrival order never matters: an older
late fetch can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_atlas.functions.urls import SEARCH_BASE, page_kind, search_url

OK = 200


def _ok_version() -> Column:
    """(fetched_at, page_id) of a successful fetch, null for a failed one."""
    return F.when(F.col("http_status") == OK, F.struct("fetched_at", "page_id"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per distinct url: the chosen page's ``page_id`` and ``fetched_at`` (null
    without a successful fetch), all fetches and failed fetches."""
    return (
        pages.groupBy("url")
        .agg(
            F.max(_ok_version()).alias("ok"),
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(F.col("http_status") != OK).alias("failed_fetches"),
        )
        .select(
            "url",
            F.col("ok.page_id").alias("page_id"),
            F.col("ok.fetched_at").alias("fetched_at"),
            "fetches",
            "failed_fetches",
        )
    )


def chosen_pages(pages: DataFrame) -> DataFrame:
    """(url, page_id) of the fetch standing for each URL that has one."""
    return (
        pages.where(F.col("http_status") == OK)
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("v"))
        .select("url", F.col("v.page_id").alias("page_id"))
    )


def first_and_last_ok(pages: DataFrame) -> DataFrame:
    """Per URL with two or more successful fetches: the earliest and the latest
    (ties: smaller page_id first, larger last)."""
    v = F.struct("fetched_at", "page_id")
    return (
        pages.where(F.col("http_status") == OK)
        .groupBy("url")
        .agg(F.min(v).alias("first"), F.max(v).alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(
            "url",
            F.col("first.page_id").alias("first_page_id"),
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("last.page_id").alias("last_page_id"),
            F.col("last.fetched_at").alias("last_fetched_at"),
        )
    )


def fetch_status_counts(pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Fetches, distinct URLs and missing bodies by page kind and status."""
    return pages.groupBy(page_kind(F.col("url"), base).alias("kind"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("url").alias("urls"),
        F.count_if(F.col("html").isNull()).alias("html_missing"),
    )


def stale_pages(pages: DataFrame) -> DataFrame:
    """URLs whose latest attempt failed: the page in use is older than it."""
    return (
        pages.groupBy("url")
        .agg(
            F.max(F.when(F.col("http_status") == OK, F.col("fetched_at"))).alias("last_ok_at"),
            F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
        )
        .where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < F.col("last.fetched_at")))
        .select(
            "url",
            "last_ok_at",
            F.col("last.fetched_at").alias("last_attempt_at"),
            F.col("last.http_status").alias("last_status"),
        )
    )


def page_lookup(wanted: DataFrame, latest: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Each wanted postcode's search URL resolved to its chosen fetch, or not found."""
    urls = wanted.select("postcode", search_url(F.col("postcode"), base).alias("url"))
    return urls.join(latest.select("url", "page_id", "fetched_at"), "url", "left").select(
        "postcode", "url", "page_id", "fetched_at", F.col("page_id").isNotNull().alias("found")
    )
