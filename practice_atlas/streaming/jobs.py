"""Structured Streaming jobs that keep result tables current as stored
requests and fetches arrive.

Each job reads its table as a file stream (``maxFilesPerTrigger`` sets the
batch size) and keeps, in Spark's state store, the current value of every
key: request totals per postcode, or the latest successful fetch of a URL
with what was read from it. Fetches are compared by ``(fetched_at,
page_id)``, so a late-arriving older fetch never replaces a newer one and no
row is dropped for lateness (no watermark: the state is one row per key,
the size of the result itself).

The ``foreachBatch`` sink replaces the updated keys in a
:class:`~practice_atlas.streaming.tables.KeyedTable`. Replacements carry
full values under the batch's number, so a batch stopped partway and replayed
leaves the same table, and the checkpoint lets a stopped job resume without counting a row twice.

Every job returns its result table read back after the stream has caught up
with the files present (``availableNow``); pass the same ``out`` folder again
to resume it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas import schemas
from practice_atlas.functions.urls import REVIEWS_SUFFIX, SEARCH_BASE, page_kind
from practice_atlas.operators import extract, fetches, requests
from practice_atlas.operators.extract import DETAILS, REVIEWS, SEARCH, STAGE
from practice_atlas.session import new_run_dir
from practice_atlas.sources import tables
from practice_atlas.streaming.tables import KeyedTable


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and result table."""

    out: str

    @property
    def checkpoint(self) -> str:
        return f"{self.out}/checkpoint"

    def table_path(self, name: str = "table") -> str:
        return f"{self.out}/{name}"


def _start(spark: SparkSession, job: str, out: str | None) -> StreamRun:
    return StreamRun(out or new_run_dir(spark, job))


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process every file present now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- requests

REQUEST_TOTALS = T.StructType(
    [
        T.StructField("postcode", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("first_requested_at", T.TimestampType()),
        T.StructField("last_requested_at", T.TimestampType()),
    ]
)


def request_intake(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> KeyedTable:
    """Per-postcode request counts and first and last request times."""
    run = _start(spark, "stream_request_intake", out)
    table = KeyedTable(spark, run.table_path(), ["postcode"], REQUEST_TOTALS)
    totals = requests.requested_postcodes(tables.stream_table(spark, base, tables.SEARCH_REQUESTS, max_files))
    run_until_caught_up(totals, table.upsert, run.checkpoint)
    return table


def stream_request_intake(spark: SparkSession, base: str) -> DataFrame:
    """Request totals per postcode, kept current as requests arrive."""
    return request_intake(spark, base).read()


# ---------------------------------------------------------------- fetches

LATEST_FETCHES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetches", T.LongType()),
        T.StructField("failed_fetches", T.LongType()),
    ]
)


def latest_pages(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> KeyedTable:
    """Which stored fetch stands for each URL, with fetch counts."""
    run = _start(spark, "stream_latest_pages", out)
    table = KeyedTable(spark, run.table_path(), ["url"], LATEST_FETCHES)
    source = tables.stream_table(spark, base, tables.WEB_PAGES, max_files)
    latest = fetches.latest_fetches(source.select("url", "page_id", "fetched_at", "http_status"))
    run_until_caught_up(latest, table.upsert, run.checkpoint)
    return table


def stream_latest_pages(spark: SparkSession, base: str) -> DataFrame:
    """The fetch standing for each URL, kept current as fetches arrive."""
    return latest_pages(spark, base).read()


def _latest_read_pages(source: DataFrame, kind: str, base: str, with_text: bool = True) -> DataFrame:
    """Per URL of ``kind``: the latest successful fetch and what was read from it."""
    ok = extract.successful_fetches(source, kind, base)
    read = extract.read_pages(ok, kind, with_text, keep=("page_id", "url", "fetched_at"))
    return read.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "page", "error")).alias("v"))


def _as_current(batch: DataFrame) -> DataFrame:
    return batch.select(
        "url", F.col("v.page_id").alias("page_id"), F.col("v.page").alias("page"), F.col("v.error").alias("error")
    )


# ---------------------------------------------------------------- listings

STREAM_LISTINGS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("postcode", T.StringType()),
        *schemas.LISTINGS.fields,
    ]
)


def page_extraction(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                    search_base: str = SEARCH_BASE) -> KeyedTable:
    """Listings of search pages as they are fetched; a newer fetch of a URL
    replaces all of that URL's rows."""
    run = _start(spark, "stream_page_extraction", out)
    table = KeyedTable(spark, run.table_path(), ["url"], STREAM_LISTINGS)
    source = tables.stream_table(spark, base, tables.WEB_PAGES, max_files)
    latest = _latest_read_pages(source, SEARCH, search_base)

    def sink(batch: DataFrame, batch_id: int):
        rows = extract.listings_from(_as_current(batch), search_base)
        table.upsert(rows, batch_id, keys_to_replace=batch.select("url"))

    run_until_caught_up(latest, sink, run.checkpoint)
    return table


def stream_page_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Search-page listings, kept current as pages are fetched and refetched."""
    return page_extraction(spark, base).read().select("postcode", *extract.LISTING_OUTPUT)


# ---------------------------------------------------------------- errors

STREAM_ERRORS = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("stage", T.StringType()), T.StructField("reason", T.StringType())]
)


def page_problems(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                  search_base: str = SEARCH_BASE) -> KeyedTable:
    """Failed or incomplete pages; a URL's rows reflect only its current page."""
    run = _start(spark, "stream_page_errors", out)
    table = KeyedTable(spark, run.table_path(), ["url"], STREAM_ERRORS)
    source = tables.stream_table(spark, base, tables.WEB_PAGES, max_files)
    kind = page_kind(F.col("url"), search_base)
    stage = F.when(kind == SEARCH, STAGE[SEARCH]).when(kind == DETAILS, STAGE[DETAILS]).when(kind == REVIEWS, STAGE[REVIEWS])
    versions = []
    for k in (SEARCH, DETAILS, REVIEWS):
        ok = extract.successful_fetches(source, k, search_base)
        read = extract.read_pages(ok, k, with_text=False, keep=("page_id", "url", "fetched_at"))
        versions.append(
            read.select("url", F.lit(STAGE[k]).alias("stage"),
                        F.struct("fetched_at", "page_id", extract.PROBLEMS[k]().alias("reasons")).alias("ok"))
        )
    failed = source.where((kind != "other") & (F.col("http_status") != fetches.OK)).select(
        "url", stage.alias("stage"),
        F.lit(None).cast("struct<fetched_at:timestamp,page_id:bigint,reasons:array<string>>").alias("ok"),
    )
    every = versions[0].unionByName(versions[1]).unionByName(versions[2]).unionByName(failed)
    latest = every.groupBy("url", "stage").agg(F.max("ok").alias("ok"))

    def sink(batch: DataFrame, batch_id: int):
        reasons = F.when(F.col("ok").isNull(), F.array(F.lit("missing_page"))).otherwise(F.col("ok.reasons"))
        rows = batch.select("url", "stage", F.explode(reasons).alias("reason"))
        table.upsert(rows, batch_id, keys_to_replace=batch.select("url"))

    run_until_caught_up(latest, sink, run.checkpoint)
    return table


def stream_page_errors(spark: SparkSession, base: str) -> DataFrame:
    """Failed or incomplete pages, kept current as fetches arrive."""
    return page_problems(spark, base).read().select("stage", "url", "reason")


# ---------------------------------------------------------------- review metrics

STREAM_METRICS = T.StructType(
    [
        T.StructField("nhs_url", T.StringType()),
        T.StructField("num_reviews", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("min_rating", T.LongType()),
        T.StructField("max_rating", T.LongType()),
    ]
)


def metrics_columns(per_page: DataFrame) -> DataFrame:
    """Zero-filled review metrics from per-page counts and sums."""
    return per_page.select(
        extract.nhs_url_of(F.col("url"), REVIEWS_SUFFIX).alias("nhs_url"),
        F.col("rows").alias("num_reviews"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).otherwise(F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("min_rating"), F.lit(0).cast("bigint")).alias("min_rating"),
        F.coalesce(F.col("max_rating"), F.lit(0).cast("bigint")).alias("max_rating"),
    )


def practice_metrics(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                     search_base: str = SEARCH_BASE) -> KeyedTable:
    """Review metrics of each reviews page's current fetch; a newer fetch
    replaces them entirely."""
    run = _start(spark, "stream_practice_review_metrics", out)
    table = KeyedTable(spark, run.table_path(), ["nhs_url"], STREAM_METRICS)
    source = tables.stream_table(spark, base, tables.WEB_PAGES, max_files)
    ok = extract.successful_fetches(source, REVIEWS, search_base)
    read = extract.read_pages(ok, REVIEWS, with_text=False, keep=("page_id", "url", "fetched_at"))
    per_page = extract.page_metrics(read.where(F.col("error").isNull()), keep=("url", "page_id", "fetched_at"))
    latest = per_page.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "rows", "rated", "rating_sum", "min_rating", "max_rating")).alias("v")
    )

    def sink(batch: DataFrame, batch_id: int):
        table.upsert(metrics_columns(batch.select("url", "v.*")), batch_id)

    run_until_caught_up(latest, sink, run.checkpoint)
    return table


def stream_practice_review_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Review metrics per reviews page, kept current as pages are refetched."""
    return practice_metrics(spark, base).read()


def stream_summary_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table, kept current as requests and pages arrive."""
    from practice_atlas.streaming import summary_stream

    return summary_stream.summary_upsert(spark, base).read_summary()

