"""Readers of the stored tables, one parquet table per name under a folder.

Readers return the table as stored; later ``select``s prune columns and
``where``s push filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.session import path_is_dir
from practice_atlas.functions.urls import (
    DETAILS_FILE_SUFFIX,
    LISTINGS_FILE_SUFFIX,
    REVIEWS_FILE_SUFFIX,
    file_postcode,
)

SEARCH_REQUESTS = "search_requests"
WEB_PAGES = "web_pages"
GP_LISTINGS = "gp_listings"
SURGERY_DETAILS = "surgery_details"
SURGERY_REVIEWS = "surgery_reviews"
CONTACT_REFETCHES = "contact_refetches"
RAW_FILES = "raw_files"

FILE_SUFFIX = {
    GP_LISTINGS: LISTINGS_FILE_SUFFIX,
    SURGERY_DETAILS: DETAILS_FILE_SUFFIX,
    SURGERY_REVIEWS: REVIEWS_FILE_SUFFIX,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def search_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SEARCH_REQUESTS)


def web_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WEB_PAGES)


def contact_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Fetches of both crawls: all pages, and the later one of contact pages."""
    first = web_pages(spark, base)
    return first.unionByName(read_table(spark, base, CONTACT_REFETCHES).select(*first.columns))


def stored_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of a stored per-postcode file table with ``postcode`` in front,
    taken from the file name."""
    df = read_table(spark, base, name)
    return df.select(file_postcode(F.col("source_file"), FILE_SUFFIX[name]).alias("postcode"), *df.columns)


def listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return stored_rows(spark, base, GP_LISTINGS)


def details_rows(spark: SparkSession, base: str) -> DataFrame:
    return stored_rows(spark, base, SURGERY_DETAILS)


def review_rows(spark: SparkSession, base: str) -> DataFrame:
    return stored_rows(spark, base, SURGERY_REVIEWS)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, in arrival order.

    A table stored as a folder of files is streamed as it grows; one stored
    as a single file is streamed from its folder with a file-name filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_dir(spark, path):
        return reader.parquet(path)
    folder, leaf = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", leaf).parquet(folder)
