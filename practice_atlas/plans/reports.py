"""Reports over requests and page fetches: districts compared, the next crawl
planned, and the history of practices over repeated crawls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.functions.text import WS_CLASS
from practice_atlas.functions.urls import SEARCH_BASE, contact_url, reviews_url, search_url
from practice_atlas.operators import extract, fetches, requests, summary
from practice_atlas.operators.extract import DETAILS, REVIEWS, SEARCH, STAGE
from practice_atlas.plans import collect
from practice_atlas.sources import tables

# A postcode in capitals without spaces: its district, then a digit and two letters.
POSTCODE = r"^[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}\z"

MAX_AGE = dt.timedelta(days=30)


# ---------------------------------------------------------------- districts


def district_report(spark: SparkSession, base: str) -> DataFrame:
    """Per postcode district: requested postcodes, those in no practice's
    catchment, the practices serving the others and their reviews."""
    c = collect.collect(spark, base, review_text=False, kinds=(SEARCH, REVIEWS))
    return compare_districts(c.wanted, c.listings, c.reviews)


def compare_districts(wanted: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`district_report` from requested postcodes, their listings and the
    reviews of the listed practices.

    Spellings that differ in case or white space are one postcode; those that
    aren't postcodes are left out. A practice's reviews are added up once and
    count once in each district that it serves.
    """
    folded = F.upper(F.regexp_replace("postcode", WS_CLASS, ""))
    spellings = (
        wanted.select("postcode", folded.alias("folded"))
        .where(F.col("folded").rlike(POSTCODE))
        .withColumn("district", F.expr("left(folded, length(folded) - 3)"))
    )
    serving = listings.where("is_in_catchment").select("postcode", "id").distinct()
    served = spellings.join(serving, "postcode", "left")
    postcodes = (
        served.groupBy("district", "folded").agg(F.count("id").alias("n"))
        .groupBy("district").agg(F.count(F.lit(1)).alias("postcodes"), F.count_if(F.col("n") == 0).alias("unserved"))
    )
    per_practice = reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("stars")
    )
    practices = (
        served.where(F.col("id").isNotNull()).select("district", "id").distinct()
        .join(per_practice, "id", "left")
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("practices"), F.sum("reviews").alias("num_reviews"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )
    return postcodes.join(practices, "district", "left").select(
        "district", "postcodes", "unserved",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("practices", "num_reviews")],
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
    )


# ---------------------------------------------------------------- next crawl


def pages_to_fetch(
    spark: SparkSession, base: str, now: dt.datetime | None = None, max_age: dt.timedelta = MAX_AGE,
    search_base: str = SEARCH_BASE,
) -> DataFrame:
    """Pages that the requested postcodes need and that are missing, failed or
    older than ``max_age`` at ``now`` (default: the latest fetch), each with
    the number of requests that need it."""
    c = collect.collect(spark, base, search_base, review_text=False, kinds=(SEARCH,))
    return due_pages(c.wanted, c.listings, tables.web_pages(spark, base), now, max_age, search_base)


def due_pages(
    wanted: DataFrame, listings: DataFrame, web_pages: DataFrame, now: dt.datetime | None = None,
    max_age: dt.timedelta = MAX_AGE, search_base: str = SEARCH_BASE,
) -> DataFrame:
    """:func:`pages_to_fetch` from requested postcodes, their listings and the
    fetches so far."""
    searches = wanted.select(
        F.lit(STAGE[SEARCH]).alias("stage"), search_url(F.col("postcode"), search_base).alias("url"), "requests"
    )
    demand = (
        listings.select("postcode", "nhs_url").distinct().join(wanted, "postcode")
        .groupBy("nhs_url").agg(F.sum("requests").alias("requests"))
    )
    children = F.array(
        F.struct(F.lit(STAGE[DETAILS]).alias("stage"), contact_url(F.col("nhs_url")).alias("url")),
        F.struct(F.lit(STAGE[REVIEWS]).alias("stage"), reviews_url(F.col("nhs_url")).alias("url")),
    )
    needed = searches.unionByName(demand.select(F.inline(children), "requests"))
    fetched = web_pages.groupBy("url").agg(
        F.max(F.when(F.col("http_status") == fetches.OK, F.col("fetched_at"))).alias("last_ok_at"),
        F.lit(True).alias("tried"),
    )
    moment = F.lit(now) if now else web_pages.agg(F.max("fetched_at")).scalar()
    reason = (
        F.when(F.col("tried").isNull(), "never_fetched")
        .when(F.col("last_ok_at").isNull(), "failed")
        .when(F.col("last_ok_at") < moment - F.lit(max_age), "expired")
    )
    return (
        needed.join(fetched, "url", "left")
        .select("stage", "url", reason.alias("reason"), "last_ok_at", "requests")
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- history


def practice_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each practice's contact details and hours over both
    crawls, with the time it held."""
    return versions(tables.contact_fetches(spark, base))


def versions(web_pages: DataFrame, search_base: str = SEARCH_BASE) -> DataFrame:
    """:func:`practice_history` over a table of fetched pages.

    A version is a longest run of neighbouring fetches with equal values, so a
    page that returns to an earlier state starts a new one. Pages are read
    where they are stored, and one that was fetched again unchanged only once.
    """
    fetched = extract.successful_fetches(web_pages, DETAILS, search_base).where(F.col("html").isNotNull())
    read = extract.read_bodies_once(fetched, DETAILS, keep=("page_id", "url", "fetched_at")).where(F.col("error").isNull())
    details = extract.details_from(read, keep=("page_id", "fetched_at"))
    values = F.struct("name", "address", "website", *summary.hours_columns())
    in_order = Window.partitionBy("nhs_url").orderBy("fetched_at", "page_id")
    states = details.select("nhs_url", "page_id", "fetched_at", values.alias("state"))
    starts = F.lag("state").over(in_order).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    numbered = states.withColumn("starts", starts.cast("bigint")).withColumn("version", F.sum("starts").over(in_order))
    runs = numbered.groupBy("nhs_url", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"), F.first("state").alias("state")
    )
    by_version = Window.partitionBy("nhs_url").orderBy("version")
    return runs.select(
        "nhs_url", "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"), "fetches", "state.*"
    )
