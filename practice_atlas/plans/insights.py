"""What the directory says about practices beyond the comparison table: what a
closure would mean, when someone is open, when ratings turned, what reviews talk
about, and every review ever collected."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas import schemas
from practice_atlas.functions.urls import REVIEWS_FILE_SUFFIX
from practice_atlas.operators import extract, hours
from practice_atlas.operators.extract import DETAILS, REVIEWS, SEARCH
from practice_atlas.plans import collect
from practice_atlas.session import materialise, new_run_dir
from practice_atlas.sources import files, raw_files, tables

# ---------------------------------------------------------------- closures


def closure_impact(spark: SparkSession, base: str) -> DataFrame:
    """Which practice the postcodes of each practice would turn to if it closed."""
    c = collect.collect(spark, base, review_text=False, kinds=(SEARCH,))
    return closures(c.wanted, c.listings)


def closures(wanted: DataFrame, listings: DataFrame) -> DataFrame:
    """:func:`closure_impact` from requested postcodes and their listings.

    A postcode's catchment practices stand in its own row, nearest first, so each
    one's replacement is the first of the others: the first of all, or for that
    one the second.
    """
    nearest = (
        listings.where("is_in_catchment").groupBy("postcode", "id").agg(F.min("distance_miles").alias("miles"))
        .groupBy("postcode")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("miles").isNull().alias("unknown"), "miles", "id"))).alias("near"))
    )
    first = F.get("near", 0)
    turns = F.transform(
        "near", lambda own: F.struct(own["id"].alias("id"), F.when(own["id"] == first["id"], F.get("near", 1)).otherwise(first).alias("next"))
    )
    return (
        nearest.join(wanted, "postcode").select("requests", F.inline(turns))
        .groupBy("id", F.col("next.id").alias("next_id"))
        .agg(F.count(F.lit(1)).alias("postcodes"), F.sum("requests").alias("requests"), F.avg("next.miles").alias("avg_miles"))
    )


# ---------------------------------------------------------------- opening hours

WEEK = 7 * hours.DAY


def catchment_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    """When at least one catchment practice of each requested postcode is open."""
    c = collect.collect(spark, base, review_text=False, kinds=(SEARCH, DETAILS))
    return open_stretches(c.listings, c.details)


def open_stretches(listings: DataFrame, details: DataFrame) -> DataFrame:
    """:func:`catchment_opening_hours` from listings and the details of the listed practices.

    A practice's periods are placed on the week once, before its postcodes take
    them. In each postcode, a stretch begins where a period opens after all
    earlier ones have closed.
    """
    days = F.array(*[F.struct(F.lit(i * hours.DAY).alias("midnight"), F.col("opening_times")[d].alias("hours")) for i, d in enumerate(schemas.WEEKDAYS)])
    periods = details.select("id", "nhs_url", F.inline(days)).select("id", "nhs_url", "midnight", F.inline(hours.periods(F.col("hours"))))
    opens, closes = F.col("midnight") + F.col("opens"), F.col("midnight") + F.col("closes")
    piece = lambda start, end: F.struct(start.cast("bigint").alias("opens"), end.cast("bigint").alias("closes"))
    # What runs past the end of Sunday falls at the start of Monday.
    placed = F.when(closes > WEEK, F.array(piece(opens, F.lit(WEEK)), piece(F.lit(0), closes - WEEK))).otherwise(F.array(piece(opens, closes)))
    on_week = periods.select("id", "nhs_url", F.inline(placed)).distinct()
    open_ = listings.where("is_in_catchment").select("postcode", "id", "nhs_url").distinct().join(on_week, ["id", "nhs_url"])
    in_order = Window.partitionBy("postcode").orderBy("opens", "closes")
    before = F.max("closes").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("opens") > before, F.lit(True)).cast("int")
    stretches = open_.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("postcode", "_stretch").agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes"), F.count_distinct("id").alias("practices")
    ).drop("_stretch")


# ---------------------------------------------------------------- turning points


def rating_turning_points(spark: SparkSession, base: str) -> DataFrame:
    """When the ratings of each practice changed most."""
    return turning_points(collect.collect(spark, base, kinds=(SEARCH, REVIEWS)).reviews)


# Workers get this module's functions with their tasks and needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TURN = "id string, turned_on date, reviews_before bigint, avg_before double, reviews_after bigint, avg_after double"


def _greatest_gain(days: pa.Table) -> pa.Table:
    """The turning point of one practice from its days with reviews. Gains are
    fractions, compared exactly in whole numbers of any size."""
    rows = days.sort_by("day").to_pylist()
    n_all, sum_all = sum(r["n"] for r in rows), sum(r["stars"] for r in rows)
    best, found, m, s = (0, 1), None, 0, 0
    for earlier, row in zip(rows, rows[1:]):
        m, s = m + earlier["n"], s + earlier["stars"]
        n, t = n_all - m, sum_all - s
        gain = ((n * s - m * t) ** 2, m * n)
        if gain[0] * best[1] > best[0] * gain[1]:
            best, found = gain, {"id": row["id"], "turned_on": row["day"], "reviews_before": m, "avg_before": s / m, "reviews_after": n, "avg_after": t / n}
    schema = pa.schema([("id", pa.string()), ("turned_on", pa.date32()), ("reviews_before", pa.int64()), ("avg_before", pa.float64()),
                        ("reviews_after", pa.int64()), ("avg_after", pa.float64())])
    return pa.Table.from_pylist([found] if found else [], schema)


def turning_points(reviews: DataFrame) -> DataFrame:
    """:func:`rating_turning_points` from reviews with ``id``, ``rating`` and ``review_date``.

    Reviews are added up by day first, so a practice sends as many rows as it
    has days with reviews, however many reviews these have.
    """
    rated = reviews.select("id", F.to_date("review_date", "dd/MM/yyyy").alias("day"), "rating").dropna(subset=["day", "rating"])
    days = rated.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    return days.groupBy("id").applyInArrow(_greatest_gain, _TURN)


# ---------------------------------------------------------------- words

WORD = r"[\p{L}\p{M}]+"
MOST_WORDS, LEAST_REVIEWS = 10, 2


def review_words(spark: SparkSession, base: str) -> DataFrame:
    """The words that set each practice's reviews apart."""
    return telling_words(collect.collect(spark, base, kinds=(SEARCH, REVIEWS)).reviews)


def telling_words(reviews: DataFrame, most: int = MOST_WORDS, least: int = LEAST_REVIEWS) -> DataFrame:
    """:func:`review_words` from reviews with ``id``, ``review_title`` and ``review_content``.

    A word's weight is the number of the practice's reviews with it, times the
    logarithm of how rare it is among practices.
    """
    text = F.lower(F.concat_ws(" ", "review_title", "review_content"))
    words = reviews.select("id", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))).alias("word"))
    counts = materialise(words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("reviews")), "review_words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("practices"))
    practices = reviews.select("id").distinct().count()
    score = F.round(F.col("reviews") * F.log(F.lit(float(practices)) / F.col("practices")), 9)
    scored = counts.where(F.col("reviews") >= least).join(spread.where(F.col("practices") < practices), "word")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "word"))
    return (
        scored.withColumn("score", score).where("score > 0").withColumn("_place", place).where(F.col("_place") <= most)
        .select("id", "word", "reviews", "practices", "score")
    )


# ---------------------------------------------------------------- archive

_REVIEW = ["id", "rating", "review_title", "review_date", "review_content"]


def archive(copies: DataFrame) -> DataFrame:
    """One row for each distinct review among ``copies`` (``collection`` and the
    columns of a review) with the number of collections that hold it."""
    said = F.coalesce(*[F.col(c).cast("string") for c in _REVIEW[1:]]).isNotNull()
    return copies.where(F.col("id").isNotNull() & said).groupBy(*_REVIEW).agg(
        F.max("review_response").alias("review_response"), F.count_distinct("collection").alias("collections")
    )


def review_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every review ever collected: from stored reviews, from the collector's files
    and from all fetches of reviews pages, not just the latest.

    Writes the archive, and the names of the reviews files that couldn't be read,
    to ``out``. A page that was fetched again unchanged is read once.
    """
    out = out or new_run_dir(spark, "review_archive")
    columns = ["collection", *_REVIEW, "review_response"]
    stored = tables.read_table(spark, base, tables.SURGERY_REVIEWS).withColumn("collection", F.concat(F.lit("stored "), "source_file"))

    raw = tables.read_table(spark, base, tables.RAW_FILES).where(F.col("source_file").endswith(REVIEWS_FILE_SUFFIX))
    parsed = raw.select("source_file", raw_files.json_objects(F.col("content"), schemas.REVIEWS).alias("rows"))
    files.write_json(parsed.where(F.col("rows").isNull()).select("source_file"), f"{out}/skipped")
    written = parsed.select(F.concat(F.lit("file "), "source_file").alias("collection"), F.inline("rows"))

    fetched = extract.successful_fetches(tables.web_pages(spark, base), REVIEWS)
    read = extract.read_bodies_once(fetched, REVIEWS, keep=("page_id", "url")).where(F.col("error").isNull())
    listed = tables.read_table(spark, base, tables.GP_LISTINGS).select("id", "nhs_url").where(F.col("id").isNotNull()).distinct()
    shown = extract.reviews_from(read, keep=("page_id",)).join(listed, "nhs_url")
    shown = shown.withColumn("collection", F.concat(F.lit("page "), "page_id"))

    copies = stored.select(*columns).unionByName(written.select(*columns)).unionByName(shown.select(*columns))
    archive(copies).select(*_REVIEW, "review_response", "collections").write.parquet(f"{out}/archive")
    return spark.read.parquet(f"{out}/archive")
