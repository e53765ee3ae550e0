"""Collection from stored pages: requested postcodes -> search pages ->
listings -> contact and reviews pages -> details, reviews and failures.

The collector's per-postcode loop becomes joins on URL: each wanted URL is
resolved to the fetch standing for it, every page is read once however many
postcodes want it, and a failed or incomplete page gives an ``errors`` row
instead of stopping the run. One run serves any number of postcodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.functions.urls import CONTACT_SUFFIX, SEARCH_BASE, contact_url, reviews_url, search_url
from practice_atlas.operators import extract, fetches, requests, stored, summary
from practice_atlas.operators.extract import DETAILS, KINDS, REVIEWS, SEARCH, STAGE
from practice_atlas.operators.page_filter import only_wanted
from practice_atlas.session import remove_staged, staged
from practice_atlas.schemas import WEEKDAYS
from practice_atlas.sources import tables

ID_KEY = ["id"]
LISTING_COLUMNS = ["postcode", *extract.LISTING_OUTPUT]
DETAILS_COLUMNS = ["id", "nhs_url", "name", "address", "website", "opening_times"]
REVIEWS_COLUMNS = ["id", "nhs_url", "review_index", *extract.REVIEW_OUTPUT]


@dataclass
class Collection:
    """The tables one collection run produces. Details or reviews are None if
    their pages weren't asked for."""

    listings: DataFrame
    details: DataFrame | None
    reviews: DataFrame | None
    errors: DataFrame
    wanted: DataFrame
    search_pages: DataFrame
    #: Folders in which the pages read are kept; all tables above come from there.
    kept: list[str]

    def discard(self) -> None:
        """Delete the kept pages, once nothing reads the tables any more."""
        for path in self.kept:
            remove_staged(self.wanted.sparkSession, path)


def _missing(urls: DataFrame, current: DataFrame, stage: str) -> DataFrame:
    """missing_page for each wanted URL without a page."""
    return urls.join(current.select("url"), "url", "left_anti").select(
        F.lit(stage).alias("stage"), "url", F.lit("missing_page").alias("reason")
    )


def listings_for(wanted: DataFrame, web_pages: DataFrame, base: str = SEARCH_BASE) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """(listing rows, failures, the search pages read, their folder) for ``wanted`` postcodes.

    Only these postcodes' pages are read. What is read is written once, so later
    steps take stored rows and a lost executor never sends them back to the
    page bodies.
    """
    urls = wanted.select(search_url(F.col("postcode"), base).alias("url")).distinct()
    read, path = staged(extract.current_pages_of_all_kinds(web_pages, base, False, (SEARCH,), urls), "search_pages")
    current = extract.of_kind(read, SEARCH)
    listings = extract.listings_from(current, base).select(*LISTING_COLUMNS)
    return listings, _missing(urls, current, STAGE[SEARCH]).unionByName(extract.search_errors(current, base)), current, path


_CHILDREN = {
    DETAILS: (contact_url, extract.details_from, DETAILS_COLUMNS),
    REVIEWS: (reviews_url, extract.reviews_from, REVIEWS_COLUMNS),
}


def children_of(
    listings: DataFrame, web_pages: DataFrame, kinds: tuple[str, ...], base: str = SEARCH_BASE, review_text: bool = True
) -> tuple[dict[str, DataFrame], DataFrame, list[str]]:
    """What the pages of ``kinds`` say about every distinct (id, nhs_url) listed,
    their failures, and the folders that hold what was read. Both kinds of pages
    are read in one scan."""
    pairs, pairs_path = staged(listings.select("id", "nhs_url").distinct(), "listed_practices")
    urls = {k: pairs.select("id", "nhs_url", _CHILDREN[k][0](F.col("nhs_url")).alias("url")) for k in kinds}
    wanted = reduce(DataFrame.unionByName, [u.select("url") for u in urls.values()])
    read, path = staged(extract.current_pages_of_all_kinds(web_pages, base, review_text, kinds, wanted), "practice_pages")
    rows, errors = {}, []
    for kind, own in urls.items():
        current = extract.of_kind(read, kind)
        _, values, columns = _CHILDREN[kind]
        rows[kind] = own.join(values(current.where(F.col("error").isNull())).drop("nhs_url"), "url").select(*columns)
        errors += [_missing(own.select("url").distinct(), current, STAGE[kind]), extract.problems_of(current, kind)]
    return rows, reduce(DataFrame.unionByName, errors), [pairs_path, path]


def collect(
    spark: SparkSession, base: str, search_base: str = SEARCH_BASE, review_text: bool = True, kinds: tuple[str, ...] = KINDS
) -> Collection:
    """Collect listings, details, reviews and failures for every requested postcode.

    With ``review_text`` False reviews pages are read for ratings only (all
    that review metrics need) and the review text columns are null. Of the pages
    that practices have, only those of ``kinds`` are read.
    """
    wanted = requests.wanted_postcodes(tables.search_requests(spark, base))
    return _collect(wanted, wanted, None, tables.web_pages(spark, base), search_base, review_text, kinds)


def _collect(
    wanted: DataFrame, todo: DataFrame, reused: DataFrame | None, web_pages: DataFrame, base: str, review_text: bool, kinds: tuple[str, ...]
) -> Collection:
    """The ``wanted`` postcodes collected; only those of ``todo`` from their
    search pages, the others' listings are ``reused``."""
    listings, errors, search_pages, path = listings_for(todo, web_pages, base)
    if reused is not None:
        listings = reused.unionByName(listings)
    rows, kept = {}, [path]
    children = tuple(k for k in kinds if k in _CHILDREN)
    if children:
        rows, child_errors, paths = children_of(listings, web_pages, children, base, review_text)
        errors, kept = errors.unionByName(child_errors), kept + paths
    return Collection(listings, rows.get(DETAILS), rows.get(REVIEWS), errors, wanted, search_pages, kept)


# ---------------------------------------------------------------- registered jobs


def collect_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """Practice listings of every requested postcode, from stored search pages."""
    return collect(spark, base, review_text=False, kinds=(SEARCH,)).listings


def collect_details(spark: SparkSession, base: str) -> DataFrame:
    """Contact details and hours, once per listed (id, nhs_url)."""
    return collect(spark, base, review_text=False, kinds=(SEARCH, DETAILS)).details


def collect_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, once per listed (id, nhs_url)."""
    return collect(spark, base, kinds=(SEARCH, REVIEWS)).reviews


def collect_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every failure met while collecting the requested postcodes."""
    return collect(spark, base, review_text=False).errors


def metrics_by_id(reviews: DataFrame) -> DataFrame:
    return summary.review_metrics(reviews.select("id", "rating"), ID_KEY)


def summary_from(c: Collection) -> DataFrame:
    """The comparison table of a collection: keys are ``id`` alone, since each
    practice's pages are read once."""
    return summary.summarise(c.listings, c.details, c.reviews, ID_KEY)


def pages_to_summary(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table straight from requests and stored pages."""
    return summary_from(collect(spark, base, review_text=False))


def practice_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per collected practice: postcodes listing it, and its review metrics."""
    c = collect(spark, base, review_text=False, kinds=(SEARCH, REVIEWS))
    per_postcode = c.listings.groupBy("id", "postcode").agg(F.bool_or("is_in_catchment").alias("c"))
    reach = per_postcode.groupBy("id").agg(
        F.count(F.lit(1)).alias("postcodes"), F.count_if(F.col("c")).alias("catchment_postcodes")
    )
    return summary.zero_fill_metrics(reach.join(metrics_by_id(c.reviews), ID_KEY, "left")).select(
        "id", "postcodes", "catchment_postcodes", "num_reviews", "avg_rating", "min_rating", "max_rating"
    )


def _rated_choice(order: Column) -> Column:
    """Sort key of a rated practice: ``order`` on the mean rating first,
    then more reviews, then the smaller id; its metrics ride along."""
    return F.struct(
        order.alias("k"), (-F.col("num_reviews")).alias("more"), F.col("id"),
        "avg_rating", "num_reviews", "min_rating", "max_rating",
    )


def catchment_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per requested postcode: how many listed practices are in its catchment
    and how many are not, how many of the catchment ones have a rating, and
    the review metrics of the best and the worst rated of those (by mean
    rating; ties go to more reviews, then the smaller id). A postcode served
    poorly by its catchment shows a low best mean, or no rated practice.

    Every requested postcode has a row: zero counts and null best and worst
    when nothing is listed. Metrics are computed once per practice and joined
    to the listings; the choice per postcode is a grouped minimum, which
    Spark combines partially before the shuffle.
    """
    c = collect(spark, base, review_text=False, kinds=(SEARCH, REVIEWS))
    return coverage(c.wanted, c.listings, c.reviews)


def coverage(wanted: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`catchment_coverage` from requested postcodes, their listings
    and the reviews of the listed practices."""
    per_listing = listings.groupBy("postcode", "id").agg(F.bool_or("is_in_catchment").alias("in_catchment"))
    rated = per_listing.join(metrics_by_id(reviews), ID_KEY, "left")
    rated_in = F.col("in_catchment") & F.col("avg_rating").isNotNull()
    per_postcode = rated.groupBy("postcode").agg(
        F.count_if(F.col("in_catchment")).alias("catchment_practices"),
        F.count_if(~F.col("in_catchment")).alias("other_practices"),
        F.count_if(rated_in).alias("rated_catchment_practices"),
        F.min(F.when(rated_in, _rated_choice(-F.col("avg_rating")))).alias("best"),
        F.min(F.when(rated_in, _rated_choice(F.col("avg_rating")))).alias("worst"),
    )
    zero = F.lit(0).cast("bigint")
    return wanted.select("postcode").join(per_postcode, "postcode", "left").select(
        "postcode",
        *[F.coalesce(F.col(n), zero).alias(n)
          for n in ("catchment_practices", "other_practices", "rated_catchment_practices")],
        *[F.col(f"{end}.{m}").alias(f"{end}_{m}") for end in ("best", "worst")
          for m in ("id", "avg_rating", "num_reviews", "min_rating", "max_rating")],
    )


def travel_distances(spark: SparkSession, base: str) -> DataFrame:
    """Per requested postcode: how many practices are listed, the distance
    to the nearest of them and to the nearest in its catchment, how many lie
    within 1 and within 2 miles, and how many have no stated distance.

    A practice listed more than once under a postcode counts once, at its
    least distance, and is in the catchment if any of its rows is. Every
    requested postcode has a row (zero counts and null distances when
    nothing is listed).
    """
    c = collect(spark, base, review_text=False, kinds=(SEARCH,))
    return distances(c.wanted, c.listings)


def distances(wanted: DataFrame, listings: DataFrame) -> DataFrame:
    """:func:`travel_distances` from requested postcodes and their listings."""
    per_listing = listings.groupBy("postcode", "id").agg(
        F.min("distance_miles").alias("miles"), F.bool_or("is_in_catchment").alias("in_catchment")
    )
    miles = F.col("miles")
    per_postcode = per_listing.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("practices"),
        F.min(miles).alias("nearest_miles"),
        F.min(F.when(F.col("in_catchment"), miles)).alias("nearest_catchment_miles"),
        F.count_if(miles <= 1).alias("within_1_mile"),
        F.count_if(miles <= 2).alias("within_2_miles"),
        F.count_if(miles.isNull()).alias("unknown_distance"),
    )
    counts = ("practices", "within_1_mile", "within_2_miles", "unknown_distance")
    zero = F.lit(0).cast("bigint")
    return wanted.select("postcode").join(per_postcode, "postcode", "left").select(
        "postcode", "practices", "nearest_miles", "nearest_catchment_miles",
        "within_1_mile", "within_2_miles", "unknown_distance",
    ).withColumns({n: F.coalesce(F.col(n), zero) for n in counts})


def postcodes_without_results(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Requested postcodes yielding no listings: missing page or no results."""
    c = collect(spark, base, search_base, review_text=False, kinds=(SEARCH,))
    chosen = c.search_pages.select("url")
    empty = c.wanted.join(c.listings.select("postcode").distinct(), "postcode", "left_anti")
    with_url = empty.select("postcode", "requests", search_url(F.col("postcode"), search_base).alias("url"))
    return with_url.join(chosen.withColumn("found", F.lit(True)), "url", "left").select(
        "postcode",
        F.when(F.col("found").isNull(), F.lit("missing_page")).otherwise(F.lit("no_results")).alias("reason"),
        "requests",
    )


def reviews_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Reviews and mean rating per collected practice and month."""
    reviews = collect(spark, base, kinds=(SEARCH, REVIEWS)).reviews.where(F.col("review_date").isNotNull())
    month = F.concat(F.substring("review_date", 7, 4), F.lit("-"), F.substring("review_date", 4, 2))
    return reviews.groupBy("id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating")
    )


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per collected practice with at least one review: its reviews, how
    many carry each star rating from 1 to 5, how many carry another rating,
    and how many carry none; a mean rating can hide a split of opinion that
    these counts show."""
    return rating_counts(collect(spark, base, review_text=False, kinds=(SEARCH, REVIEWS)).reviews)


def rating_counts(reviews: DataFrame) -> DataFrame:
    """:func:`rating_distribution` over review rows with ``id`` and ``rating``."""
    rating = F.col("rating")
    return reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(rating == k).alias(f"stars_{k}") for k in range(1, 6)],
        F.count_if(~rating.between(1, 5)).alias("other_rating"),
        F.count_if(rating.isNull()).alias("unrated"),
    )


def review_response_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per collected practice: reviews and how many carry a real reply."""
    return collect(spark, base, kinds=(SEARCH, REVIEWS)).reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_response").alias("responses")
    )


def resume(
    spark: SparkSession, base: str, search_base: str = SEARCH_BASE, review_text: bool = True, kinds: tuple[str, ...] = KINDS
) -> Collection:
    """Collection that reuses stored listing files for postcodes already done.

    Postcodes with a stored listings file take that file's rows (repeats
    kept, rows without id left out) without reading their search page; the
    others are collected from pages. Details and reviews are always read
    again from pages. Rerunning after a stop gives the same rows, since
    both inputs are stored tables.
    """
    stored_rows = stored.typed_listings(tables.listing_rows(spark, base))
    return resume_from(spark, base, stored_rows, search_base, review_text, kinds)


def resume_from(
    spark: SparkSession, base: str, stored_rows: DataFrame, search_base: str = SEARCH_BASE, review_text: bool = True,
    kinds: tuple[str, ...] = KINDS,
) -> Collection:
    """:func:`resume` with the listings that an earlier run left behind."""
    wanted = requests.wanted_postcodes(tables.search_requests(spark, base))
    reused = stored_rows.join(wanted.select("postcode"), "postcode", "left_semi").where(F.col("id").isNotNull())
    todo = wanted.join(stored_rows.select("postcode").distinct(), "postcode", "left_anti")
    return _collect(wanted, todo, reused.select(*LISTING_COLUMNS), tables.web_pages(spark, base), search_base, review_text, kinds)


def resume_collection(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows of a resumed collection."""
    return resume(spark, base, review_text=False, kinds=(SEARCH,)).listings


# ---------------------------------------------------------------- page-level reports


def practice_review_metrics(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Review metrics of every stored reviews page, listed or not.

    Each page's reviews sit in one row after reading, so the metrics are
    computed within that row and need no shuffle of reviews.
    """
    current = extract.current_pages(tables.web_pages(spark, base), REVIEWS, search_base, with_text=False)
    per_page = extract.page_metrics(current.where(F.col("error").isNull()))
    return per_page.select(
        extract.nhs_url_of(F.col("url"), extract.REVIEWS_SUFFIX).alias("nhs_url"),
        F.col("rows").alias("num_reviews"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).otherwise(F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("min_rating"), F.lit(0).cast("bigint")).alias("min_rating"),
        F.coalesce(F.col("max_rating"), F.lit(0).cast("bigint")).alias("max_rating"),
    )


def _end_pages(ends: DataFrame) -> DataFrame:
    return ends.select(F.explode(F.array("first_page_id", "last_page_id")).alias("page_id"))


def _at_both_ends(ends: DataFrame, values: DataFrame) -> DataFrame:
    """``url, first_fetched_at, last_fetched_at, first, last``: the ``value`` of
    the page at either end of each URL's fetches, for URLs that have both.

    Both ends are looked up in one join, so pages are read once."""
    wanted = ends.select(
        "url", "first_fetched_at", "last_fetched_at",
        F.inline(F.array(*[F.struct(F.col(f"{e}_page_id").alias("page_id"), F.lit(e).alias("end")) for e in ("first", "last")])),
    )
    found = wanted.join(values.select("page_id", F.struct("value").alias("v")), "page_id")
    at = {e: F.first(F.when(F.col("end") == e, F.col("v")), ignorenulls=True).alias(e) for e in ("first", "last")}
    both = found.groupBy("url", "first_fetched_at", "last_fetched_at").agg(*at.values()).dropna(subset=["first", "last"])
    return both.select("url", "first_fetched_at", "last_fetched_at", *[F.col(e)["value"].alias(e) for e in at])


def review_page_growth(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """How reviews pages fetched twice or more changed between first and latest fetch."""
    web_pages = tables.web_pages(spark, base)
    narrow = web_pages.select("url", "page_id", "fetched_at", "http_status")
    ends = fetches.first_and_last_ok(extract.successful_fetches(narrow, REVIEWS, search_base))
    ok = only_wanted(extract.successful_fetches(web_pages, REVIEWS, search_base), _end_pages(ends))
    counts = extract.read_pages(ok, REVIEWS, with_text=False).select(
        "page_id", F.coalesce(F.size("page.reviews"), F.lit(0)).cast("bigint").alias("value")
    )
    return _at_both_ends(ends, counts).withColumnsRenamed({"first": "first_reviews", "last": "last_reviews"})


def practice_hours_changes(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Contact pages fetched successfully twice or more, in either crawl, whose weekday hours
    differ between the first and the latest of those fetches: one row per
    page and changed day, with the hours at both ends (null for a day the
    table does not list).

    Pages are read where they are stored and only their seven hours strings
    travel to the join, so page bodies are never shuffled. A page the reader cannot read at either end has no row here;
    ``page_errors`` reports it.
    """
    return hours_changes(tables.contact_fetches(spark, base), search_base)


def hours_changes(web_pages: DataFrame, search_base: str = SEARCH_BASE) -> DataFrame:
    """:func:`practice_hours_changes` over a table of fetched pages."""
    narrow = web_pages.select("url", "page_id", "fetched_at", "http_status")
    ends = fetches.first_and_last_ok(extract.successful_fetches(narrow, DETAILS, search_base))
    ok = only_wanted(extract.successful_fetches(web_pages, DETAILS, search_base), _end_pages(ends))
    pages = extract.read_pages(ok, DETAILS)
    entries = F.coalesce(extract.hour_entries(F.col("page.hour_rows")), F.array())
    hours = pages.where(F.col("error").isNull()).select("page_id", extract.opening_times(entries).alias("value"))
    days = F.array(
        *[
            F.struct(
                F.lit(d).alias("day"), F.col("first").getField(d).alias("first_hours"),
                F.col("last").getField(d).alias("last_hours"),
            )
            for d in WEEKDAYS
        ]
    )
    changed = F.filter(days, lambda x: ~x["first_hours"].eqNullSafe(x["last_hours"]))
    return _at_both_ends(ends, hours).select(
        extract.nhs_url_of(F.col("url"), CONTACT_SUFFIX).alias("nhs_url"),
        "first_fetched_at", "last_fetched_at", F.inline(changed),
    )


def search_result_changes(spark: SparkSession, base: str, search_base: str = SEARCH_BASE) -> DataFrame:
    """Practices added, removed and kept between first and latest search page fetch."""
    web_pages = tables.web_pages(spark, base)
    narrow = web_pages.select("url", "page_id", "fetched_at", "http_status")
    ends = fetches.first_and_last_ok(extract.successful_fetches(narrow, SEARCH, search_base))
    ok = only_wanted(extract.successful_fetches(web_pages, SEARCH, search_base), _end_pages(ends))
    pages = extract.read_pages(ok, SEARCH)
    ids = pages.select("page_id", extract.kept_ids(F.col("page.items")).alias("value"))
    a = F.coalesce(F.col("first"), F.array().cast("array<string>"))
    b = F.coalesce(F.col("last"), F.array().cast("array<string>"))
    return _at_both_ends(ends, ids).select(
        "url",
        F.size(F.array_except(b, a)).cast("bigint").alias("added"),
        F.size(F.array_except(a, b)).cast("bigint").alias("removed"),
        F.size(F.array_intersect(a, b)).cast("bigint").alias("kept"),
    )


def practice_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One row per collected practice page (id, nhs_url): its contact
    details and weekday hours, review metrics of the practice, and how many
    requested postcodes list it (in their catchment or not).

    The postcode-level comparison table repeats a practice under every
    postcode that lists it; this is the same information once per practice.
    Practices whose contact page is missing have null details.
    """
    c = collect(spark, base, review_text=False)
    reach = (
        c.listings.groupBy("id", "nhs_url", "postcode")
        .agg(F.bool_or("is_in_catchment").alias("c"))
        .groupBy("id", "nhs_url")
        .agg(F.count(F.lit(1)).alias("postcodes"), F.count_if(F.col("c")).alias("catchment_postcodes"))
    )
    details = c.details.select("id", "nhs_url", "name", "address", "website", *summary.hours_columns())
    metrics = metrics_by_id(c.reviews)
    joined = reach.join(details, ["id", "nhs_url"], "left").join(metrics, ID_KEY, "left")
    return summary.zero_fill_metrics(joined).select(
        "id", "nhs_url", "name", "address", "website", *[f"opening_times_{d}" for d in WEEKDAYS],
        "postcodes", "catchment_postcodes", "num_reviews", "avg_rating", "min_rating", "max_rating",
    )
