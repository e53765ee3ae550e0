"""Operators over the stored per-postcode files (listings, details, reviews).

Each input carries ``postcode`` taken from its file name (see
:func:`practice_atlas.sources.tables.stored_rows`). Practice keys are
``(postcode, id)`` because each postcode's files hold their own copy of a
practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_atlas.functions.text import normalise_postcode, plain_decimal
from practice_atlas.functions.urls import contact_url, reviews_url
from practice_atlas.schemas import HOURS_COLUMNS, LISTING_COLUMNS, WEEKDAYS

FILE_KEYS = ["postcode", "id"]


def typed_listings(listing_rows: DataFrame) -> DataFrame:
    """Stored listing rows in the fixed listings schema.

    Text columns are kept exactly (leading zeros, ``''`` and nulls survive);
    ``distance_miles`` becomes a double only when it is a plain decimal.
    """
    return listing_rows.select(
        "postcode",
        "id",
        "name",
        "nhs_url",
        "address",
        "phone_number",
        plain_decimal(F.col("distance_miles")).alias("distance_miles"),
        "is_in_catchment",
    )


def select_postcode(rows: DataFrame, postcode: str) -> DataFrame:
    """Rows of the one stored postcode ``postcode`` (spaces deleted, case kept)."""
    wanted = normalise_postcode(F.lit(postcode))
    return rows.where(F.col("postcode") == wanted)


def flatten_opening_hours(details_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Seven ``opening_times_<day>`` columns from the struct, Monday first."""
    keep = keep if keep is not None else ["postcode", "id"]
    return details_rows.select(
        *keep,
        *[F.col("opening_times").getField(d).alias(f"opening_times_{d}") for d in WEEKDAYS],
    )


def listing_counts(listing_rows: DataFrame) -> DataFrame:
    """Per stored postcode: listing rows, those in the catchment, distinct ids."""
    return listing_rows.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("is_in_catchment")).alias("catchment_listings"),
        F.count_distinct("id").alias("practices"),
    )


def practice_postcodes(listing_rows: DataFrame) -> DataFrame:
    """Per practice id: the sorted postcodes whose files list it.

    Rows are first reduced to one per (id, postcode), so a practice listed in
    a large share of all files is pre-aggregated before its final group.
    """
    pairs = (
        listing_rows.where(F.col("id").isNotNull())
        .groupBy("id", "postcode")
        .agg(F.bool_or("is_in_catchment").alias("in_catchment"))
    )
    return pairs.groupBy("id").agg(
        F.sort_array(F.collect_list("postcode")).alias("postcodes"),
        F.count(F.lit(1)).alias("postcode_count"),
        F.count_if(F.col("in_catchment")).alias("catchment_count"),
    )


def duplicate_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows occurring twice or more (null equals null), with
    ``copies``."""
    return (
        rows.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def listing_field_completeness(listing_rows: DataFrame) -> DataFrame:
    """Per stored postcode: rows, and how many lack each optional field."""
    return listing_rows.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("address").isNull()).alias("null_address"),
        F.count_if(F.col("address") == "").alias("empty_address"),
        F.count_if(F.col("phone_number").isNull()).alias("null_phone"),
        F.count_if(F.col("phone_number") == "").alias("empty_phone"),
        F.count_if(F.col("distance_miles").isNull()).alias("null_distance"),
    )


def child_page_urls(listings: DataFrame) -> DataFrame:
    """Contact and reviews URLs per distinct (id, nhs_url) of valid listings."""
    return (
        listings.where(F.col("id").isNotNull() & F.col("nhs_url").isNotNull() & (F.col("nhs_url") != ""))
        .select("id", "nhs_url")
        .distinct()
        .select(
            "id",
            "nhs_url",
            contact_url(F.col("nhs_url")).alias("contact_url"),
            reviews_url(F.col("nhs_url")).alias("reviews_url"),
        )
    )


def listing_keys(listing_rows: DataFrame) -> DataFrame:
    """Distinct (postcode, id) of listings with an id."""
    return listing_rows.where(F.col("id").isNotNull()).select(*FILE_KEYS).distinct()


def orphan_details(details_rows: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Details rows whose (postcode, id) no listing of that postcode has."""
    return details_rows.join(listing_keys(listing_rows), FILE_KEYS, "left_anti").select(
        "postcode", "id", "name", "address"
    )


def orphan_reviews(review_rows: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Per (postcode, id) of reviews without a listing: rows and rated rows.

    Reviews are aggregated to one row per key before the anti join.
    """
    per_key = review_rows.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated")
    )
    return per_key.join(listing_keys(listing_rows), FILE_KEYS, "left_anti")


def details_drift(details_rows: DataFrame) -> DataFrame:
    """Practices whose stored details differ between the files that copy them.

    A variant is a distinct combination of name, address, website and the
    seven weekday fields (null equals null, so a null struct is the variant
    with seven nulls).
    """
    variant = F.struct(
        "name",
        "address",
        "website",
        *[F.col("opening_times").getField(d).alias(d) for d in WEEKDAYS],
    )
    return (
        details_rows.groupBy("id")
        .agg(F.count_distinct(variant).alias("variants"), F.count_distinct("source_file").alias("files"))
        .where(F.col("variants") >= 2)
    )


def review_copy_drift(review_rows: DataFrame) -> DataFrame:
    """Practices whose review copies differ in size between the files holding them."""
    per_file = review_rows.groupBy("id", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("n").alias("min_reviews"),
            F.max("n").alias("max_reviews"),
        )
        .where(F.col("min_reviews") != F.col("max_reviews"))
    )


__all__ = [
    "FILE_KEYS",
    "HOURS_COLUMNS",
    "LISTING_COLUMNS",
    "child_page_urls",
    "details_drift",
    "duplicate_rows",
    "flatten_opening_hours",
    "listing_counts",
    "listing_field_completeness",
    "listing_keys",
    "orphan_details",
    "orphan_reviews",
    "practice_postcodes",
    "review_copy_drift",
    "select_postcode",
    "typed_listings",
]
