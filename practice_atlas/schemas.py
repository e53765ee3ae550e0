"""Fixed schemas of the tables the jobs read and write.

Types are never guessed from values: phone numbers stay text so leading
zeros survive, distances are doubles, review counts and ratings are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

OPENING_TIMES = T.StructType([T.StructField(d, T.StringType()) for d in WEEKDAYS])

LISTING_COLUMNS = [
    "id",
    "name",
    "nhs_url",
    "address",
    "phone_number",
    "distance_miles",
    "is_in_catchment",
]

LISTINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nhs_url", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("is_in_catchment", T.BooleanType()),
    ]
)

DETAILS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("opening_times", OPENING_TIMES),
        T.StructField("id", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("rating", T.LongType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("review_date", T.StringType()),
        T.StructField("review_content", T.StringType()),
        T.StructField("review_response", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)

HOURS_COLUMNS = [f"opening_times_{d}" for d in WEEKDAYS]
METRIC_COLUMNS = ["num_reviews", "avg_rating", "min_rating", "max_rating"]

SUMMARY_COLUMNS = ["postcode", *LISTING_COLUMNS, "website", *HOURS_COLUMNS, *METRIC_COLUMNS]

SUMMARY = T.StructType(
    [T.StructField("postcode", T.StringType())]
    + list(LISTINGS.fields)
    + [T.StructField("website", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in HOURS_COLUMNS]
    + [
        T.StructField("num_reviews", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("min_rating", T.LongType()),
        T.StructField("max_rating", T.LongType()),
    ]
)

REJECTED = T.StructType([T.StructField("postcode", T.StringType()), T.StructField("reason", T.StringType())])


def with_postcode(schema: T.StructType) -> T.StructType:
    """``schema`` with a leading ``postcode`` column."""
    return T.StructType([T.StructField("postcode", T.StringType())] + list(schema.fields))
