"""The comparison table and data-quality checks on a four-practice dataset
(practices, addresses and reviews made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from practice_atlas import schemas
from practice_atlas.operators import summary

KEYS = ["postcode", "id"]

LISTINGS = [
    ("ZZ11AA", "A001", "Alder Surgery", "https://directory.example/gp/A001", "1 High St, Town", "020 7946 0001", 0.4, True),
    ("ZZ11AA", "A002", "Birch Practice", "https://directory.example/gp/A002", '2 "Old" Rd, Town', "02079460002", 1.2, True),
    ("ZZ11AA", "A003", "Cedar Clinic", "https://directory.example/gp/A003", "3 Mill Ln, Town", None, None, False),
    ("ZZ11AA", "A004", "Dale Centre", "https://directory.example/gp/A004", None, "020 7946 0004", 2.0, False),
]

FULL_WEEK = ("8am to 1pm 2pm to 6pm", "8am to 6pm", "8am to 6pm", "8am to 6pm", "8am to 5pm", "9am to 12pm", "Closed")
DETAILS = [
    ("ZZ11AA", "Alder Surgery", "1 High St, Town", "https://alder.example", FULL_WEEK, "A001"),
    ("ZZ11AA", "Birch Practice", '2 "Old" Rd, Town', "", ("9am to 5pm", None, None, None, None, None, None), "A002"),
    ("ZZ11AA", "Cedar Clinic", "3 Mill Ln, Town", "", (None,) * 7, "A003"),
    ("ZZ11AA", "Dale Centre", "4 Hill Rd, Town", "https://dale.example", (None,) * 6 + ("Closed",), "A004"),
    ("ZZ11AA", "Unlisted", "9 Far Rd", "", (None,) * 7, "Z999"),
]

REVIEWS = [
    ("ZZ11AA", 5, "Great", "05/03/2024", "Quick & kind.", "Thank you.", "A001"),
    ("ZZ11AA", 4, "Good", None, "Fine.", None, "A001"),
    ("ZZ11AA", None, None, None, None, None, "A001"),
    ("ZZ11AA", None, "Unrated", "29/02/2024", "No stars.", None, "A002"),
    ("ZZ11AA", 1, "Slow", "01/01/2023", "Long wait.", None, "A004"),
    ("ZZ11AA", 3, "Orphan", None, None, None, "Z999"),
]

EXPECTED = {
    "A001": ("https://alder.example", *FULL_WEEK, 3, 4.5, 4, 5),
    "A002": ("", "9am to 5pm", None, None, None, None, None, None, 1, 0.0, 0, 0),
    "A003": ("", None, None, None, None, None, None, None, 0, 0.0, 0, 0),
    "A004": ("https://dale.example", None, None, None, None, None, None, "Closed", 1, 1.0, 1, 1),
}


def frames(spark, listings=LISTINGS, details=DETAILS, reviews=REVIEWS):
    l_df = spark.createDataFrame(listings, schemas.with_postcode(schemas.LISTINGS))
    d_schema = "postcode string, name string, address string, website string, " \
               "opening_times struct<monday:string,tuesday:string,wednesday:string,thursday:string," \
               "friday:string,saturday:string,sunday:string>, id string"
    d_df = spark.createDataFrame(details, d_schema)
    r_df = spark.createDataFrame(reviews, schemas.with_postcode(schemas.REVIEWS))
    return l_df, d_df, r_df


def by_id(df):
    tail = ["website", *schemas.HOURS_COLUMNS, *schemas.METRIC_COLUMNS]
    return {r["id"]: tuple(r[c] for c in tail) for r in df.collect()}


def test_four_practice_summary(spark):
    out = summary.summarise(*frames(spark), KEYS)
    assert out.columns == schemas.SUMMARY_COLUMNS
    assert by_id(out) == EXPECTED
    a2 = out.where(F.col("id") == "A002").first()
    assert a2["phone_number"] == "02079460002" and a2["address"] == '2 "Old" Rd, Town'


def test_no_reviews_at_all_gives_zero_metrics(spark):
    out = summary.summarise(*frames(spark, reviews=[]), KEYS)
    assert {k: v[-4:] for k, v in by_id(out).items()} == {k: (0, 0.0, 0, 0) for k in EXPECTED}


def twice(rows):
    """The same files copied under a second postcode."""
    return rows + [("ZZ22BB", *r[1:]) for r in rows]


def test_same_files_under_two_postcodes_are_kept_apart(spark):
    out = summary.summarise(*frames(spark, twice(LISTINGS), twice(DETAILS), twice(REVIEWS)), KEYS)
    assert out.count() == 8
    assert {r["num_reviews"] for r in out.where(F.col("id") == "A001").collect()} == {3}
