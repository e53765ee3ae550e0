"""Hours changes between fetches and catchment coverage on small made-up
inputs (pages, practices and ratings made up for the tests)."""

import datetime as dt

from test_extract import CONTACT_HTML, T0, pages_df

from practice_atlas.functions.urls import SEARCH_BASE
from practice_atlas.plans import collect

GP = "https://directory.example/gp/A001"
CHANGED_HTML = (
    CONTACT_HTML.replace("<span>8am to 1pm</span><br><span>2pm&nbsp;to   6pm</span>", "9am to 5pm")
    .replace("<tr><th>Sunday</th><td>Closed</td></tr>", "")
)


def test_hours_changes_compare_first_and_latest_successful_fetch(spark):
    day = dt.timedelta(days=1)
    pages = pages_df(
        spark,
        [
            (1, GP + "/contact-details-and-opening-times", T0, 200, CONTACT_HTML),
            # a middle fetch is not compared
            (2, GP + "/contact-details-and-opening-times", T0 + day, 200, "<p>no table</p>"),
            (3, GP + "/contact-details-and-opening-times", T0 + 2 * day, 200, CHANGED_HTML),
            # a newer failed fetch is not the latest page
            (4, GP + "/contact-details-and-opening-times", T0 + 3 * day, 503, None),
            # fetched once: nothing to compare
            (5, "https://directory.example/gp/A002/contact-details-and-opening-times", T0, 200, CONTACT_HTML),
            # the same page twice: no change
            (6, "https://directory.example/gp/A003/contact-details-and-opening-times", T0, 200, CONTACT_HTML),
            (7, "https://directory.example/gp/A003/contact-details-and-opening-times", T0 + day, 200, CONTACT_HTML),
            (8, SEARCH_BASE + "ZZ11AA", T0, 200, CONTACT_HTML),
            (9, SEARCH_BASE + "ZZ11AA", T0 + day, 200, CHANGED_HTML),
        ],
    )
    got = {tuple(r) for r in collect.hours_changes(pages).collect()}
    assert got == {
        (GP, T0, T0 + 2 * day, "monday", "8am to 1pm 2pm to 6pm", "9am to 5pm"),
        (GP, T0, T0 + 2 * day, "sunday", "Closed", None),
    }


def test_coverage_counts_and_picks_best_and_worst_rated(spark):
    wanted = spark.createDataFrame([("P1", 1), ("P2", 3), ("P3", 1)], "postcode string, requests bigint")
    listings = spark.createDataFrame(
        [
            ("P1", "A", True), ("P1", "A", False), ("P1", "B", True), ("P1", "C", True),
            ("P1", "G", True), ("P1", "D", False),
            ("P2", "F", True), ("P2", "E", True),
        ],
        "postcode string, id string, is_in_catchment boolean",
    )
    reviews = spark.createDataFrame(
        [("A", 4), ("A", 4), ("B", 4), ("C", None), ("G", 1), ("G", 3), ("D", 5), ("E", 3), ("F", 3)],
        "id string, rating bigint",
    )
    got = {r["postcode"]: tuple(r)[1:] for r in collect.coverage(wanted, listings, reviews).collect()}
    assert got == {
        # A and B tie on the mean; A has more reviews. C has no rating.
        "P1": (4, 1, 3, "A", 4.0, 2, 4, 4, "G", 2.0, 2, 1, 3),
        # a full tie goes to the smaller id at both ends
        "P2": (2, 0, 2, "E", 3.0, 1, 3, 3, "E", 3.0, 1, 3, 3),
        "P3": (0, 0, 0) + (None,) * 10,
    }


def test_distances_count_each_practice_once_at_its_least_distance(spark):
    wanted = spark.createDataFrame([("P1", 2), ("P2", 1)], "postcode string, requests bigint")
    listings = spark.createDataFrame(
        [
            ("P1", "A", 3.0, False), ("P1", "A", 0.5, True), ("P1", "B", 2.0, True),
            ("P1", "C", None, False), ("P1", "D", 1.0, False),
        ],
        "postcode string, id string, distance_miles double, is_in_catchment boolean",
    )
    got = {r["postcode"]: tuple(r)[1:] for r in collect.distances(wanted, listings).collect()}
    assert got == {"P1": (4, 0.5, 0.5, 2, 3, 1), "P2": (0, None, None, 0, 0, 0)}


def test_rating_counts_keep_unrated_and_out_of_range_ratings_apart(spark):
    reviews = spark.createDataFrame(
        [("A", 5), ("A", 5), ("A", 1), ("A", None), ("A", 10), ("B", None)], "id string, rating bigint"
    )
    got = {r["id"]: tuple(r)[1:] for r in collect.rating_counts(reviews).collect()}
    assert got == {"A": (5, 1, 0, 0, 0, 2, 1, 1), "B": (1, 0, 0, 0, 0, 0, 0, 1)}
