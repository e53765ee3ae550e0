"""Column functions on edge cases (all inputs made up for the tests)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas.functions import text as tx
from practice_atlas.functions.urls import file_postcode


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", T.StringType())]))
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def nodes(spark, fn, value):
    df = spark.createDataFrame([(value,)], "v array<string>")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [(" zz1 1aa", "zz11aa"), ("QA1\u00a01AA", "QA1\u00a01AA"), ("   ", None), (None, None)])
def test_normalise_postcode(spark, value, expected):
    assert one(spark, tx.normalise_postcode, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        (["This organisation is", "0.4 miles away", "x"], "0.4 miles away"),
        (["This organisation is"], ""),
        (None, None),
    ],
)
def test_first_without_label(spark, value, expected):
    assert nodes(spark, lambda c: tx.first_without_label(c, tx.DISTANCE_LABEL), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("0.4 miles away", 0.4), ("1 mile away", None), ("about 2 miles away", None), ("12 miles away", 12.0), (None, None)],
)
def test_parse_distance(spark, value, expected):
    assert one(spark, tx.parse_distance, value) == expected


def test_address_lines_join(spark):
    assert nodes(spark, lambda c: F.array_join(c, ", "), ["1 High St,", "Town"]) == "1 High St,, Town"


@pytest.mark.parametrize("value,expected", [("\n 8am to   6pm\t", "8am to 6pm"), ("2pm to  6pm", "2pm to 6pm")])
def test_collapse_whitespace(spark, value, expected):
    assert one(spark, tx.collapse_whitespace, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("Rated 1 star out of 5", 1), ("Rated 10 stars", 10), ("Rated 4.5 stars", None), ("rated 3 stars", None), (None, None)],
)
def test_parse_rating(spark, value, expected):
    assert one(spark, tx.parse_rating, value) == expected


def test_clean_title(spark):
    assert one(spark, tx.clean_title, "\n Review titled\n  Great ") == "Great"


@pytest.mark.parametrize(
    "value,expected",
    [
        ("by A - Posted on 5 march 2024", "05/03/2024"),
        ("by A - Posted on 29 February 2024", "29/02/2024"),
        ("by A - Posted on 31 February 2024", None),
        ("by A - Posted on 5 Mar 2024", None),
        ("by A", None),
    ],
)
def test_parse_review_date(spark, value, expected):
    assert one(spark, tx.parse_review_date, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("X HAS NOT YET REPLIED.", None), ("X has not yet replied", "X has not yet replied"), ("  Thanks.\n", "Thanks.")],
)
def test_real_reply(spark, value, expected):
    assert one(spark, tx.real_reply, value) == expected


def test_strip_matches_python(spark):
    # every character Python counts as whitespace, around some text
    value = tx.PY_WHITESPACE + "a b" + tx.PY_WHITESPACE
    assert one(spark, tx.strip, value) == value.strip()


@pytest.mark.parametrize(
    "value,expected",
    [("raw/QA1 1AA_gp_surgeries.csv", "QA11AA"), ("raw/qa11aa_gp_surgeries.csv", "qa11aa"),
     ("a/b/ZZ9_gp_surgeries.csv", "ZZ9"), ("raw/ZZ9_surgery_details.json", None)],
)
def test_file_postcode(spark, value, expected):
    assert one(spark, lambda c: file_postcode(c, "_gp_surgeries.csv"), value) == expected


def test_file_postcode_needs_no_regular_expression(spark):
    names = ["raw/a b_gp_surgeries.csv", "x_gp_surgeries.csv/", "_gp_surgeries.csv", "a/_gp_surgeries.csv_gp_surgeries.csv", "Llŷn\n1_gp_surgeries.csv"]
    rows = spark.createDataFrame([(n,) for n in names], "v string").select(file_postcode(F.col("v"), "_gp_surgeries.csv").alias("r"))
    assert [r["r"] for r in rows.collect()] == ["ab", None, "", "_gp_surgeries.csv", "Llŷn\n1"]
    plan = rows._jdf.queryExecution().analyzed().toString().lower()
    assert "rlike" not in plan and "regexp" not in plan
