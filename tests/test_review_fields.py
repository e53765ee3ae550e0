"""Field rules of reviews: texts as pages show them, with the values read from
them worked out by hand (all texts made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from practice_atlas.functions import text as tx

CASES = [
    (tx.parse_rating, [
        ("Rated 4 stars out of 5", 4),
        ("Rated 1 star", 1),
        ("rated 4 stars", None),
        ("Rated 4.5 stars", None),
        ("Not yet. Rated 2 stars, then Rated 5 stars", 2),
        ("Rated five stars", None),
        (None, None),
    ]),
    (tx.clean_title, [
        ("Review titled Kind staff", "Kind staff"),
        ("  Review titled\n  Kind  staff ", "Kind  staff"),
        ("Review titled Review titled twice", "twice"),
        ("Review titled", ""),
        ("review titled low", "review titled low"),
        (None, None),
    ]),
    (tx.parse_review_date, [
        ("by A - Posted on 7 May 2025", "07/05/2025"),
        ("by A - Posted on 17 DECEMBER 2025", "17/12/2025"),
        ("by A - Posted on 29 February 2024", "29/02/2024"),
        ("by A - Posted on 29 February 2025", None),
        ("by A - Posted on 3 Jan 2025", None),
        ("by A - Posted on 3 janvier 2025", None),
        ("by A", None),
        (None, None),
    ]),
    (tx.real_reply, [
        (" Thank you. ", "Thank you."),
        ("Elm Surgery has not yet replied.", None),
        ("Elm Surgery HAS NOT YET REPLIED. ", None),
        ("Elm Surgery has not yet replied", "Elm Surgery has not yet replied"),
        ("Elm has not yet replied. Now it has", "Elm has not yet replied. Now it has"),
        ("", ""),
        (None, None),
    ]),
]


@pytest.mark.parametrize("rule, cases", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_rule(spark, rule, cases):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    got = rows.select("i", rule(F.col("text"))).orderBy("i").collect()
    assert [r[1] for r in got] == [want for _, want in cases]
