"""The comparison table: listings joined to details, plus review metrics.

Keys are a parameter: ``["postcode", "id"]`` for stored per-postcode files
(each file holds its own copy of a practice) and ``["id"]`` for pages
collected once per practice.

Reviews are aggregated to one row per key *before* the join (Spark's partial
aggregation absorbs heavily reviewed practices map-side), and the joins are
left to Catalyst and adaptive execution: a side whose measured shuffle
output is small is broadcast at run time, and a skewed key on the large
side is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_atlas.operators.spread_join import spread_join
from practice_atlas.schemas import WEEKDAYS


def hours_columns(struct_col: str = "opening_times") -> list:
    return [F.col(struct_col).getField(d).alias(f"opening_times_{d}") for d in WEEKDAYS]


def with_details(listings: DataFrame, details: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of listings to details on ``keys``.

    A listing with k matching details rows gives k rows; one without, or with
    a null key, gives none. Name and address stay the listing's; website and
    the seven weekday columns come from details.
    """
    right = details.select(*keys, F.col("website"), *hours_columns())
    out = listings.join(right, keys, "inner")
    return out.select(*listings.columns, "website", *[f"opening_times_{d}" for d in WEEKDAYS])


def review_metrics(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows (unrated ones included), mean, least and greatest rating.

    Mean, min and max are null when the group has no rating; nothing is
    filled here.
    """
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def zero_fill_metrics(df: DataFrame) -> DataFrame:
    """Null review metrics become 0 (0.0 for the mean); nothing else is filled."""
    return df.withColumns(
        {
            "num_reviews": F.coalesce(F.col("num_reviews"), F.lit(0).cast("bigint")),
            "avg_rating": F.coalesce(F.col("avg_rating"), F.lit(0.0).cast("double")),
            "min_rating": F.coalesce(F.col("min_rating"), F.lit(0).cast("bigint")),
            "max_rating": F.coalesce(F.col("max_rating"), F.lit(0).cast("bigint")),
        }
    )


def with_review_metrics(listings: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of per-key metrics, keeping unreviewed practices with zeros."""
    out = listings.join(metrics, keys, "left")
    cols = [c for c in listings.columns] + ["num_reviews", "avg_rating", "min_rating", "max_rating"]
    return zero_fill_metrics(out.select(*cols))


def summarise(listings: DataFrame, details: DataFrame, reviews: DataFrame, keys: list[str]) -> DataFrame:
    """One row per listing and matching details row, with review metrics.

    Metrics are joined to details first, few rows for each key, and listings
    once. A practice listed under very many postcodes is dealt over several
    tasks in that join.
    """
    metrics = review_metrics(reviews.select(*keys, "rating"), keys)
    right = details.select(*keys, "website", *hours_columns()).join(metrics, keys, "left")
    # A practice has few rows in one postcode's files, but may be in all postcodes' listings.
    joined = listings.join(right, keys) if "postcode" in keys else spread_join(listings, right, keys)
    return zero_fill_metrics(joined.select(*listings.columns, *right.drop(*keys).columns))
