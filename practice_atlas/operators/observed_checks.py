"""Totals of both data-quality checks, counted while the summary is written.

The summary joins listings to details anyway. Here that join keeps what the checks
compare, and Spark counts it as the rows pass by on their way to the files, so the
totals of :func:`practice_atlas.operators.quality.violation_totals` need no join of
their own. Count in the tasks that write (see ``last_step`` of
:func:`practice_atlas.sources.files.write_csv`): Spark counts each of these once,
even if an executor is lost, but tasks before a shuffle again when they are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.operators import summary


def summary_to_check(listings: DataFrame, details: DataFrame, reviews: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of :func:`practice_atlas.operators.summary.summarise` with the columns
    that the checks need. Listings without details are there too, to be counted;
    their ``_matches`` is null."""
    same_key = Window.partitionBy(*keys)
    first = F.row_number().over(same_key.orderBy(*keys)) == 1
    metrics = summary.review_metrics(reviews.select(*keys, "rating"), keys)
    right = details.select(
        *keys, "website", *summary.hours_columns(), F.col("name").alias("_name"), F.col("address").alias("_address"),
        F.count(F.lit(1)).over(same_key).alias("_matches"), first.alias("_first_match"),
    ).join(metrics, keys, "left")
    return summary.zero_fill_metrics(listings.withColumn("_first", first).join(right, keys, "left"))


def _counts() -> dict[str, Column]:
    key = F.col("_first") & F.coalesce("_first_match", F.lit(True))
    return {
        "cardinality_checked": F.count_if(key),
        "cardinality_violations": F.count_if(key & (F.coalesce("_matches", F.lit(0)) != 1)),
        "agreement_checked": F.count("_matches") * 2,
        "agreement_violations": F.count_if(F.col("name") != F.col("_name")) + F.count_if(F.col("address") != F.col("_address")),
    }


def count_and_select(rows: DataFrame, totals: Observation, columns: list[str]) -> DataFrame:
    """The summary's ``columns``; ``totals`` holds the counts once they were written."""
    counted = rows.observe(totals, *[count.alias(name) for name, count in _counts().items()])
    return counted.where(F.col("_matches").isNotNull()).select(*columns)


def violation_totals(spark: SparkSession, totals: Observation) -> DataFrame:
    """The counts as rows of ``check, checked, violations``."""
    found = totals.get
    rows = [(c, found[f"{c}_checked"], found[f"{c}_violations"]) for c in ("cardinality", "agreement")]
    return spark.createDataFrame(rows, "check string, checked long, violations long")
