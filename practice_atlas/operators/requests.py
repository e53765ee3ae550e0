"""Postcode search requests: normalisation and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_atlas.functions.text import normalise_postcode


def normalise_postcodes(requests: DataFrame) -> DataFrame:
    """One row per request: ``request_id`` and the postcode the collector
    searches for (spaces deleted, case kept; null when nothing is left)."""
    return requests.select("request_id", normalise_postcode(F.col("postcode_text")).alias("postcode"))


def requested_postcodes(requests: DataFrame) -> DataFrame:
    """Per distinct non-null normalised postcode: requests, first and last
    request time. Partial aggregation absorbs very popular postcodes."""
    return (
        requests.select(normalise_postcode(F.col("postcode_text")).alias("postcode"), "requested_at")
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def wanted_postcodes(requests: DataFrame) -> DataFrame:
    """Distinct requested postcodes with their request counts; the input of
    every collection job, so repeated requests never repeat work."""
    return (
        requests.select(normalise_postcode(F.col("postcode_text")).alias("postcode"))
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def postcode_case_clashes(requests: DataFrame) -> DataFrame:
    """Postcodes requested in several letter cases, grouped by upper case."""
    return (
        wanted_postcodes(requests)
        .groupBy(F.upper("postcode").alias("folded"))
        .agg(
            F.sort_array(F.collect_list("postcode")).alias("spellings"),
            F.sum("requests").alias("requests"),
        )
        .where(F.size("spellings") >= 2)
    )


def new_postcodes(wanted: DataFrame, stored_postcodes: DataFrame) -> DataFrame:
    """Wanted postcodes without any stored listings file (exact comparison)."""
    return wanted.join(stored_postcodes.select("postcode").distinct(), "postcode", "left_anti")
