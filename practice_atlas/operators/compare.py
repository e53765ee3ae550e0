"""Comparing tables as multisets of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Row occurrences of each side that the other side does not match.

    Rows are equal when every column is equal, a null equalling a null. Both
    sides are reduced to one row per distinct row with a signed count, so a
    row repeated many times costs one group, and the unmatched occurrences
    are emitted as often as they are unmatched. The result has a leading
    ``side`` column naming the table each row comes from.
    """
    cols = left.columns
    signed = left.select(*cols, F.lit(1).alias("_n")).unionByName(right.select(*cols, F.lit(-1).alias("_n")))
    diff = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return diff.select(
        F.when(F.col("_n") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        *cols,
        F.explode(F.array_repeat(F.lit(True), F.abs(F.col("_n")).cast("int"))).alias("_occurrence"),
    ).drop("_occurrence")
