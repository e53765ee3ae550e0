"""What several corpus operators share: stored tables, word counts in Spark
expressions, running totals over groups of any size, and Arrow batches cut to
a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.session import BATCH_BYTES, map_batches  # used by the corpus operators
from practice_atlas.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Text handed to one step of a Python worker at most (a single longer text
#: still goes whole), so that memory doesn't follow the row count.
SLICE_BYTES = 4 << 20

_CHUNK_BITS = 12


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def count_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, groups: list[str], order: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``value`` over the rows of the same
    group that come before this one by ``order``, a 64-bit hash.

    A group is cut into 4,096 ranges of the hash. The ranges' sums, few rows,
    give each range its start; rows are then only ordered within their range.
    So a group that holds a third of all rows is shared out over thousands of
    sort groups of even size. ``rows`` is read twice. Null is a group like any
    other; rows with equal hashes follow each other in any order.
    """
    key = F.struct(*[F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(g) for g in groups])
    cut = rows.withColumn("_group", F.to_json(key)).withColumn(
        "_range", F.shiftrightunsigned(F.col(order), 64 - _CHUNK_BITS)
    )
    sums = cut.groupBy("_group", "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(starts, ["_group", "_range"])
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_group", "_range", "_start")
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of at most ``most`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if held and held + n > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
