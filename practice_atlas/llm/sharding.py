"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, with no
table of ring positions. When shards are appended, a row either stays where it
is or moves into a new shard, and only the share of rows that the new shards
should hold moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, running_total
from practice_atlas.session import materialise

SHARDS = 8

#: Multiplier of the 64-bit congruential generator that jump hashing steps.
_MULTIPLIER = 2862933555777941757
_LOW32, _LOW16 = 0xFFFFFFFF, 0xFFFF


def _times(a: Column, factor: int) -> Column:
    """The low 32 bits of ``a * factor``, both below 2**32, without overflow."""
    high = F.shiftleft((a * F.lit(factor >> 16)).bitwiseAND(F.lit(_LOW16)), 16)
    return (a * F.lit(factor & _LOW16) + high).bitwiseAND(F.lit(_LOW32))


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a 64-bit integer ``key``.

    The generator's 64-bit state is held as two 32-bit halves, because a
    product that overflows is an error in ANSI mode. A null key has no shard.
    """
    low_factor, high_factor = _MULTIPLIER & _LOW32, _MULTIPLIER >> 32

    def step(state: Column, _: Column) -> Column:
        high, low, ahead = state["high"], state["low"], state["ahead"]
        upper = low * F.lit(low_factor >> 16)
        total = low * F.lit(low_factor & _LOW16) + F.shiftleft(upper.bitwiseAND(F.lit(_LOW16)), 16) + F.lit(1)
        carry = F.shiftright(total, 32) + F.shiftright(upper, 16)
        new_high = (carry + _times(low, high_factor) + _times(high, low_factor)).bitwiseAND(F.lit(_LOW32))
        jump = F.floor((ahead + 1) * (F.lit(float(1 << 31)) / (F.shiftright(new_high, 1) + 1))).cast("long")
        moved = F.struct(
            new_high.alias("high"), total.bitwiseAND(F.lit(_LOW32)).alias("low"), ahead.alias("at"), jump.alias("ahead")
        )
        return F.when(ahead < shards, moved).otherwise(state)

    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(_LOW32)).alias("low"),
        F.lit(-1).cast("long").alias("at"),
        F.lit(0).cast("long").alias("ahead"),
    )
    # Every jump goes at least one shard forward, so this many steps suffice.
    found = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda state: state["at"].cast("int"))
    return F.when(key.isNotNull(), found)


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``. Rows with equal keys share a shard; a null key
    counts as a key of its own."""
    return rows.withColumn("shard", jump_shard(F.xxhash64(F.col(key)), shards))


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet with one folder for each shard. Every task
    writes its own rows' files, so nothing is shuffled."""
    assign_shards(rows, key, shards).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and where it goes with one shard more.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), and
    ``slot`` numbers the rows of a shard from 0 without gaps, in order of a hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = assign_shards(
        documents(spark, folder).select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "doc_id",
        SHARDS,
    ).withColumns(
        {
            "grown_shard": jump_shard(F.xxhash64("doc_id"), SHARDS + 1),
            "_one": F.lit(1).cast("long"),
            "_order": F.xxhash64("doc_id", "text_crc32"),
        }
    )
    numbered = running_total(materialise(digest, "shard_documents"), ["shard"], "_order", "_one", "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
