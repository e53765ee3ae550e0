"""Passing by stored pages that a job doesn't need, without moving any.

Page bodies are by far the largest column, so they can't be shuffled to a join
with the wanted pages, and the wanted pages may be too many to send to every
task. A Bloom filter of them has a fixed greatest size. It is a table of words of
64 bits: a page's hash names a word and three of its bits, and the page may be
wanted only if all three are set. Joined as a small table, it drops most other
pages where they are stored; the few that slip through fall out of the exact
join that jobs make with what was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has ``2 ** WORD_BITS`` words at most, some 40 MB in each executor.
#: With up to four million wanted pages, one in a hundred others slips through.
WORD_BITS = 20


def _word_and_bits(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bits = [F.call_function("shiftleft", one, F.shiftright(hashed, at).bitwiseAND(F.lit(63)).cast("int")) for at in (0, 6, 12)]
    return F.shiftrightunsigned(hashed, 64 - WORD_BITS), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def only_wanted(pages: DataFrame, wanted: DataFrame, key: str = "page_id") -> DataFrame:
    """``pages`` without most of those whose ``key`` isn't in ``wanted``; none that is gets lost."""
    word, bits = _word_and_bits(F.col(key))
    words = wanted.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_wanted"))
    met = pages.withColumn("_word", word).join(F.broadcast(words), "_word")
    return met.where(bits.bitwiseAND(F.col("_wanted")) == bits).select(*pages.columns)
