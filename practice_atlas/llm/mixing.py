"""Mix sources to target weights that change over the course of training.

Every source gets a number of words (its target) and a schedule that says how
its share of the training words moves from the start to the end of training.
The integral of the schedule, scaled to the target, is the source's cumulative
demand for words; inverting it gives each document the moment at which its
words are due. Documents sorted by that moment are the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.llm.common import count_words, documents, running_total
from practice_atlas.session import materialise

#: Sources in order of their names take these weights in turn.
WEIGHTS = (5, 2, 1)
#: Beside each weight, the source's intensity at the start and at the end of
#: training: large sources lay the ground, small ones come late.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: A source's words are used this often at most.
MAX_REPEATS = 3


def _by_turn(place: Column, values: tuple) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_plan(sizes: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each source of ``sizes`` (source, size): ``source_size``,
    ``target`` and the schedule's ``ramp_start`` and ``ramp_end``.

    The sources share the words of all sources by weight. A target stops at
    ``repeats`` times its source's size and the excess is shared among the
    others by weight. So ``target = min(repeats * size, level * weight)`` for
    one common ``level``, found by going through the sources in the order in
    which a rising level fills them. This works on one row for each source.
    Null is a source like any other; sources that fill at the same level do so in
    the order of their names.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(named) - 1
    cap = F.col("source_size") * F.lit(float(repeats))
    planned = totals.withColumn("_turn", turn).select(
        "source",
        "source_size",
        cap.alias("_cap"),
        _by_turn(F.col("_turn"), weights).alias("weight"),
        _by_turn(F.col("_turn"), [r[0] for r in ramps]).alias("ramp_start"),
        _by_turn(F.col("_turn"), [r[1] for r in ramps]).alias("ramp_end"),
    )
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = filling.rowsBetween(Window.unboundedPreceding, -1)
    open_ = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))) / F.sum(
        "weight"
    ).over(open_)
    levels = planned.withColumn("_level", level).withColumn("_place", F.row_number().over(filling))
    # The first source in filling order that its level doesn't fill, and all after it, stay open.
    common = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.struct("_place", "_level"))).over(everything)
    return levels.withColumn("_common", common["_level"]).select(
        "source",
        "source_size",
        F.least("_cap", F.coalesce(F.col("_common") * F.col("weight"), F.col("_cap"))).alias("target"),
        "ramp_start",
        "ramp_end",
    )


def due(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source whose intensity goes in a line from
    ``start`` to ``end`` has delivered ``share`` of its words."""
    root = F.sqrt(start * start + (end * end - start * start) * share)
    return F.when(share <= 0, F.lit(0.0)).otherwise((start + end) * share / (start + root))


def plan_documents(rows: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``source``, ``size`` and ``_row`` (if there is one) of ``rows`` with
    their source's plan, how many ``copies`` the mix takes, and each copy's
    ``positions`` in training. Callers pack other columns into ``_row``.

    A source's documents stand in the order of a hash of ``key``. The mix goes
    round them until the target is met, to half a document. Every row keeps
    its place whatever the partitions, so reruns agree. Rows of size 0 are
    taken as often as the rounds pass them.
    """
    rows = rows.select(*key, "source", "size", *[c for c in rows.columns if c == "_row"])
    ordered = rows.withColumn("_order", F.xxhash64(*key))
    before = running_total(ordered, ["source"], "_order", "size", "_before")
    plan = source_plan(rows.select("source", "size"))
    joined = before.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(
        plan.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"), "_source"
    )
    middle = F.col("_before") + F.col("size") / 2.0
    wide = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rounds = F.floor(wide)
    rest = F.col("target") - rounds * F.col("source_size")
    copies = (rounds + F.when(middle < rest, 1).otherwise(0)).cast("int")
    at = lambda k: due(
        F.least((middle + k * F.col("source_size")) / F.col("target"), F.lit(1.0)), F.col("ramp_start"), F.col("ramp_end")
    )
    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), at)).otherwise(
        F.array().cast("array<double>")
    )
    return (
        joined.withColumn("copies", copies)
        .withColumn("positions", positions)
        .drop("_source", "_order", "_before", "ramp_start", "ramp_end")
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, range-sorted
    by their position in training, with the columns of ``docs``."""
    columns = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct("*").alias("_row"), docs["source"], count_words(docs["text"]).alias("size"))
    planned = plan_documents(rows.withColumn("_id", F.col("_row.doc_id")), ["_id"])
    return (
        planned.select("_row", "_id", F.explode("positions").alias("_position"))
        .orderBy("_position", "_id")
        .select(*columns)
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and when in training
    (``first_position`` from 0 to 1; null if it takes none)."""
    sizes = documents(spark, folder).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    planned = plan_documents(materialise(sizes, "mix_documents"), ["doc_id"])
    return planned.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.try_element_at("positions", F.lit(1)).alias("first_position"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
