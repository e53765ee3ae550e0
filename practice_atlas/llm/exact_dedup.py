"""Exact duplicates by sorting contents.

Texts that are equal after every run of ASCII white space became one space are
copies. Sampled splitters range-partition the texts, an external sort puts
equal ones next to each other, and each row is compared in full with its
neighbour. Of equal texts the row with the smallest id stays.

The sort key is the text's first characters, then its SHA-256, then the id:
short, so that the splitters' samples stay small whatever the texts, and
unique, so that a text with millions of copies is spread over many partitions.
A run of copies that crosses partitions is joined up afterwards from the
partitions' first and last runs, two rows for each partition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas.llm.common import documents, map_batches
from practice_atlas.session import materialise

_HEAD = 32
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Places of a run in its partition, as bits: the first one, the last one.
_FIRST, _LAST = 1, 2


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _sorted_by_content(rows: DataFrame, text: str, row_id: str) -> DataFrame:
    """``rows`` with ``_text`` and ``_sha``, sorted over all partitions."""
    keyed = rows.withColumn("_text", normalised(F.col(text))).withColumns(
        {"_head": F.substring("_text", 1, _HEAD), "_sha": F.sha2("_text", 256)}
    )
    order = ["_head", "_sha", row_id]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def _run_starts(batches: Iterator[pa.RecordBatch], text: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with a flag for every row whose text differs from the row
    before. Neighbours with equal hashes are compared in full."""
    plain = lambda value: _SPACE.sub(" ", value.as_py() or "")
    last_sha = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        sha, texts = batch.column("_sha"), text(batch)
        starts = np.ones(batch.num_rows, dtype=bool)
        starts[0] = sha[0].as_py() != last_sha or plain(texts[0]) != last
        starts[1:] = pc.not_equal(sha[1:], sha[:-1]).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(~starts[1:]) + 1:
            starts[i] = not texts[i].equals(texts[i - 1]) and plain(texts[i]) != plain(texts[i - 1])
        last_sha, last = sha[-1].as_py(), plain(texts[-1])
        yield batch, starts


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each input row with its run's smallest id and size within the
    partition. Only the ids and hash of the open run are held back. The
    partition's first and last run carry their text's length in ``edge_size``, once."""
    part = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    sha = size = None
    first = True

    def close(edge: int) -> pa.RecordBatch:
        held = pa.concat_arrays(ids)
        n = len(held)
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
        return pa.RecordBatch.from_arrays(
            [held, same(sha, pa.string()), same(held[0].as_py(), held.type), same(n, pa.int64()),
             same(part, pa.int32()), same(edge, pa.int32()),
             pa.concat_arrays([pa.array([size if edge else None], pa.int64()), pa.nulls(n - 1, pa.int64())])],
            ["row_id", "text_sha256", "keep_id", "group_size", "part", "edge", "edge_size"],
        )

    for batch, starts in _run_starts(batches, lambda batch: batch.column("_text")):
        bounds = np.append(np.flatnonzero(starts), batch.num_rows)
        row_ids, shas, texts = batch.column("_id"), batch.column("_sha"), batch.column("_text")
        if bounds[0]:
            ids.append(row_ids[: bounds[0]])
        if len(bounds) == 1:
            continue
        if ids:
            yield close(_FIRST if first else 0)
            first = False
        # Runs that begin and end inside this batch go out together.
        begin, end = (bounds[:-2], bounds[1:-1])
        if len(begin) and first:
            ids, sha, size = [row_ids[begin[0] : end[0]]], shas[int(begin[0])].as_py(), texts[int(begin[0])].as_buffer().size
            yield close(_FIRST)
            first, begin, end = False, begin[1:], end[1:]
        if len(begin):
            sizes = end - begin
            rows = slice(int(begin[0]), int(end[-1]))
            n = rows.stop - rows.start
            yield pa.RecordBatch.from_arrays(
                [row_ids[rows], shas[rows], row_ids.take(pa.array(np.repeat(begin, sizes))),
                 pa.array(np.repeat(sizes, sizes), pa.int64()), pa.repeat(pa.scalar(part, pa.int32()), n),
                 pa.repeat(pa.scalar(0, pa.int32()), n), pa.nulls(n, pa.int64())],
                ["row_id", "text_sha256", "keep_id", "group_size", "part", "edge", "edge_size"],
            )
        at = int(bounds[-2])
        ids, sha, size = [row_ids[at:]], shas[at].as_py(), texts[at].as_buffer().size
    if ids:
        yield close(_LAST | (_FIRST if first else 0))


def _chains(edges: DataFrame) -> DataFrame:
    """``edges`` (part, edge, text_sha256, edge_size) with ``chain``: equal for
    neighbouring runs with the same text, by its hash and length. These are two
    short rows for each partition, so one task suffices."""
    order = Window.orderBy("part", "edge")
    said = F.struct("text_sha256", "edge_size")
    changed = F.when(said.eqNullSafe(F.lag(said).over(order)), 0).otherwise(1)
    marked = edges.withColumn("_new", changed).drop("text_sha256", "edge_size")
    return marked.withColumn("chain", F.sum("_new").over(order)).drop("_new")


def find_copies(rows: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row for each of ``rows``: ``row_id``, ``keep_id`` (smallest id with an
    equal text), ``group_size`` and ``text_sha256`` of the normalised text.

    A null text counts as empty. Null ids come first, so a row without an id
    stays before one with an id. Rows that repeat an id are rows of their own.
    """
    kind = rows.schema[row_id].dataType
    schema = T.StructType(
        [T.StructField("row_id", kind), T.StructField("text_sha256", T.StringType()), T.StructField("keep_id", kind),
         T.StructField("group_size", T.LongType()), T.StructField("part", T.IntegerType()),
         T.StructField("edge", T.IntegerType()), T.StructField("edge_size", T.LongType())]
    )
    narrow = _sorted_by_content(rows.select(F.col(row_id).alias("_id"), F.col(text).alias("_content")), "_content", "_id")
    runs = materialise(map_batches(narrow.select("_id", "_sha", "_text"), _count_runs, schema), "find_copies")
    inner = runs.where("edge = 0").select("row_id", "keep_id", "group_size", "text_sha256")
    edges = _chains(
        runs.where("edge > 0 and edge_size is not null").select("part", "edge", "text_sha256", "edge_size", "keep_id", "group_size")
    )
    # Parts come in the order of ids within a text, so a chain's first run has the smallest.
    whole = edges.groupBy("chain").agg(F.min_by("keep_id", "part").alias("keep_id"), F.sum("group_size").alias("group_size"))
    fixed = edges.select("part", "edge", "chain").join(whole, "chain")
    outer = runs.where("edge > 0").select("part", "edge", "row_id", "text_sha256").join(fixed, ["part", "edge"])
    return inner.unionByName(outer.select(inner.columns)).withColumnRenamed("row_id", row_id)


def _first_of_runs(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of the first row of every run, with ``_edge`` set for the
    partition's first and last run. Rows come packed in ``_row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, first = None, True

        def out(rows: pa.Array, edge: int) -> pa.RecordBatch:
            same = lambda value: pa.repeat(pa.scalar(value, pa.int32()), len(rows))
            return pa.RecordBatch.from_arrays([rows, same(part), same(edge)], ["_row", "_part", "_edge"])

        for batch, starts in _run_starts(batches, lambda batch: batch.column("_row").field(text)):
            kept = batch.column("_row").filter(pa.array(starts))
            if not len(kept):
                continue
            if held is not None:
                yield out(held, _FIRST if first else 0)
                first = False
            if len(kept) > 1 and first:
                yield out(kept[:1], _FIRST)
                first, kept = False, kept[1:]
            if len(kept) > 1:
                yield out(kept[:-1], 0)
            held = kept[-1:].take(pa.array([0]))
        if held is not None:
            yield out(held, _LAST | (_FIRST if first else 0))

    return run


def drop_copies(rows: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``rows`` without copies, all columns kept: of equal texts the row with
    the smallest id stays, and one of them if rows repeat that id."""
    packed = rows.select(F.struct("*").alias("_row"), F.col(row_id).alias("_id"), F.col(text).alias("_content"))
    ordered = _sorted_by_content(packed, "_content", "_id").select("_row", "_sha")
    schema = T.StructType([ordered.schema["_row"], T.StructField("_part", T.IntegerType()), T.StructField("_edge", T.IntegerType())])
    firsts = materialise(map_batches(ordered, _first_of_runs(text), schema), "drop_copies")
    ends = firsts.where("_edge > 0")
    said = normalised(F.col(f"_row.`{text}`"))
    edges = _chains(
        ends.select(
            F.col("_part").alias("part"), F.col("_edge").alias("edge"), F.sha2(said, 256).alias("text_sha256"), F.octet_length(said).alias("edge_size")
        )
    )
    again = edges.withColumn("_at", F.row_number().over(Window.partitionBy("chain").orderBy("part"))).where("_at > 1")
    columns = [F.col(f"_row.`{c}`").alias(c) for c in rows.columns]
    outer = ends.join(again.select(F.col("part").alias("_part"), F.col("edge").alias("_edge")), ["_part", "_edge"], "left_anti")
    return firsts.where("_edge = 0").select(*columns).unionByName(outer.select(*columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return find_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
