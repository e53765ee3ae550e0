"""Lines that many documents share, removed from all of them.

How many documents hold a line is kept in an index of shards. A shard covers a
range of line hashes: a minimal perfect hash gives each of its lines a slot of
two compact arrays, one with a fingerprint of the line and one with its count.
Documents send the hashes of their lines past the arrays of the right shard, so
no line is ever joined with another, and no text but the documents' own moves.

A line in a large part of all documents would send most probes to one shard.
Lines with more than one ``HEAVY_SHARE``-th of all probes, of which there can
only be ``HEAVY_SHARE``, are therefore put into one more shard that every task
gets a copy of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, map_batches, text_slices
from practice_atlas.session import materialise

#: Lines found in this many documents go.
MIN_DOCUMENTS = 10
#: Lines whose key is shorter (in code points) always stay.
MIN_CHARS = 1

#: Distinct lines of a shard, about. Small shards deal evenly and build fast.
SHARD_LINES = 1 << 11
HEAVY_SHARE = 1 << 12

_SHARD_SCHEMA = "_shard long, sizes array<int>, taken binary, fingerprints binary, counts binary, heavy array<struct<a: long, b: long, documents: long>>"


def _spots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place from 0 to ``size - 1`` for each line hash, new for each ``level``."""
    x = a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0xD1B54A32D192ED03 % 2**64))
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


@dataclass
class LineCounts:
    """Counts of distinct lines, each under the two halves of its 128-bit hash.

    The minimal perfect hash works in levels: lines that are alone in their place
    of a level's bit array stay there, the others go on to the next level. A
    line's slot is the number of taken places before its own.
    """

    sizes: list[int]
    taken: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.slots = np.cumsum(self.taken) - 1

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, counts: np.ndarray, fingerprint: type = np.uint32) -> LineCounts:
        """``a`` and ``b`` as unsigned 64-bit halves; no pair may occur twice."""
        left, start, sizes, levels = np.arange(len(a)), 0, [], []
        places = np.zeros(len(a), np.int64)
        while len(left):
            size = 2 * len(left)
            at = _spots(a[left], b[left], len(sizes), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            places[left[alone]] = start + at[alone]
            taken = np.zeros(size, bool)
            taken[at[alone]] = True
            levels.append(taken)
            sizes.append(size)
            left, start = left[~alone], start + size
        order = np.argsort(places)
        taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        most = np.iinfo(np.uint32).max
        return cls(sizes, taken, b[order].astype(fingerprint), np.minimum(counts[order], most).astype(np.uint32))

    def look_up(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The counts of lines, 0 for unknown ones. An unknown line passes for a
        known one if it agrees with it in the bits of a fingerprint."""
        found = np.zeros(len(a), np.int64)
        left, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = start + _spots(a[left], b[left], level, size)
            here = self.taken[at]
            slot, own = self.slots[at[here]], left[here]
            found[own] = np.where(self.fingerprints[slot] == b[own].astype(self.fingerprints.dtype), self.counts[slot], 0)
            left, start = left[~here], start + size
        return found


def line_key(line: bytes) -> bytes:
    """What two lines must agree in: all but outer white space and the case of A-Z."""
    return line.strip().lower()


def _long_enough(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (len(key) >= 4 * chars or len(key.decode("utf-8", "replace")) >= chars)


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    return halves[:, 0], halves[:, 1]


def _distinct_keys(text: bytes | None, chars: int) -> list[bytes]:
    return [k for k in {line_key(line) for line in (text or b"").split(b"\n")} if _long_enough(k, chars)]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("_text").cast(pa.binary()).to_pylist()


@dataclass
class LineIndex:
    """``shards`` has a row for each shard with its arrays; ``heavy`` counts the
    lines that are looked up where the documents are. A line's shard is given by
    the first ``bits`` bits of its hash."""

    shards: DataFrame
    heavy: LineCounts
    bits: int
    min_chars: int

    def shard(self, a: str = "a"):
        return F.shiftrightunsigned(F.col(a), 64 - self.bits) if self.bits else F.lit(0).cast("long")


def index_lines(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> LineIndex:
    """Count, for each distinct line, the rows of ``docs`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            keys = [k for t in _texts(batch) for k in _distinct_keys(t, min_chars)]
            if not keys:
                continue
            pairs, n = np.unique(np.stack(_hashes(keys), axis=1), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0].astype(np.int64)), pa.array(pairs[:, 1].astype(np.int64)), pa.array(n.astype(np.int64))],
                ["a", "b", "documents"],
            )

    counted = map_batches(docs.select(F.col(text).alias("_text")), count, "a long, b long, documents long")
    counted = materialise(counted, "line_counts")
    lines, probes = counted.agg(F.count("*"), F.coalesce(F.sum("documents"), F.lit(0))).first()
    bits = max(lines // SHARD_LINES, 0).bit_length()

    def build(shard: tuple, rows: pa.Table) -> pa.Table:
        a, b = (rows.column(c).to_numpy().astype(np.uint64) for c in "ab")
        n = rows.column("documents").to_numpy()
        index = LineCounts.of(a, b, n)
        heavy = rows.filter(pa.array(n * HEAVY_SHARE > probes)).select(["a", "b", "documents"]).to_pylist()
        row = {"_shard": shard[0].as_py(), "sizes": index.sizes, "taken": np.packbits(index.taken).tobytes(),
               "fingerprints": index.fingerprints.tobytes(), "counts": index.counts.tobytes(), "heavy": heavy}
        return pa.Table.from_pylist([row], _shard_arrow())

    index = LineIndex(counted, LineCounts.of(*[np.zeros(0, np.uint64)] * 2, np.zeros(0)), bits, min_chars)
    # Dealt by shard once: neither counting nor building moves the rows again.
    shards = (
        counted.withColumn("_shard", index.shard())
        .repartition("_shard")
        .groupBy("_shard", "a", "b")
        .agg(F.sum("documents").alias("documents"))
        .groupBy("_shard")
        .applyInArrow(build, _SHARD_SCHEMA)
    )
    index.shards = materialise(shards, "line_index")
    heavy = index.shards.select(F.explode("heavy").alias("h")).select("h.*").toPandas()  # HEAVY_SHARE rows at most
    a, b, n = (heavy[c].to_numpy(np.int64).astype(np.uint64) for c in ("a", "b", "documents"))
    index.heavy = LineCounts.of(a, b, n, np.uint64)  # all other lines are unknown to it
    return index


def _shard_arrow() -> pa.Schema:
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64()), ("documents", pa.int64())])
    return pa.schema(
        [("_shard", pa.int64()), ("sizes", pa.list_(pa.int32())), ("taken", pa.binary()), ("fingerprints", pa.binary()),
         ("counts", pa.binary()), ("heavy", pa.list_(pair))]
    )


def _shared_lines(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """``_key``, ``_shared``: the hashes of a document's lines that are in
    ``min_documents`` documents, without the heavy ones."""
    heavy, min_chars = index.heavy, index.min_chars

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            keys = [_distinct_keys(t, min_chars) for t in _texts(batch)]
            a, b = _hashes([k for own in keys for k in own])
            row = np.repeat(batch.column("_key").to_numpy(), [len(own) for own in keys])
            light = heavy.look_up(a, b) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[light]), pa.array(a[light].astype(np.int64)), pa.array(b[light].astype(np.int64))], ["_key", "a", "b"]
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, counts = None, None
        for batch in batches:
            shards = batch.column("_shard").to_numpy()
            a, b, key = (pc.fill_null(batch.column(c), 0).to_numpy() for c in ("a", "b", "_key"))
            arrays = np.flatnonzero(batch.column("sizes").is_valid().to_numpy(zero_copy_only=False))
            bounds = [0, *arrays.tolist(), batch.num_rows]
            for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                if i:
                    row = {c: batch.column(c)[start].as_py() for c in ("sizes", "taken", "fingerprints", "counts")}
                    taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool)
                    shard = shards[start]
                    counts = LineCounts(row["sizes"], taken, *(np.frombuffer(row[c], np.uint32) for c in ("fingerprints", "counts")))
                    start += 1
                own = slice(start, start + int(np.searchsorted(shards[start:end], shard, "right")) if counts else start)
                if own.stop > own.start:
                    shared = counts.look_up(a[own].astype(np.uint64), b[own].astype(np.uint64)) >= min_documents
                    yield pa.RecordBatch.from_arrays([pa.array(key[own][shared]), pa.array(a[own][shared])], ["_key", "a"])

    asked = map_batches(docs.select("_key", F.col("_text")), ask, "_key long, a long, b long")
    asked = asked.withColumn("_shard", index.shard())
    # A shard's arrays sort before the lines that ask for them.
    met = (
        index.shards.drop("heavy")
        .unionByName(asked, allowMissingColumns=True)
        .repartition("_shard")
        .sortWithinPartitions("_shard", F.col("sizes").isNull(), "a")
    )
    found = map_batches(met, answer, "_key long, a long")
    return found.groupBy("_key").agg(F.collect_set("a").alias("_shared"))


def drop_shared_lines(
    docs: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    index: LineIndex | None = None,
) -> DataFrame:
    """Documents without the lines that ``min_documents`` rows of ``docs`` hold.

    Returns ``document``, the whole row as it came; ``kept_text``, its other lines;
    and ``n_lines`` and ``n_dropped``. A null text is one empty line. A line counts
    once for each row, so repeated rows count as documents of their own. Lines
    of fewer than ``min_chars`` code points, without outer white space, stay.
    ``index`` may come from another table, such as a corpus that new documents
    are added to; lines that it doesn't know stay.
    """
    index = index or index_lines(docs, text, min_chars)
    heavy, min_chars = index.heavy, index.min_chars
    # Rows that agree in this key have equal texts, or merely look up each other's lines.
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("_text"), F.xxhash64(row_id, text).alias("_key"))
    shared = materialise(_shared_lines(rows, index, min_documents), "shared_lines")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            lines = [(t or b"").split(b"\n") for t in _texts(batch)]
            keys = [[line_key(line) for line in own] for own in lines]
            a, b = _hashes([k for own in keys for k in own])
            common = heavy.look_up(a, b) >= min_documents
            kept, start = [], 0
            for own, own_keys, found in zip(lines, keys, batch.column("_shared").to_pylist()):
                end = start + len(own)
                goes = common[start:end]
                if found:
                    goes = goes | np.isin(a[start:end].astype(np.int64), found)
                if goes.any():
                    own = [line for line, key, gone in zip(own, own_keys, goes) if not (gone and _long_enough(key, min_chars))]
                kept.append(own)
                start = end
            n_lines = np.array([len(own) for own in lines], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([b"\n".join(own) for own in kept]).cast(pa.string()), pa.array(n_lines),
                 pa.array(n_lines - np.array([len(own) for own in kept], np.int64))],
                ["document", "kept_text", "n_lines", "n_dropped"],
            )

    schema = rows.select("document").schema.add("kept_text", "string").add("n_lines", "long").add("n_dropped", "long")
    # Merged at every size: at scale, most documents share lines, so neither side is small.
    met = rows.select("document", "_key").join(shared.hint("merge"), "_key", "left")
    return map_batches(met.select("document", F.col("document")[text].alias("_text"), "_shared"), drop, schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each stored document has and loses, and what is left of it."""
    kept = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

