"""Near-duplicates by SimHash fingerprints, compared bit plane by bit plane.

Documents whose 64-bit fingerprints differ in few bits are linked. Two
fingerprints that differ in at most 4 bits agree in at least 2 of 6 blocks of
bits, so each fingerprint goes into 15 buckets, one for each pair of blocks,
and every close pair meets in one of them. Within a bucket the fingerprints
are stored as vertical bit planes: one word holds the same bit of 64 of them.
Comparing a fingerprint with 64 others takes one exclusive-or for each plane,
and the 64 distances are counted in bit-sliced counters with carries. As soon
as all 64 have exceeded the radius, the block is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, map_batches, text_slices
from practice_atlas.llm.components import smallest_reachable
from practice_atlas.session import materialise

SHINGLE_WORDS = 4
RADIUS = 4
_SEED = 42

#: First bit and width of the blocks; any two of them make a bucket's key.
_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Fingerprints of one bucket that one group of rows holds at most, twice.
BUCKET_ROWS = 100_000
#: Blocks of 64 comparisons done at once, and planes between two looks at
#: which blocks can be abandoned.
_AT_ONCE, _LOOK = 1 << 15, 8
#: Close rows up to which a row of a large bucket is linked to each of them.
_FEW = 64
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit integer.

    A-Z are lowered. Shingles of words between ASCII white space are hashed
    with XXH64; a bit is set if over half the hashes have it. A text with too
    few words is one shingle, one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(rows: DataFrame, text: str = "text", row_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row_id`` and ``fingerprint`` (long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            prints = [fingerprint(t, shingle_words) for t in batch.column("_text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(row_id), pa.array(prints, pa.int64())], [row_id, "fingerprint"])

    kind = rows.schema[row_id].dataType.simpleString()
    return map_batches(rows.select(row_id, F.col(text).alias("_text")), run, f"`{row_id}` {kind}, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of all fingerprints, 64 of them in a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    words = -(-len(prints) // 64)
    wide = np.zeros((64, words * 64), dtype=np.uint8)
    wide[:, : len(prints)] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u8")


def close_lanes(planes: np.ndarray, queries: np.ndarray, words: np.ndarray, wanted: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprint ``queries[i]`` with the 64 lanes of ``words[i]``.

    ``wanted[i]`` has the lanes that count. Returns the blocks ``i`` with a lane
    within ``radius`` bits (at most 7), and those lanes as bits.
    """
    alive = np.arange(len(queries))
    lanes = wanted.copy()
    ones, twos, fours, over = (np.zeros(len(queries), dtype=np.uint64) for _ in range(4))
    for b in range(64):
        flip = (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))
        carry = planes[b][words] ^ flip
        ones, carry = ones ^ carry, ones & carry
        twos, carry = twos ^ carry, twos & carry
        fours, carry = fours ^ carry, fours & carry
        over |= carry
        if b % _LOOK == _LOOK - 1:
            lanes &= ~(over | _above(ones, twos, fours, radius))
            keep = lanes != 0
            if not keep.all():
                alive, queries, words, lanes = alive[keep], queries[keep], words[keep], lanes[keep]
                ones, twos, fours, over = ones[keep], twos[keep], fours[keep], over[keep]
            if not len(alive):
                break
    return alive, lanes


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is over ``radius``."""
    above, equal = np.zeros_like(ones), np.full_like(ones, _ONES)
    for digit, plane in ((4, fours), (2, twos), (1, ones)):
        if radius & digit:
            equal &= plane
        else:
            above |= equal & plane
            equal &= ~plane
    return above


def _set_lanes(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.nonzero(bits)


def _small_buckets(prints: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs of rows in many small buckets at once. ``ends``: where each
    row's bucket ends; a row is compared with those after it."""
    planes = bit_planes(prints)
    rows = np.flatnonzero(ends > np.arange(len(prints)) + 1)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    spans = last - first + 1
    query = np.repeat(rows, spans)
    word = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
    low = np.clip(query + 1 - 64 * word, 0, 63).astype(np.uint64)
    high = np.clip(64 * (word + 1) - ends[query], 0, 63).astype(np.uint64)
    wanted = (_ONES << low) & (_ONES >> high)
    found = [(np.empty(0, int), np.empty(0, int))]
    for at in range(0, len(query), _AT_ONCE):
        q, w = query[at : at + _AT_ONCE], word[at : at + _AT_ONCE]
        blocks, lanes = close_lanes(planes, prints[q], w, wanted[at : at + _AT_ONCE])
        block, lane = _set_lanes(lanes)
        found.append((q[blocks[block]], 64 * w[blocks[block]] + lane))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Remaining:
    """Rows of one bucket that are still to be compared, as lanes of bit planes."""

    def __init__(self, prints: np.ndarray, rows: np.ndarray):
        self.prints, self.rows, self.planes = prints, rows, bit_planes(prints[rows])
        self.lanes = np.full(self.planes.shape[1], _ONES)
        if len(rows) % 64:
            self.lanes[-1] = _ONES >> np.uint64(64 - len(rows) % 64)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``queries`` (rows) has close lanes in which word, ordered by
        query, and those lanes as bits."""
        words = np.flatnonzero(self.lanes)
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
        step = max(1, _AT_ONCE // max(1, len(words)))
        for at in range(0, len(queries) if len(words) else 0, step):
            some = queries[at : at + step]
            word = np.tile(words, len(some))
            blocks, lanes = close_lanes(self.planes, np.repeat(self.prints[some], len(words)), word, self.lanes[word])
            found.append((at + blocks // len(words), word[blocks], lanes))
        return tuple(np.concatenate(x) for x in zip(*found))

    def at(self, words: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the set ``lanes``, each after the index of its word."""
        block, lane = _set_lanes(lanes)
        return block, self.rows[64 * words[block] + lane]

    def pack(self) -> None:
        """Close the gaps once half of the lanes are empty."""
        if 2 * int(np.bitwise_count(self.lanes).sum()) < len(self.rows):
            self.__init__(self.prints, self.at(np.arange(len(self.lanes)), self.lanes)[1])


def _reach(left: _Remaining, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Take all rows that the row ``start`` reaches out of ``left``, with one
    link for each. They belong to one group, so they needn't be compared with
    each other."""
    waiting = [start]
    while waiting and left.lanes.any():
        ready = np.concatenate(waiting)
        queries, waiting = ready[:64], [ready[64:]] if len(ready) > 64 else []
        query, words, lanes = left.near(queries)
        ends = np.searchsorted(query, np.arange(len(queries) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            lanes[a:b] &= left.lanes[words[a:b]]
            left.lanes[words[a:b]] ^= lanes[a:b]
        block, rows = left.at(words, lanes)
        if len(rows):
            yield queries[query[block]], rows
            waiting.append(rows)
            left.pack()


def _large_bucket(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected in one bucket, at most ``_FEW`` for
    each row.

    Up to 64 rows at a time are compared with all that are left. A row with few
    close ones is linked to each of them and is done. From a row with many, all
    that it reaches is taken out, so a dense group, where nearly all rows are
    close to each other, is used up after a few comparisons of each row.
    """
    left = _Remaining(prints, np.arange(len(prints)))
    found = [(np.empty(0, int), np.empty(0, int))]
    while left.lanes.any():
        first = np.flatnonzero(left.lanes)[:1]
        bits = np.uint64(1) << _set_lanes(left.lanes[first])[1].astype(np.uint64)
        seeds = left.at(first, left.lanes[first])[1]
        query, words, lanes = left.near(seeds)
        lanes = np.where(words == first, lanes & ~bits[query], lanes)
        few = np.bincount(query, np.bitwise_count(lanes), len(seeds)) <= _FEW
        some = few[query]
        block, rows = left.at(words[some], lanes[some])
        found.append((seeds[query[some][block]], rows))
        left.lanes[first] ^= np.bitwise_or.reduce(bits[few], initial=np.uint64(0))
        if not few.all():
            start = np.flatnonzero(~few)[:1]
            left.lanes[first] ^= bits[start]
            found.extend(_reach(left, seeds[start]))
        left.pack()
    return tuple(np.concatenate(x) for x in zip(*found))


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by bucket."""

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, prints, nodes = rows[:, :3], rows[:, 3].astype(np.uint64), rows[:, 4]
        new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        ends = np.append(new[1:], len(rows))
        small = np.repeat(ends - new <= 512, ends - new)
        parts = [(np.flatnonzero(small), None)] + [(np.arange(a, b), b - a) for a, b in zip(new, ends) if b - a > 512]
        for at, n in parts:
            if not len(at):
                continue
            if n:
                a, b = _large_bucket(prints[at])
            else:
                sizes = (ends - new)[ends - new <= 512]
                a, b = _small_buckets(prints[at], np.repeat(np.cumsum(sizes), sizes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[at[a]]), pa.array(nodes[at[b]])], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(np.int64))
        if sum(map(len, held)) >= 2 * BUCKET_ROWS:
            rows = np.concatenate(held)
            new = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1))
            if len(new):  # the last bucket may go on in the next batch
                yield from links(rows[: new[-1] + 1])
                held = [rows[new[-1] + 1 :]]
    if held:
        yield from links(np.concatenate(held))


def _bucket_keys(prints: Column) -> Column:
    """The keys of a fingerprint's 15 buckets."""
    block = lambda k: F.shiftrightunsigned(prints, _BLOCKS[k][0]).bitwiseAND(F.lit((1 << _BLOCKS[k][1]) - 1))
    return F.array(
        *[F.lit(i << 22) + F.shiftleft(block(a), 11) + block(b) for i, (a, b) in enumerate(combinations(range(6), 2))]
    )


def link_fingerprints(nodes: DataFrame) -> DataFrame:
    """``a``, ``b``: links that connect all ``nodes`` (fingerprint, node) whose
    fingerprints differ in at most 4 bits, directly or through others.

    A bucket with more than ``BUCKET_ROWS`` fingerprints is dealt into parts,
    and every two parts are compared in a group of their own.
    """
    keyed = nodes.select(F.explode(_bucket_keys(F.col("fingerprint"))).alias("key"), "fingerprint", "node")
    crowded = keyed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / BUCKET_ROWS), F.lit(1)).cast("long")
    dealt = (
        keyed.join(crowded, "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts))
        .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "fingerprint", "node")
    )
    sorted_ = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return map_batches(sorted_, _link_buckets, "a long, b long")


def near_duplicates(rows: DataFrame, text: str = "text", row_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row_id``, ``fingerprint`` and ``component_id``, the smallest id that can
    be reached over links, for every row.

    Equal fingerprints are compared once, under their smallest id. A null text
    has fingerprint 0. Rows without an id follow the others of their
    fingerprint; if none has an id, their component is null.
    """
    prints = materialise(with_fingerprints(rows, text, row_id, shingle_words), "near_duplicates")
    nodes = materialise(prints.groupBy("fingerprint").agg(F.min(row_id).alias("node")), "near_duplicates")
    roots = smallest_reachable(link_fingerprints(nodes.where("node is not null")))
    found = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(found, "fingerprint")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    Rows without an id stay."""
    gone = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint (16 hexadecimal digits) and group of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
