"""Vectors as short codes: one codebook entry for each part of a vector.

A vector's components become integers and are cut into equal parts. Each part
position has a codebook of 16 entries, moved by rounds of k-means over all
vectors; a part's code is the nearest entry.

Most parts aren't compared with all entries. Space is cut into a grid of coarse
cells. For a cell, an entry can be left out if even its nearest point of the
cell is farther from it than the cell's farthest point is from another entry.
What is left is remembered for each cell, so that later parts in the cell are
only measured against these few entries, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import map_batches
from practice_atlas.session import materialise
from practice_atlas.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Integer steps in one unit of a component.
SCALE = 4096
#: Components are held to this range, so that squared distances fit 64 bits.
LARGEST = (1 << 27) - 1
#: Width of a grid cell in integer steps.
CELL = 256
#: Cells that a task remembers for each part position before it starts anew.
MOST_CELLS = 1 << 17


class Codebook:
    """The entries of one part position, with what is known about grid cells."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        # A cell is found by a hash of its coordinates, which are kept to tell cells of one hash apart.
        self.mix = np.random.default_rng(entries.shape[1]).integers(-(2**62), 2**62, entries.shape[1]) | 1
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.candidates = np.zeros((0, len(self.entries)), bool)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (a row of grid coordinates), which entries may be nearest to some point of it."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        # Squared distances add up over dimensions, each of which has few different coordinates.
        for own, centres in zip(cells.T, self.entries.T):
            places, at = np.unique(own, return_inverse=True)
            low = (places * self.cell)[:, None]
            below, above = low - centres, centres - (low + self.cell - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[at]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[at]
        # An equal distance keeps both, as ties go to the lower entry.
        return least <= most.min(axis=1, keepdims=True)

    def _candidates_of(self, parts: np.ndarray) -> np.ndarray:
        """For each part, which entries its cell leaves over; new cells are remembered."""
        cells = parts // self.cell
        names = (cells @ self.mix).tolist()
        new = {name: i for i, name in enumerate(names) if name not in self.known}
        if len(self.known) + len(new) > MOST_CELLS:
            self._forget()
            new = {name: i for i, name in enumerate(names)}
        if new:
            self.known.update(zip(new, range(len(self.cells), len(self.cells) + len(new))))
            found = cells[list(new.values())]
            self.cells = np.concatenate([self.cells, found])
            self.candidates = np.concatenate([self.candidates, self._not_dominated(found)])
        slots = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        other = (self.cells[slots] != cells).any(axis=1)
        return self.candidates[slots] | other[:, None]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance; ties go to the lower entry."""
        codes = np.zeros(len(parts), np.int64)
        if not parts.size:
            return codes, codes.copy()
        least = np.full(len(parts), np.iinfo(np.int64).max)
        squares = (parts * parts).sum(axis=1)
        for code, (entry, left) in enumerate(zip(self.entries, self._candidates_of(parts).T)):
            rows = np.flatnonzero(left)
            distances = squares[rows] - 2 * (parts[rows] @ entry) + entry @ entry
            closer = distances < least[rows]
            least[rows[closer]], codes[rows[closer]] = distances[closer], code
        return codes, least


def _cuts(width: int, parts: int) -> list[slice]:
    return [slice(i * width // parts, (i + 1) * width // parts) for i in range(parts)]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _sums(rows: DataFrame, books: list[np.ndarray]) -> list:
    """For each part position and entry, how many parts are nearest to it and their sum.
    Every task sends one row for each; so does the result, however many vectors there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(entries) for entries in books]
        counts = [np.zeros(len(entries), np.int64) for entries in books]
        sums = [np.zeros_like(entries) for entries in books]
        for batch in batches:
            vectors = _vectors(batch)
            for cut, book, count, total in zip(_cuts(vectors.shape[1], len(books)), codebooks, counts, sums):
                codes, _ = book.nearest(vectors[:, cut])
                count += np.bincount(codes, minlength=len(count))
                np.add.at(total, codes, vectors[:, cut])
        found = [
            {"part": p, "entry": e, "count": int(counts[p][e]), "place": i, "total": int(x)}
            for p in range(len(books)) for e in np.flatnonzero(counts[p]).tolist() for i, x in enumerate(sums[p][e])
        ]
        if found:
            yield pa.RecordBatch.from_pylist(found)

    sent = map_batches(rows.select("_vector"), add, "part long, entry long, count long, place long, total long")
    return sent.groupBy("part", "entry", "place").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).collect()


def fit_codebooks(rows: DataFrame, first: list[list[int]], parts: int = PARTS, rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebooks after ``rounds`` rounds over the integer vectors ``_vector``
    of ``rows``. They start as the parts of the vectors ``first``."""
    start = np.array(first, np.int64)
    books = [start[:, cut].copy() for cut in _cuts(start.shape[1], parts)]
    for _ in range(rounds):
        moved = [book.copy() for book in books]
        for r in _sums(rows, books):
            moved[r.part][r.entry, r.place] = r.total // r["count"]
        books = moved
    return books


def encode_vectors(
    rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebooks that decode them.

    Returns a table of ``row``, the whole row as it came, ``codes``, the entry of
    each part, and ``error``, the squared distance between the integer vector and
    what the codes stand for. A vector is left out if it is null or empty, has a
    component that is null or not finite, or hasn't the most common length (the smallest of
    equally common ones). Components beyond ``LARGEST`` steps count as that. The
    codebooks start as the ``entries`` vectors with the smallest ids, nulls first,
    ties by the vector; fewer vectors give fewer entries, none an empty table.
    """
    steps = F.transform(F.col(vector), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size(vector) > 0) & sound).select(F.struct("*").alias("row"), steps.alias("_vector"))
    usable = materialise(usable, "vector_steps")
    lengths = usable.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("_vector") == (lengths.n if lengths else 0))
    first = [r._vector for r in usable.orderBy(F.col("row")[row_id], "_vector").select("_vector").limit(entries).collect()]
    books = fit_codebooks(usable, first, parts, rounds) if first else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        for batch in batches:
            vectors = _vectors(batch)
            found = [book.nearest(vectors[:, cut]) for book, cut in zip(codebooks, _cuts(vectors.shape[1], len(books)))]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.int32)
            offsets = np.arange(0, codes.size + 1, len(books), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(offsets, codes.ravel()), pa.array(sum(errors for _, errors in found))],
                ["row", "codes", "error"],
            )

    schema = usable.select("row", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return map_batches(usable, encode, schema), books


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every stored embedding, with its error and that of all embeddings of its label."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded = materialise(coded.select("row.vec_id", "row.label", digits.alias("code"), "error"), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    listed = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )
