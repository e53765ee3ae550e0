"""Sampled segmentations of texts into vocabulary pieces, and back.

A text can be cut into pieces in a vast number of ways; training on sampled
ones makes a model robust. This draws the ``k`` distinct segmentations with the
largest log-probabilities after independent Gumbel noise was added to each
(Gumbel top-k), which is sampling without replacement.

The noise of single segmentations is never drawn. The largest perturbed value
of a set of segmentations has a Gumbel distribution of its own, so a best-first
(A*) search over the lattice goes by the exact maximum of every open branch:

- The root's value is drawn first. Going through the lattice, one edge inherits
  the value, with its probability; the other edges of that node form an open
  branch, whose value is drawn below the inherited one.
- The open branch with the largest value leads to the next segmentation.
- The largest value left open after ``k`` results is the threshold that gives
  every result its inclusion probability.

Words are cut apart before their spaces, where no piece goes on, so a word's
lattice is built once for all its places in a batch of texts, and the walks
through the lattices of all words are done together, as array operations.

A long text is walked part by part. Of each part, only the pieces taken and the
open branches with the largest values are kept, and a part's lattices are built
again if a later segmentation leaves the first one there. A single word without
spaces is never cut, so its lattice is held whole.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, map_batches, text_slices
from practice_atlas.llm.vocabulary import SPACE, Vocabulary, default_path, read_vocabulary, split_words

SAMPLES = 2
#: Text whose lattices are held at once; its arrays take a hundred times that.
_HELD_BYTES = 2 << 20
#: Characters of a long text whose lattices are held at once.
_PART_CHARS = 1 << 19
#: A space that a text can be cut at: the first of its run, and not the last character.
_CUT = re.compile(r"(?<! ) (?=[\s\S])")
#: Pieces decoded at once.
_DECODED = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, that follow from 64-bit seeds."""
    x = seeds * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def below(place: np.ndarray, bound: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Gumbel values round ``place``, given that they are below ``bound``."""
    return place - np.log(np.exp(np.minimum(place - bound, 700.0)) - np.log(chance))


class Trie(NamedTuple):
    """The pieces by their UTF-8 bytes: next state by state and byte (0: none),
    and each state's piece (-1: none)."""

    steps: np.ndarray
    piece: np.ndarray


def build_trie(vocabulary: Vocabulary) -> Trie:
    states: dict[tuple[int, int], int] = {}
    ends = {}
    for text, (piece, _) in vocabulary.pieces.items():
        state = 1
        for byte in text.encode():
            state = states.setdefault((state, byte), len(states) + 2)
        ends[state] = piece
    steps = np.zeros((len(states) + 2, 256), dtype=np.int32)
    keys = np.array(list(states), dtype=np.int64).reshape(-1, 2)
    steps[keys[:, 0], keys[:, 1]] = np.fromiter(states.values(), np.int32, len(states))
    piece = np.full(len(states) + 2, -1, dtype=np.int32)
    piece[list(ends)] = list(ends.values())
    return Trie(steps, piece)


class Lattices:
    """The lattices of many words. A node is a byte's place; a word's last node,
    without edges, follows its last byte. A node's edges lie together."""

    def __init__(self, words: list[bytes], vocabulary: Vocabulary, trie: Trie):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum(lengths + 1) - 1
        self.begin = ends - lengths
        scores = np.full(vocabulary.size, 0.0)
        for piece, score in vocabulary.pieces.values():
            scores[piece] = score
        byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        self.first = np.zeros(len(text), dtype=np.int32)
        self.degree = np.zeros(len(text), dtype=np.int32)
        total = np.zeros(len(text))  # log-probability of all ways from here to the word's end
        inner = (text & 0xC0) == 0x80
        width = 1 + (text >= 0xC0) + (text >= 0xE0) + (text >= 0xF0)
        columns: list[tuple[np.ndarray, ...]] = []
        edges = 0
        longest_first, sorted_lengths = ends[order], -lengths[order]
        for back in range(1, int(lengths.max(initial=0)) + 1):
            node = longest_first[: np.searchsorted(sorted_lengths, -back, side="right")] - back
            found = []
            rows = np.flatnonzero(~inner[node])
            at, state = node[rows], np.ones(len(rows), dtype=np.int32)
            single = inner[node]
            while len(rows):
                state = trie.steps[state, text[at]]
                on = state > 0
                rows, at, state = rows[on], at[on] + 1, state[on]
                piece = trie.piece[state]
                hit = piece >= 0
                if hit.any():
                    found.append((rows[hit], piece[hit], at[hit], scores[piece[hit]]))
                    whole = rows[hit][at[hit] - node[rows[hit]] == width[node[rows[hit]]]]
                    single[whole] = True
            # A character without a piece of its own goes byte by byte.
            rows = np.flatnonzero(~single)
            found.append((rows, byte_ids[text[node[rows]]], node[rows] + 1, np.full(len(rows), vocabulary.unknown)))
            rows = np.flatnonzero(inner[node])
            found.append((rows, byte_ids[text[node[rows]]], node[rows] + 1, np.zeros(len(rows))))
            row, piece, target, score = (np.concatenate(x) for x in zip(*found))
            by_node = np.argsort(row, kind="stable")
            row, piece, target = row[by_node], piece[by_node], target[by_node]
            weight = score[by_node] + total[target]
            degree = np.bincount(row, minlength=len(node))
            start = np.cumsum(degree) - degree
            top = np.maximum.reduceat(weight, start)
            share = np.exp(weight - top[row])
            sums = np.add.reduceat(share, start)
            total[node] = top + np.log(sums)
            self.first[node], self.degree[node] = edges + start, degree
            columns.append((piece, node[row].astype(np.int32), target.astype(np.int32), share / sums[row]))
            edges += len(row)
        none = (*[np.zeros(0, np.int32)] * 3, np.zeros(0))
        self.piece, self.source, self.target, self.chance = (np.concatenate(x) for x in zip(none, *columns))

    def siblings(self, edge: int) -> tuple[int, int]:
        """First edge and number of edges of the node that ``edge`` leaves."""
        node = self.source[edge]
        return int(self.first[node]), int(self.degree[node])

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go from every node to its word's end, each edge by its probability.
        Returns the edges taken, walk after walk, and how many each walk took."""
        walks = np.arange(len(nodes))
        taken, counts, step = [], np.zeros(len(nodes), dtype=np.int64), 0
        while True:
            on = self.degree[nodes] > 0
            if not on.all():
                walks, nodes, seeds = walks[on], nodes[on], seeds[on]
            if not len(walks):
                break
            step += 1
            seeds = seeds + _GOLDEN
            edge, left = self.first[nodes].copy(), self.degree[nodes] - 1
            rest = uniform(seeds)
            going = np.flatnonzero(left)
            while len(going):
                rest[going] -= self.chance[edge[going]]
                going = going[(rest[going] > 0) & (left[going] > 0)]
                edge[going] += 1
                left[going] -= 1
                going = going[left[going] > 0]
            taken.append((walks, edge))
            counts[walks] = step
            nodes = self.target[edge]
        out = np.zeros(counts.sum(), dtype=np.int32)
        begin = np.cumsum(counts) - counts
        for k, (walks, edge) in enumerate(taken):
            out[begin[walks] + k] = edge
        return out, counts


class _Path(NamedTuple):
    """A segmentation of one text: its edges, the word of each, the
    log-probability before each, its own log-probability, and the values of the
    branches left open at each edge."""

    edges: np.ndarray
    words: np.ndarray
    before: np.ndarray
    total: float
    open: np.ndarray


def _extend(lattices: Lattices, nodes: list[np.ndarray], words: list[np.ndarray], seeds: np.ndarray, base: np.ndarray, bound: np.ndarray, done: int = 0) -> list[_Path]:
    """Walk on through each text's ``nodes`` (one for each of ``words``), from
    log-probability ``base``, with all open branches below ``bound``. ``done``
    pieces of the same walk come before these."""
    sizes = np.array([len(n) for n in nodes])
    flat = np.concatenate(words)
    start = np.repeat(seeds, sizes) + flat.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    start = (start ^ (start >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    edges, counts = lattices.walk(np.concatenate(nodes), start)
    ends = np.cumsum(np.add.reduceat(np.append(counts, 0), np.cumsum(sizes) - sizes) * (sizes > 0))
    lengths = np.diff(ends, prepend=0)
    chance = lattices.chance[edges]
    before = np.log(chance)
    gained = np.cumsum(before)
    np.subtract(gained, before, out=before)
    origin = np.concatenate([[0.0], gained])[ends - lengths]
    before += np.repeat(base - origin, lengths)
    noise = np.repeat(seeds ^ np.uint64(0xA5A5A5A5A5A5A5A5), lengths) + np.arange(done, done + len(edges), dtype=np.uint64) * _GOLDEN
    noise -= np.repeat((ends - lengths).astype(np.uint64) * _GOLDEN, lengths)
    open_ = below(before + np.log1p(-chance), np.repeat(bound, lengths), uniform(noise))
    word = np.repeat(flat, counts)
    totals = base + np.concatenate([[0.0], gained])[ends] - origin
    return [
        _Path(edges[a:b], word[a:b], before[a:b], float(t), open_[a:b]) for a, b, t in zip(ends - lengths, ends, totals)
    ]


def _choose(chances: np.ndarray, tried: set[int], chance: float) -> int:
    """One of the edges not tried yet, by their probabilities."""
    left = [k for k in range(len(chances)) if k not in tried]
    at = chance * sum(chances[k] for k in left)
    for k in left:
        at -= chances[k]
        if at <= 0:
            return k
    return left[-1]


class Sample(NamedTuple):
    pieces: np.ndarray
    log_probability: float
    log_inclusion: float


def _word_lattices(texts: list[str], vocabulary: Vocabulary, trie: Trie) -> tuple[list[np.ndarray], Lattices]:
    """The lattices of all distinct words, and the numbers of each text's words in them."""
    index: dict[str, int] = {}
    ids = [np.array([index.setdefault(w, len(index)) for w in split_words(t)], dtype=np.int64) for t in texts]
    return ids, Lattices([w.encode("utf-8", "replace") for w in index], vocabulary, trie)


def _draw_rest(chances: np.ndarray, gone: set[int], seed: np.ndarray, turn: int, before: float, bound: float) -> tuple[int, float]:
    """The edge by which an open branch goes on, which joins ``gone``, and the value
    of what stays open there."""
    noise = uniform(seed + np.uint64(turn) * np.arange(1, 3, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    new = _choose(chances, gone, noise[0])
    gone.add(new)
    rest = sum(chances[j] for j in range(len(chances)) if j not in gone)
    return new, below(before + np.log(rest), bound, noise[1]) if rest > 0 else -np.inf


def _later_seeds(seeds: np.ndarray, turn: int) -> np.ndarray:
    return seeds + np.uint64(turn) * np.uint64(0x165667B19E3779F9)


def sample_texts(texts: list[str], seeds: np.ndarray, k: int, vocabulary: Vocabulary, trie: Trie) -> list[list[Sample]]:
    """At most ``k`` distinct segmentations for each text, the one with the
    largest perturbed value first. A text has fewer if there are no more."""
    ids, lattices = _word_lattices(texts, vocabulary, trie)
    root = -np.log(-np.log(uniform(seeds)))
    with np.errstate(divide="ignore", over="ignore"):
        firsts = _extend(lattices, [lattices.begin[i] for i in ids], [np.arange(len(i), dtype=np.int32) for i in ids], seeds, np.zeros(len(ids)), root)
        found = [[path] for path in firsts]
        tried: list[dict[tuple[int, int], set[int]]] = [{} for _ in texts]
        for turn in range(1, k):
            todo = []
            for t, paths in enumerate(found):
                tops = [int(p.open.argmax()) if len(p.open) else -1 for p in paths]
                values = [p.open[a] if a >= 0 else -np.inf for p, a in zip(paths, tops)]
                best = int(np.argmax(values))
                if len(paths) < turn or values[best] == -np.inf:
                    continue
                path, at, bound = paths[best], tops[best], float(values[best])
                old = int(path.edges[at])
                node_first, degree = lattices.siblings(old)
                chances = lattices.chance[node_first : node_first + degree]
                gone = tried[t].setdefault((best, at), {old - node_first})
                new, path.open[at] = _draw_rest(chances, gone, seeds[t : t + 1], turn, path.before[at], bound)
                todo.append((t, path, at, node_first + new, bound))
            if not todo:
                break
            nodes, words = [], []
            for t, path, at, edge, _ in todo:
                word = int(path.words[at])
                nodes.append(np.concatenate([[lattices.target[edge]], lattices.begin[ids[t][word + 1 :]]]))
                words.append(np.arange(word, len(ids[t]), dtype=np.int32))
            which = np.array([x[0] for x in todo])
            base = np.array([p.before[a] + np.log(lattices.chance[e]) for _, p, a, e, _ in todo])
            tails = _extend(lattices, nodes, words, _later_seeds(seeds[which], turn), base, np.array([x[4] for x in todo]))
            for (t, path, at, edge, _), tail in zip(todo, tails):
                shut = np.full(at + 1, -np.inf)
                found[t].append(
                    _Path(
                        np.concatenate([path.edges[:at], np.array([edge], np.int32), tail.edges]), np.concatenate([path.words[: at + 1], tail.words]),
                        np.concatenate([path.before[: at + 1], tail.before]), tail.total, np.concatenate([shut, tail.open]),
                    )
                )
        out = []
        for paths in found:
            bound = max((p.open.max() for p in paths if len(p.open)), default=-np.inf)
            out.append([Sample(lattices.piece[p.edges], p.total, _log_inclusion(p.total - bound)) for p in paths])
    return out


class _Place(NamedTuple):
    """Where a long text can be taken up again: the first character of a part and
    the number of its first word."""

    char: int
    word: int


class _Branch(NamedTuple):
    """An open branch of a long text: its value, the pieces and log-probability
    before it, its part and word, and the edges that leave its node."""

    value: float
    at: int
    before: float
    place: _Place
    word: int
    first: int
    taken: int
    chances: np.ndarray


def _parts(text: str, begin: int, size: int) -> Iterator[tuple[int, str]]:
    """``text`` from ``begin`` on, cut at a space after ``size`` characters each
    time, so that the parts' words are the text's words."""
    while begin < len(text):
        cut = _CUT.search(text, begin + size)
        end = cut.start() if cut else len(text)
        yield begin, text[begin:end]
        begin = end + 1


def sample_long_text(text: str, seed: np.ndarray, k: int, vocabulary: Vocabulary, trie: Trie, size: int = _PART_CHARS) -> list[Sample]:
    """:func:`sample_texts` for one text, of which ``size`` characters are worked on at once."""

    def follow(place: _Place, seed: np.ndarray, base: float, bound: float, at: int = 0, word: int = 0, edge: int = -1) -> tuple[np.ndarray, float, list[_Branch]]:
        """Walk from ``edge`` of a word, or else from the part's beginning, to the text's end."""
        taken, branches, done = [np.zeros(0, np.int32)], [], 0
        number = place.word
        for char, part in _parts(text, place.char, size):
            (ids,), lattices = _word_lattices([part], vocabulary, trie)
            nodes, words = lattices.begin[ids], np.arange(number, number + len(ids), dtype=np.int32)
            if edge >= 0:
                nodes = np.concatenate([[lattices.target[edge]], nodes[word - number + 1 :]])
                words = words[word - number :]
                taken.append(lattices.piece[edge : edge + 1])
                base, at, edge = base + np.log(lattices.chance[edge]), at + 1, -1
            (path,) = _extend(lattices, [nodes], [words], seed, np.array([base]), np.array([bound]), done)
            largest = np.argsort(-path.open, kind="stable")[:k]
            for i in largest[path.open[largest] > -np.inf].tolist():
                first, degree = lattices.siblings(int(path.edges[i]))
                chances = lattices.chance[first : first + degree].copy()
                branches.append(
                    _Branch(float(path.open[i]), at + done + i, float(path.before[i]), _Place(char, number), int(path.words[i]), first, int(path.edges[i]) - first, chances)
                )
            branches = heapq.nlargest(k, branches, key=lambda b: b.value)
            taken.append(lattices.piece[path.edges])
            base, done, number = path.total, done + len(path.edges), number + len(ids)
        return np.concatenate(taken), float(base), branches

    root = -np.log(-np.log(uniform(seed)))
    with np.errstate(divide="ignore", over="ignore"):
        found = [follow(_Place(0, 0), seed, 0.0, float(root[0]))]
        tried: dict[tuple[int, int], set[int]] = {}
        for turn in range(1, k):
            options = [(branch.value, -p, -b) for p, (_, _, branches) in enumerate(found) for b, branch in enumerate(branches)]
            value, p, b = max(options, default=(-np.inf, 0, 0))
            if value == -np.inf:
                break
            pieces, _, branches = found[-p]
            branch = branches[-b]
            gone = tried.setdefault((-p, branch.at), {branch.taken})
            new, left = _draw_rest(branch.chances, gone, seed, turn, branch.before, value)
            branches[-b] = branch._replace(value=float(left))
            tail, total, later = follow(branch.place, _later_seeds(seed, turn), branch.before, value, branch.at, branch.word, branch.first + new)
            found.append((np.concatenate([pieces[: branch.at], tail]), total, later))
    bound = max((branch.value for _, _, branches in found for branch in branches), default=-np.inf)
    return [Sample(pieces, total, _log_inclusion(total - bound)) for pieces, total, _ in found]


def _log_inclusion(above: float) -> float:
    """Logarithm of the chance that a Gumbel value is over the threshold, which
    lies ``above`` below its place."""
    if above < -30:
        return above
    return float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


def decoder(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes that each piece id stands for."""
    table = [b""] * vocabulary.size
    for text, (piece, _) in vocabulary.pieces.items():
        table[piece] = text.replace(SPACE, " ").encode()
    for byte, piece in enumerate(vocabulary.byte_ids):
        table[piece] = bytes([byte])
    return table


def decode(pieces: np.ndarray, table: list[bytes]) -> str:
    """The text that piece ids stand for, without the space put in front."""
    return b"".join(map(table.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")


def restores(pieces: np.ndarray, table: list[bytes], text: str) -> bool:
    """Whether decoding ``pieces`` gives ``text``, compared block by block."""
    want, at = (" " + text).encode() if text else b"", 0
    for start in range(0, len(pieces), _DECODED):
        part = b"".join(map(table.__getitem__, pieces[start : start + _DECODED].tolist()))
        if want[at : at + len(part)] != part:
            return False
        at += len(part)
    return at == len(want)


def sample_pieces(rows: DataFrame, vocabulary: Vocabulary, k: int = SAMPLES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``k`` rows for each of ``rows``, fewer if a text has fewer segmentations:
    ``key``, ``sample`` from 1, ``pieces``, ``n_pieces``, ``log_probability``,
    ``log_inclusion`` (natural logarithms) and ``restored``, whether decoding the
    pieces gave back the text.

    The noise follows from ``key``, so rows that repeat a key and text get equal
    samples and reruns agree. An empty or null text has one segmentation,
    without pieces.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    names = [key, "sample", "pieces", "n_pieces", "log_probability", "log_inclusion", "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*shared.value)
        trie, table = build_trie(own), decoder(own)
        for batch in text_slices(batches, "_text", _HELD_BYTES):
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            seeds = batch.column("_seed").to_numpy().astype(np.uint64)
            if len(texts) == 1 and len(texts[0]) > _PART_CHARS:
                samples = [sample_long_text(texts[0], seeds, k, own, trie)]
            else:
                samples = sample_texts(texts, seeds, k, own, trie)
            flat = [s for found in samples for s in found]
            lengths = np.array([len(s.pieces) for s in flat], dtype=np.int64)
            source = np.repeat(np.arange(len(texts)), [len(found) for found in samples])
            pieces = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate([s.pieces for s in flat]), pa.int32())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(source)),
                    pa.array([n + 1 for found in samples for n in range(len(found))], pa.int32()),
                    pieces,
                    pa.array(lengths),
                    pa.array([s.log_probability for s in flat]),
                    pa.array([s.log_inclusion for s in flat]),
                    pa.array([restores(s.pieces, table, texts[t]) for s, t in zip(flat, source)]),
                ],
                names,
            )

    kind = rows.schema[key].dataType.simpleString()
    seeded = rows.select(key, F.xxhash64(key).alias("_seed"), F.col(text).alias("_text"))
    return map_batches(
        seeded,
        run,
        f"`{key}` {kind}, sample int, pieces array<int>, n_pieces long, log_probability double, log_inclusion double, restored boolean",
    )


def document_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, by the vocabulary in the
    folder that ``TOKENIZER_DIR`` names."""
    return sample_pieces(documents(spark, folder), read_vocabulary(default_path()))
