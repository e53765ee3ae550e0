"""Vector codes against plain k-means over integers, on made-up vectors."""

import hashlib
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

pytest.importorskip("practice_atlas.llm")

from practice_atlas.llm import vector_codes


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    width = len(vectors[0]) // parts
    codes, errors, books = [[] for _ in vectors], [0] * len(vectors), []
    for p in range(parts):
        own = [v[p * width : (p + 1) * width] for v in vectors]
        book = [list(v) for v in own[:entries]]
        near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, e)), i) for i, e in enumerate(book))
        for _ in range(rounds):
            held = [near(v)[1] for v in own]
            for i in range(len(book)):
                members = [v for v, h in zip(own, held) if h == i]
                if members:
                    book[i] = [sum(x) // len(members) for x in zip(*members)]
        for i, v in enumerate(own):
            error, code = near(v)
            codes[i].append(code)
            errors[i] += error
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("spread", [3, 600, 40_000])
def test_remembered_cells_change_nothing(spread):
    rng = np.random.default_rng(5)
    parts = rng.integers(-spread, spread, (4000, 3))
    book = vector_codes.Codebook(rng.integers(-spread, spread, (16, 3)))
    for rows in np.array_split(parts, 3):
        codes, least = book.nearest(rows)
        all_ = ((rows[:, None, :] - book.entries) ** 2).sum(axis=2)
        assert (codes == all_.argmin(axis=1)).all() and (least == all_.min(axis=1)).all()
    if spread > 3:
        assert book.candidates.mean() < 0.9  # most cells leave entries out


def test_codes_equal_plain_rounds_and_odd_vectors_are_defined(spark):
    rng = np.random.default_rng(6)
    good = [[float(x) for x in v] for v in rng.normal(0, 0.1, (300, 16))]
    good[50], good[299] = good[7], [1e30] * 16
    # Made up for the test: unusable vectors, one of another length, a null id.
    bad = [None, [], [None] * 16, [math.nan] + [0.0] * 15, [0.0] * 15 + [-math.inf], [0.5] * 3]
    rows = [(i, v, "x") for i, v in enumerate(good)] + [(i - 9, v, "x") for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, error string").repartition(4)
    coded, books = vector_codes.encode_vectors(frame)
    most = vector_codes.LARGEST
    whole = [[max(-most, min(most, math.floor(4096 * x))) for x in v] for v in good]
    codes, errors, want = plain_codes(whole)
    assert [b.tolist() for b in books] == want
    got = {r.row.vec_id: r for r in coded.collect()}
    assert sorted(got) == list(range(300))
    for i, r in got.items():
        assert (r.codes, r.error, r.row.embedding) == (codes[i], errors[i], good[i])


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.1] * 8), (2, [0.2] * 8)], "vec_id long, embedding array<float>")
    assert {tuple(r.codes) for r in vector_codes.encode_vectors(frame)[0].collect()} == {(0,) * 8, (1,) * 8}
    coded, books = vector_codes.encode_vectors(frame.limit(0))
    assert coded.count() == 0 and not books


def test_stored_embeddings(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()
    rows = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    rows.sort(key=lambda r: r["vec_id"])
    codes, errors, books = plain_codes([[math.floor(4096 * x) for x in r["embedding"]] for r in rows])
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(listed.encode()).hexdigest()
    total = {}
    for r, e in zip(rows, errors):
        total[r["label"]] = total.get(r["label"], 0) + e
    want = [(r["vec_id"], "".join(f"{c:02x}" for c in own), e, total[r["label"]], digest) for r, own, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, vector_codes.compress_embeddings(spark, folder).collect())) == want
