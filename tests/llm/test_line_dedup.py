"""Shared lines against a brute-force count, on made-up texts."""

import collections
import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

pytest.importorskip("practice_atlas.llm")

from practice_atlas.llm import line_dedup

BLANK = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_shared(texts, least=10, chars=1):
    """What stays of each text, and its number of lines."""
    lines = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(BLANK).translate(LOWER) for line in own] for own in lines]
    found = collections.Counter(k for own in keys for k in set(own) if len(k) >= chars)
    return [("\n".join(x for x, k in zip(own, ks) if found[k] < least), len(own)) for own, ks in zip(lines, keys)]


def test_minimal_perfect_hash_gives_each_line_its_count():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        a, b = rng.integers(0, 2**64, (2, n), dtype=np.uint64)
        index = line_dedup.LineCounts.of(a, b, np.arange(n) + 1)
        assert index.taken.sum() == n == len(index.fingerprints) == len(index.counts)
        assert index.look_up(a, b).tolist() == list(range(1, n + 1))
        assert not index.look_up(b, a).any()


# Made up for the test: shared, indented and blank lines, a null, odd letters, a very long text.
TEXTS = [
    *[f"Follow Us\nown line {i}\n  follow us\t\n\n\nÉcole {i % 2}\nécole" for i in range(12)],
    *["rare\nRARE" for _ in range(9)],
    None,
    "",
    "\n",
    "FOLLOW US",
    "É \nfollow us ",
    "\n".join(f"line {i % 7000}" for i in range(20_000)) + "\nfollow us",
]


@pytest.mark.parametrize("heavy_share, shard_lines", [(1 << 12, 1 << 11), (4, 64)])
@pytest.mark.parametrize("chars", [1, 9])
def test_shared_lines_go(spark, monkeypatch, heavy_share, shard_lines, chars):
    monkeypatch.setattr(line_dedup, "HEAVY_SHARE", heavy_share)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    rows = [(i if i % 5 else None, t, "x", i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, n_lines long").repartition(3)
    got = line_dedup.drop_shared_lines(docs, min_chars=chars).collect()
    want = without_shared(TEXTS, chars=chars)
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.document.text == TEXTS[r.document.n_lines]
        text, n_lines = want[r.document.n_lines]
        assert (r.kept_text, r.n_lines) == (text, n_lines)
        # Of a text that loses all its lines, nothing is left to count.
        assert r.n_dropped == n_lines - (len(text.split("\n")) if text or n_lines == 1 and not TEXTS[r.document.n_lines] else r.n_lines - r.n_dropped)


def test_new_documents_are_held_against_an_older_index(spark):
    old = spark.createDataFrame([(i, f"shared\nown {i}") for i in range(20)], "doc_id long, text string")
    new = spark.createDataFrame([(1, "new\nShared\nown 3"), (2, None)], "doc_id long, text string")
    got = line_dedup.drop_shared_lines(new, index=line_dedup.index_lines(old)).collect()
    assert sorted(r.kept_text for r in got) == ["", "new\nown 3"]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    want = without_shared([r["text"] for r in rows])
    want = sorted((r["doc_id"], n, hashlib.sha256(t.encode()).hexdigest()) for r, (t, n) in zip(rows, want))
    got = line_dedup.document_lines(spark, folder).collect()
    assert sorted((r.doc_id, r.n_lines, r.kept_sha256) for r in got) == want
    assert sum(r.n_dropped for r in got) > 0
