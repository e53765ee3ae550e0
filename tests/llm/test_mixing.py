"""Targets of the source mix against a plain filling of levels, on made-up sizes."""

import collections
import os
import random
import re

import pyarrow.parquet as pq
import pytest

pytest.importorskip("practice_atlas.llm")

from practice_atlas.llm import mixing


def plain_targets(sizes):
    """Targets by the rule as told: share by weight, stop at three times a
    source's size, share the excess among the rest, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, stopped = float(sum(sizes.values())), {}
    while True:
        rest = [s for s in names if s not in stopped]
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if shares[s] > 3 * sizes[s] * (1 + 1e-12)]
        if not above:
            return shares | stopped
        for s in above:
            stopped[s] = 3.0 * sizes[s]
            left -= stopped[s]


def cases():
    yield {"a": 250, "b": 250, "c": 250, None: 250}
    yield {"a": 50, "b": 20, "c": 10}
    yield {"a": 0, "b": 0}
    yield {"a": 1, "b": 1, "c": 1000}
    rng = random.Random(4)
    for n in (1, 2, 5, 9):
        yield {f"s{i}": rng.choice((0, 1, 10, 10, 25, 400)) for i in range(n)} | {None: 10}


def test_targets_follow_the_rule(spark):
    for sizes in cases():
        plan = mixing.source_plan(spark.createDataFrame(list(sizes.items()), "source string, size long").coalesce(1)).collect()
        want = plain_targets(sizes)
        assert {r.source: r.source_size for r in plan} == sizes
        for r in plan:
            assert r.target == pytest.approx(want[r.source], abs=1e-6)
        assert sum(r.target for r in plan) == pytest.approx(sum(sizes.values()))


def test_sources_sized_as_they_weigh_are_taken_whole(spark):
    rows = [(i, "word " * 10, s, 0) for i, s in enumerate("aaaaabbc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    assert sorted(r.doc_id for r in mixing.training_order(docs).collect()) == list(range(8))


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    sizes, taken = collections.Counter(), collections.Counter()
    for r in rows:
        sizes[r["source"]] += words[r["doc_id"]]
    want = plain_targets(sizes)
    got = mixing.mix_documents(spark, folder).collect()
    assert len(got) == len(rows)
    source = {r["doc_id"]: r["source"] for r in rows}
    for r in got:
        own = source[r.doc_id]
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[own])
        assert r.target == pytest.approx(want[own]) and 0 <= r.taken <= 3 * r["size"]
        taken[own] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(words[i] for i in words if source[i] == s)
