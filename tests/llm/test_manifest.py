"""The manifest against a hash tree built level by level, on made-up rows."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

pytest.importorskip("practice_atlas.llm")

from practice_atlas.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout=8):
    """The root, and for each leaf its (place, siblings) by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, i in enumerate(at):
            run, place = runs[i // fanout], i % fanout
            proofs[leaf].append((place, run[:place] + run[place + 1 :]))
            at[leaf] = i // fanout
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, height", [(2, 1), (3, 1), (3, 2), (8, 3)])
def test_every_row_gets_the_proof_of_the_whole_tree(spark, fanout, height):
    sizes = {None: 1, "": 2, "a": fanout, "b": fanout**height + 1, "c": 150, "d": 2 * fanout**3 % 160 + 1, "é": 3}
    rows = [(g, i if i else None, f"{g} {i}", "x") for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "lang string, n long, words string, proof string").repartition(5)
    got = manifest.prove_rows(frame, F.sha2("words", 256), "lang", "n", fanout, height)
    got = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    trees = [plain_tree([digest(f"{g} {i}") for i in range(n)], fanout) for g, n in sizes.items()]
    root, upper = plain_tree([subroot for subroot, _ in trees], fanout)
    want = {
        (g, i if i else None): (subroot, own + above)
        for (g, n), (subroot, proofs), above in zip(sizes.items(), trees, upper) for i, own in enumerate(proofs)
    }
    assert len(got) == len(rows) == len(want)
    for r in got:
        subroot, proof = want[r.row.lang, r.row.n]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert [(s.place, s.siblings) for s in r.proof] == proof


def test_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([("a", 1)] * 20 + [(None, None)] * 3, "lang string, n long")
    got = manifest.prove_rows(frame, F.sha2(F.lit("same"), 256), "lang", "n").collect()
    assert len(got) == 23 and len({r.root for r in got}) == 1
    assert manifest.prove_rows(frame.limit(0), F.sha2(F.lit("same"), 256), "lang", "n").count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest(*[field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    langs = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs]
    trees = [plain_tree([leaf(r) for r in own]) for own in groups]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for own, (subroot, proofs), above in zip(groups, trees, upper):
        for r, proof in zip(own, proofs):
            proof = proof + above
            if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and r["text"] is not None:
                found = leaf(r | {"text": r["text"].translate(lower)})
            else:
                found = leaf(r)
            for place, others in proof:
                found = digest(*others[:place], found, *others[place:])
            siblings = digest(*[s for _, others in proof for s in others])
            want.append((r["doc_id"], leaf(r), subroot, root, siblings, found, found == root))
    assert sorted(map(tuple, manifest.document_proofs(spark, folder).collect())) == sorted(want)
