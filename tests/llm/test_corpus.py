"""Corpus operators against brute-force versions, on small made-up rows."""

import collections
import hashlib
import itertools
import math

import numpy as np
import pytest
import xxhash

pytest.importorskip("practice_atlas.llm")

from pyspark.sql import functions as F

from practice_atlas.llm import (
    exact_dedup,
    license_scan,
    mixing,
    quality_classifier,
    quality_rules,
    sampled_pieces,
    sharding,
    simhash_dedup,
    token_count,
)
from practice_atlas.llm.vocabulary import Vocabulary, default_path, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, size string"
PROSE = "the quick brown fox jumps over a lazy dog near the old river bank while it rains"
#: Made up for the tests: nulls, empty texts, copies, a repeated row, a long text.
ROWS = [
    (1, PROSE, "en", "a", 1, "x", None),
    (2, PROSE.replace(" ", "  "), "en", "a", 1, "x", None),
    (3, PROSE + " again", None, "a", 1, None, None),
    (4, None, "en", None, None, None, None),
    (5, "", "de", "b", 0, None, None),
    (6, "Released under the MIT License.\n" + PROSE, "en", "b", 1, None, None),
    (7, "mit license mit license general public license", "en", "b", 1, None, None),
    (8, " ".join(f"w{i * i % 977}" for i in range(20_000)), "en", "b", 1, None, None),
    (9, "é 漢𝔘\tß\n\n x", "fr", "b", 1, None, None),
    (None, "no id but some words", "en", "a", 1, None, None),
    (3, PROSE + " again", None, "a", 1, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_jump_shards_follow_the_published_generator(spark):
    def jump(key, shards):
        at, ahead = -1, 0
        while ahead < shards:
            at, key = ahead, (key * 2862933555777941757 + 1) % 2**64
            ahead = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
        return at

    keys = spark.range(300).select(F.xxhash64("id").alias("k"))
    rows = keys.select("k", *[sharding.jump_shard(F.col("k"), n).alias(f"s{n}") for n in (1, 8, 9)]).collect()
    for r in rows:
        assert (r.s1, r.s8, r.s9) == tuple(jump(r.k % 2**64, n) for n in (1, 8, 9))
        assert r.s9 in (r.s8, 8)


def test_mix_meets_targets_and_handles_odd_rows(spark, docs, none):
    sizes = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 90).alias("size")
    )
    rows = mixing.plan_documents(sizes, ["id"]).collect()
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert r.copies <= 3 and all(0 <= p <= 1 for p in r.positions) and len(r.positions) == r.copies
    total = sum(r["size"] for r in rows)
    for source, weight in (("s1", 5), ("s2", 2), (None, 1)):
        own = by_source[source]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, abs=90)
    assert mixing.training_order(docs).columns == docs.columns
    assert mixing.training_order(none).count() == 0


def test_exact_copies(spark, docs, none):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    many = spark.createDataFrame([(i, "same  text" if i % 3 else f"own {i}") for i in range(900)], "doc_id long, text string")
    rows = exact_dedup.find_copies(many).collect()
    assert len(rows) == 900
    for r in rows:
        assert (r.keep_id, r.group_size) == ((1, 600) if r.doc_id % 3 else (r.doc_id, 1))
    assert rows and {r.text_sha256 for r in rows if r.doc_id % 3} == {hashlib.sha256(b"same text").hexdigest()}
    assert exact_dedup.drop_copies(many).count() == 301
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 6, 7, 8, 9]
    assert exact_dedup.drop_copies(none).count() == exact_dedup.find_copies(none).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = PROSE.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(PROSE.upper().encode()) % 2**64 == want
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(b" \n") == 0


@pytest.mark.parametrize("bucket_rows", [100_000, 97])
def test_all_close_fingerprints_are_connected(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash_dedup, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(1)
    prints = set()
    for base in rng.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(20):
            flips = rng.integers(0, 64, rng.integers(0, 6))
            prints.add(int(base) ^ int(np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))))
    prints = np.array(sorted(prints), dtype=np.uint64)
    root = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(root)
        for i in range(len(prints)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)
            least = min(root[j] for j in near)
            for j in near:
                root[j] = least
        if root == before:
            break
    rows = spark.createDataFrame([(int(p.astype(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    found = dict(map(tuple, simhash_dedup.smallest_reachable(simhash_dedup.link_fingerprints(rows)).collect()))
    assert [found.get(i, i) for i in range(len(prints))] == root


@pytest.mark.parametrize("flips", [3, 8])
def test_large_buckets_lose_no_group(flips):
    rng = np.random.default_rng(5)
    bits = np.uint64(1) << rng.integers(0, 64, (6000, flips)).astype(np.uint64)
    bits[rng.random(bits.shape) < 0.1] = 0
    prints = np.unique(np.bitwise_or.reduce(bits, axis=1) ^ rng.integers(0, 2**63, dtype=np.uint64))
    rng.shuffle(prints)

    def groups(a, b):
        root = np.arange(len(prints))
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                return root.tolist()

    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    want = groups(np.repeat(np.arange(len(prints)), [len(n) for n in near]), np.concatenate(near))
    a, b = simhash_dedup._large_bucket(prints)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all()
    assert groups(a, b) == want


def test_near_duplicates_of_odd_rows(docs, none):
    assert simhash_dedup.near_duplicates(docs).count() == len(ROWS)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {1, 4, 8, None} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (2, 5)").count() == 0
    assert simhash_dedup.drop_near_duplicates(none).count() == 0


def test_repeated_words_match_a_plain_count():
    rng = np.random.default_rng(2)
    for _ in range(300):
        words = [b"%d" % w for w in rng.integers(0, rng.integers(1, 6), rng.integers(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(windows)
        marked = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        assert quality_rules.repeated_words(words) == len(marked)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark, none):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 9)))
    texts = [" ".join(word() for _ in range(rng.integers(20, 200))) for _ in range(120)]
    junk = [" ".join(word() + "***" for _ in range(80)) for _ in range(20)]  # made-up symbol noise
    rows = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts + junk)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge_texts(rows).where("kept").collect()}
    assert kept == set(range(120))
    assert quality_rules.keep_good(rows).count() == 120
    assert quality_rules.keep_good(none).count() == 0


def test_quality_rules_on_odd_rows(docs):
    rows = quality_rules.judge_texts(docs.select("doc_id", "text", "lang", "source")).collect()
    assert len(rows) == len(ROWS)
    assert {r.doc_id: r.n_words for r in rows}[4] == 0 and all(r.base_failed for r in rows if r.n_words < 10)


def test_licences(docs, none):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs.select("doc_id", "text")).collect()}
    assert (rows[6].labels, rows[6].n_base, rows[6].first_word, rows[6].score) == ("mit", 1, 3, 1.0)
    assert (rows[7].base_labels, rows[7].n_base, rows[7].first_word, rows[7].last_word) == ("gpl,mit", 3, 0, 4)
    assert (rows[4].n_words, rows[4].labels, rows[4].score) == (0, "", 0.0)
    assert license_scan.scan_licenses(none.select("doc_id", "text")).count() == 0


def test_every_licence_of_a_text_is_found(spark):
    # Made-up texts: one holds all notices, the others make some of their words common.
    notices = [wording for _, wording, _ in license_scan.NOTICES]
    texts = ["\n".join(notices), *["0 4 sa nd nc by cc"] * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert set(found[0].labels.split(",")) == {label for label, _, _ in license_scan.NOTICES}
    assert found[0].score == 1.0 and found[1].labels == ""


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""


def test_bsd_licences_and_identifiers_are_told_apart(spark):
    endorse = "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products."
    texts = {BSD: "bsd,bsd-2-clause", BSD + endorse: "bsd,bsd-3-clause", "x\n# SPDX-License-Identifier: BSD-2-Clause\n": "bsd-2-clause",
             "// SPDX-License-Identifier: Apache-2.0": "apache", "/* SPDX-License-Identifier: GPL-3.0-only */": "gpl", "identifier mitten": ""}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_attention_finds_the_bad_passage():
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 9))).encode()
    def text(bad):
        words = [word() for _ in range(256)]
        if bad:  # made-up noise in one passage of four
            at = 64 * int(rng.integers(0, 4))
            words[at : at + 64] = [w + b"$$" for w in words[at : at + 64]]
        return quality_classifier.passage_features(b" ".join(words))

    labels = [i % 2 for i in range(240)]
    texts = [text(not k) for k in labels]
    model = quality_classifier.fit(texts[:160], labels[:160])
    held_out = [quality_classifier._forward(model, t.astype(float), np.array([0]))["score"][0] >= 0.5 for t in texts[160:]]
    assert np.mean(np.array(held_out) == labels[160:]) > 0.95
    assert quality_classifier.fit([], [])["bias"] == 0


def test_passages_to_learn_from_are_limited(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "TRAINING_PASSAGES", 5)
    docs = spark.createDataFrame([(i, f"w{i} " * 64 * (i % 3 + 1)) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    texts, learned = quality_classifier.training_sample(docs, labels, "quality")
    for label in (0, 1):
        sizes = [len(t) for t, k in zip(texts, learned) if k == label]
        assert 5 <= sum(sizes) <= 7


def test_all_passages_of_labelled_texts_are_learned_from(spark, monkeypatch):
    rng = np.random.default_rng(6)
    # Made-up texts: one passage of a long bad text is noise.
    long = [[f"w{w}" for w in rng.integers(0, 999, 64 * 100)] for _ in range(8)]
    for words in long[::2]:
        words[64 * 50 : 64 * 51] = ["$$"] * 64
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(long)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    texts, quality = quality_classifier.training_sample(docs, labels, "quality")
    assert [len(t) for t in texts] == [100] * 8
    assert [bool((t[:, ord("$")] > 0).any()) for t in texts] == [q == 0 for q in quality]
    whole = quality_classifier.fit(texts, quality)
    monkeypatch.setattr(quality_classifier, "PASSAGES_AT_ONCE", 250)
    parts = quality_classifier.fit(texts, quality)
    assert all(np.allclose(whole[k], parts[k], atol=1e-4) for k in whole)


def test_piece_counts_equal_the_tokenizers():
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto

    vocabulary = read_vocabulary(default_path())
    model = proto.ModelProto()
    with open(default_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # unigram
    for i, piece in enumerate(model.pieces):
        if vocabulary.pieces.get(piece.piece, (None,))[0] == i:
            piece.score = vocabulary.pieces[piece.piece][1]
    tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    counter = token_count.PieceCounter(vocabulary)
    for text in [r[1] or "" for r in ROWS] + ["  a   b ", " ", "   ", "▁ a▁b", "x" * 500]:
        assert counter.count_text(text) == len(tokenizer.encode(text))


def test_samples_are_drawn_without_replacement():
    pieces = {"▁": (0, -2.0), "a": (1, -1.0), "b": (2, -1.5), "ab": (3, -1.2), "▁a": (4, -1.3), "ba": (5, -2.0)}
    vocabulary = Vocabulary(pieces, tuple(range(6, 262)), -12.0, 262)

    def ways(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in pieces:
                for rest, score in ways(text[n:]):
                    yield (pieces[text[:n]][0], *rest), pieces[text[:n]][1] + score

    scores = {k: math.exp(v) for k, v in ways("▁ab▁ba")}
    chance = {k: v / sum(scores.values()) for k, v in scores.items()}
    n = 20_000
    drawn = sampled_pieces.sample_texts(["ab ba"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), 2, vocabulary, sampled_pieces.build_trie(vocabulary))
    pairs = collections.Counter(tuple(tuple(s.pieces.tolist()) for s in found) for found in drawn)
    for a, b in itertools.permutations(chance, 2):
        want = chance[a] * chance[b] / (1 - chance[a])
        assert pairs[a, b] / n == pytest.approx(want, abs=5 * math.sqrt(want / n))
    weights = [sum(math.exp(s.log_probability - s.log_inclusion) for s in found) for found in drawn]
    assert np.mean(weights) == pytest.approx(1, abs=0.05)


def test_long_texts_are_sampled_part_by_part():
    vocabulary = read_vocabulary(default_path())
    trie = sampled_pieces.build_trie(vocabulary)
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab th e  é漢\n"), n)) for n in (1, 2, 9, 40, 200, 900)] + [" ", "a ", "a   ", "  a  b ", "one two" * 40]
    for n, text in enumerate(texts):
        seed = np.array([n * 7919 + 1], dtype=np.uint64)
        for size in (1, 6, 50):
            (want,) = sampled_pieces.sample_texts([text], seed, 6, vocabulary, trie)
            got = sampled_pieces.sample_long_text(text, seed, 6, vocabulary, trie, size)
            assert [s.pieces.tolist() for s in got] == [s.pieces.tolist() for s in want]
            assert [s[1:] for s in got] == [pytest.approx(s[1:]) for s in want]
            assert all(sampled_pieces.restores(s.pieces, sampled_pieces.decoder(vocabulary), text) for s in got)


def test_samples_decode_to_the_text(docs, none):
    vocabulary = read_vocabulary(default_path())
    rows = sampled_pieces.sample_pieces(docs, vocabulary).collect()
    assert all(r.restored for r in rows)
    texts = collections.Counter((r.doc_id, tuple(r.pieces)) for r in rows)
    assert all(count == (2 if key[0] == 3 else 1) for key, count in texts.items())
    assert sampled_pieces.sample_pieces(none, vocabulary).count() == 0


def test_counts_of_odd_rows(docs, none):
    vocabulary = read_vocabulary(default_path())
    counts = {r.doc_id: r.n_pieces for r in token_count.count_pieces(docs.select("doc_id", "text"), vocabulary).collect()}
    assert counts[4] == counts[5] == 0 and counts[1] > 15
    assert token_count.count_pieces(none.select("doc_id", "text"), vocabulary).count() == 0
