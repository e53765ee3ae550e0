"""Find licence notices in texts with a positional index of rare words.

How rare each word of the notices is follows from all texts. The rarest words of
each notice's key phrase are indexed with their positions: where they stand at
the same distances in a text, it may hold that notice there. A notice counts
once its key phrase is verified at that place, word for word. As the words
looked up are part of that phrase, no notice is missed, however many others
stand in the same text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents
from practice_atlas.session import materialise

#: Letters and digits of any script, and all else beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Labels of SPDX identifiers, which are given as words.
SPDX = (
    ("mit", "mit"), ("apache", "apache 2 0"), ("gpl", "gpl 2 0"), ("gpl", "gpl 3 0"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"),
    ("agpl", "agpl 3 0"), ("mpl", "mpl 2 0"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("isc", "isc"),
    ("unlicense", "unlicense"), ("cc-by", "cc by 4 0"), ("cc-by-sa", "cc by sa 4 0"), ("cc0", "cc0 1 0"),
)

#: Usual notices, most of them sentences of the licence's own text: label, wording, and the phrase that must be there.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software", "endorse or promote products"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "released under cc0 1 0 universal public domain dedication", "cc0 1 0"),
    *((label, f"spdx license identifier {name}", f"identifier {name}") for label, name in SPDX),
)
#: Rarest words of each key phrase that are looked up. All must agree on the
#: notice's place.
LOOKED_UP = 2


def _words_at(words: Column, at: Column, phrase: list[str]) -> Column:
    """Whether ``phrase`` stands at word ``at``."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, at + k) == w, F.lit(False)) for k, w in enumerate(phrase)])


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _may_match(present: Column) -> Column:
    """Whether all words of some key phrase are there."""
    keys = {tuple(sorted(set(k.split()))) for k in [n[2] for n in NOTICES] + [p[0] for p in PHRASES]}
    return reduce(lambda a, b: a | b, [F.size(F.array_intersect(_strings(list(k)), present)) == len(k) for k in sorted(keys)])


def _key_at(terms: list[str], phrase: list[str]) -> int:
    """Where a notice's key phrase begins."""
    return next(i for i in range(len(terms)) if terms[i : i + len(phrase)] == phrase)


def _rare_places(texts_with: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """The rarest words of all key phrases, each with its places: (notice, position)."""
    index: dict[str, list[tuple[int, int]]] = {}
    for n, (_, wording, key) in enumerate(NOTICES):
        phrase = key.split()
        start = _key_at(wording.split(), phrase)
        for w in sorted(set(phrase), key=lambda w: (texts_with.get(w, 0), w))[:LOOKED_UP]:
            index.setdefault(w, []).extend((n, start + k) for k, other in enumerate(phrase) if other == w)
    return index


def _postings(index: dict[str, list[tuple[int, int]]], word: Column) -> Column:
    """The places of ``word`` as an array of structs."""
    place = lambda n, at: F.struct(F.lit(n).alias("notice"), F.lit(at).alias("position"))
    return F.create_map(*[x for w, places in index.items() for x in (F.lit(w), F.array(*[place(*p) for p in places]))])[word]


def _notices() -> Column:
    """The notices as an array of structs, with the place of their key phrase."""
    out = []
    for label, wording, key in NOTICES:
        terms, phrase = wording.split(), key.split()
        at = F.lit(_key_at(terms, phrase))
        out.append(F.struct(F.lit(label).alias("label"), _strings(terms).alias("terms"), _strings(phrase).alias("key"), at.alias("key_at")))
    return F.array(*out)


def _verified(places: Column) -> Column:
    """Of ``places`` (notice, start) in ``_words``, those where the notice's key phrase
    really stands, as ``label`` and ``score``, the share of the notice's words found."""
    notice = lambda place: F.get(_notices(), place["notice"])

    def stands(place: Column) -> Column:
        at = place["start"] + notice(place)["key_at"]
        return (at >= 0) & (F.slice("_words", F.greatest(at, F.lit(0)) + 1, F.size(notice(place)["key"])) == notice(place)["key"])

    def found(place: Column) -> Column:
        terms, start = notice(place)["terms"], place["start"]
        same = F.filter(
            F.sequence(F.lit(0), F.size(terms) - 1),
            lambda i: (start + i >= 0) & (F.get("_words", F.greatest(start + i, F.lit(0))) == F.get(terms, i)),
        )
        return F.struct(notice(place)["label"].alias("label"), (F.size(same) / F.size(terms)).alias("score"))

    return F.transform(F.filter(places, stands), found)


def scan_licenses(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` without the text, with its ``n_words``, ``n_base`` (places of
    ``PHRASES``), ``first_word`` and ``last_word`` (smallest and largest of these
    places), ``base_labels``, ``labels`` and ``score``, the largest share of a
    notice's words found. A null text has no words; without a licence, labels
    are empty strings and the score is 0. The two BSD licences differ in a clause
    of the longer one; without it, a text with their common part has the shorter."""
    licence_words = sorted({w for n in NOTICES for w in n[1].split()} | {w for p in PHRASES for w in p[0].split()})
    read = (
        rows.withColumn("_words", F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_WORD), F.lit(0)))
        .drop(text)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_present", F.array_intersect(_strings(licence_words), "_words"))
        .withColumn("_words", F.when(_may_match(F.col("_present")), F.col("_words")))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    read = materialise(read, "scan_licenses")  # row numbers hold from here on

    # At most one row for each licence word comes to the driver.
    counted = read.select(F.explode("_present").alias("word")).groupBy("word").count().collect()
    index = _rare_places({r["word"]: r["count"] for r in counted})

    candidates = read.where("_words is not null").select("_row", "_words")
    places = (
        candidates.select("_row", F.posexplode("_words").alias("_at", "_word"))
        .where(F.col("_word").isin(list(index)))
        .select("_row", "_at", "_word", F.explode(_postings(index, F.col("_word"))).alias("_place"))
        .groupBy("_row", F.col("_place.notice").alias("_notice"), (F.col("_at") - F.col("_place.position")).alias("_start"))
        .agg(F.count_distinct("_word").alias("_agree"))
        .where(F.col("_agree") == LOOKED_UP)
    )
    # A text meets all its places at once, in its own row.
    in_text = places.groupBy("_row").agg(F.collect_list(F.struct(F.col("_notice").alias("notice"), F.col("_start").alias("start"))).alias("_places"))
    hits = (
        in_text.join(candidates, "_row")
        .select("_row", _verified(F.col("_places")).alias("_found"))
        .select("_row", F.array_distinct("_found.label").alias("_labels"), F.array_max("_found.score").alias("_score"))
    )
    bsd = lambda label: F.array_contains("_labels", label)
    hits = hits.withColumn("_labels", F.when(bsd("bsd") & ~bsd("bsd-3-clause"), F.array_append("_labels", "bsd-2-clause")).otherwise(F.col("_labels")))
    phrases = [(p.split(), label) for p, label in PHRASES]
    starts = lambda phrase: F.filter(
        F.sequence(F.lit(0), F.size("_words")), lambda i: (F.get("_words", i) == phrase[0]) & _words_at(F.col("_words"), i, phrase)
    )
    base = candidates.select("_row", *[starts(p).alias(f"_places_{k}") for k, (p, _) in enumerate(phrases)])
    everywhere = F.concat(*[F.col(f"_places_{k}") for k in range(len(phrases))])
    base = base.select(
        "_row",
        F.size(everywhere).cast("long").alias("n_base"),
        F.array_min(everywhere).cast("long").alias("first_word"),
        F.array_max(everywhere).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.size(f"_places_{k}") > 0, F.lit(label)) for k, (_, label) in enumerate(phrases)])).alias("_base"),
    )
    none = F.array().cast("array<string>")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = base.join(hits, "_row", "left")
    return (
        read.drop("_words", "_present")
        .join(found, "_row", "left")
        .withColumn("n_base", F.coalesce("n_base", F.lit(0)))
        .withColumn("base_labels", listed(F.coalesce("_base", none)))
        .withColumn("labels", listed(F.concat(F.coalesce("_base", none), F.coalesce("_labels", none))))
        .withColumn("score", F.coalesce("_score", F.when(F.col("n_base") > 0, 0.5), F.lit(0.0)))
        .drop("_row", "_base", "_labels", "_score")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
