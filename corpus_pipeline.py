"""From raw documents to a tokenized training set.

``STAGES`` holds the steps in order. Each takes ``(spark, docs, folder)`` and
returns what is left of the documents, with their columns; the last one returns
sampled pieces. ``run`` applies them to the stored documents and writes each
step's result as Parquet, so that a later step never goes back to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_atlas.llm import exact_dedup, mixing, quality_rules, sampled_pieces, simhash_dedup
from practice_atlas.llm.common import documents
from practice_atlas.llm.vocabulary import default_path, read_vocabulary
from practice_atlas.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for."""
    return mixing.training_order(docs)


def sample_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return sampled_pieces.sample_pieces(docs, read_vocabulary(default_path()))


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sampled_pieces", sample_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"corpus_{name}")
    return docs
