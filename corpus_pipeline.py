"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
kept.  Between stages the documents are stored as Parquet and read again.  Null
texts count as empty and repeated rows as documents of their own, in every stage;
an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcube.llm.exact_dedup import drop_exact_duplicates
from pedalcube.llm.packing import training_sequences
from pedalcube.llm.quality_rules import drop_low_quality
from pedalcube.llm.simhash_dedup import drop_near_duplicates
from pedalcube.llm.source_mixing import mix_documents
from pedalcube.llm.storage import store
from pedalcube.llm.token_text import tokenizer_json
from pedalcube.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the sources interleaved by their shares."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids, numbered in the order of the mix, with the documents in each."""
    ordered = docs.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return training_sequences(ordered, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("SimHash near-dedup", near_copies),
    ("source mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
