"""Ready-made corpus jobs: ``(spark, tables_dir) -> DataFrame`` over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcube.llm import (
    exact_dedup,
    fuzzy_lines,
    html_text,
    licenses,
    packing,
    quality_model,
    quality_rules,
    repeated_spans,
    simhash_dedup,
    source_mixing,
    token_alignment,
    token_files,
)
from pedalcube.llm.storage import shared_path
from pedalcube.llm.token_text import tokenizer_json, tokenizer_model
from pedalcube.sources.tables import read_table


def token_file_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place in them."""
    path = shared_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return token_files.token_documents(spark, path)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interleave the sources so that each keeps its share of the corpus at every point."""
    return source_mixing.mixing_order(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_spans_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every repeated 400-byte string leaves of each document."""
    spans = repeated_spans.repeated_spans(read_table(spark, tables_dir, "documents"))
    return spans.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.license_matches(read_table(spark, tables_dir, "documents"))


def fuzzy_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with one occurrence of each group of near-equal lines."""
    return fuzzy_lines.without_similar_lines(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same bytes, and how usual each document's links are."""
    return token_alignment.align_tokenizers(
        read_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")
    )


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the labels is held out to test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scores = quality_model.score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
