"""Exact duplicates by deterministic naming of text blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import filtered_by_row, store


def block_keys(block: Column, attempt: int) -> list[Column]:
    """128 bits that stand for a block while names travel back to its places."""
    return [F.xxhash64(F.lit(2 * attempt + k), block) for k in (0, 1)]


def _named(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """An integer for each row of ``distinct``: its place in its task's sorted share."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id() + 1)


def document_names(
    documents: DataFrame,
    block_bytes: int = 16384,
    keys: Callable[[Column, int], list[Column]] = block_keys,
) -> DataFrame:
    """One integer identity per text: equal for equal texts and for no others.

    Texts are cut into blocks of ``block_bytes`` bytes.  The distinct blocks are
    sorted and numbered; then adjacent pairs of numbers are sorted and numbered
    in turn, until each document has a single number.  Only distinct blocks are
    sorted, so that large groups of copies shrink before the shuffle.  Two
    blocks that share a key are seen in the table of distinct blocks, and all
    keys are then made anew: names never depend on luck.

    Returns per row of ``documents``: row (a unique number), doc_id,
    text_sha256, n_blocks, name.  (n_blocks, name) is the identity.  A null text
    is an empty one.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    last = F.greatest(F.ceil(F.length("body") / block_bytes) - 1, F.lit(0))
    blocks = documents.select("doc_id", body.alias("body")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("body", 256).alias("text_sha256"),
        (last + 1).cast("int").alias("n_blocks"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0).cast("long"), last),
                lambda i: F.substring("body", (i * block_bytes + 1).cast("int"), F.lit(block_bytes)),
            )
        ).alias("place", "block"),
    )
    attempt = 0
    while True:
        key = [k.alias(name) for k, name in zip(keys(F.col("block"), attempt), ("key", "key2"))]
        distinct = blocks.select(*key, "block").distinct()
        names = store(_named(distinct, ["block"]).select("key", "key2", "name"), "block-names")
        if names.groupBy("key", "key2").count().filter("count > 1").isEmpty():
            break
        attempt += 1
    places = store(
        blocks.select("row", "doc_id", F.when(F.col("place") == 0, F.col("text_sha256")).alias("text_sha256"), "n_blocks", "place", *key),
        "block-places",
    )
    named = places.join(names, ["key", "key2"]).select("row", "n_blocks", "place", "name")
    longest = places.agg(F.max("n_blocks")).first()[0] or 1
    whole = named.filter("n_blocks = 1").select("row", "name")
    if longest > 1:
        parts = store(named.filter("n_blocks > 1"), "block-parts")
        for _ in range((longest - 1).bit_length()):
            pairs = store(
                parts.groupBy("row", F.expr("place div 2").cast("int").alias("place")).agg(
                    F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                    F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(0)).alias("right"),
                ),
                "pairs",
            )
            pair_names = store(_named(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
            parts = store(pairs.join(pair_names, ["left", "right"]).select("row", "place", "name"), "block-parts")
        whole = whole.union(parts.select("row", "name"))
    return places.filter("place = 0").select("row", "doc_id", "text_sha256", "n_blocks").join(whole, "row")


def exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row per row of ``documents``: doc_id, keep_id (the largest
    doc_id of the group), group_size, kept, text_sha256.  Texts are compared as
    they are, byte for byte; null counts as empty.  Where a row is repeated with
    its doc_id, one of the repeats stays.  An empty table gives an empty one.
    """
    named = store(document_names(documents, **options), "names")
    groups = store(
        named.groupBy("n_blocks", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
        ),
        "copy-groups",
    )
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without the copies that :func:`exact_duplicates` rejects."""

    def kept(rows: DataFrame) -> DataFrame:
        ids = exact_duplicates(rows, **options).filter("kept").select(F.col("doc_id").alias("kept_id"))
        return rows.join(ids, rows["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")

    return filtered_by_row(documents, kept)
