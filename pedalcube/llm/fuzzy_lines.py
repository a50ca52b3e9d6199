"""Near-duplicate lines across documents, by shared long words and edit similarity."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.llm.components import connected_components
from pedalcube.llm.storage import store

#: Lines meet when they share three of their seven longest words.
LONGEST, SHARED = 7, 3
#: Pairs of lines that one task compares, as a rule.
PAIRS_PER_TASK = 1000
#: The keys of all lines are matched in so many parts.
KEY_PARTS = 4


def normalised(line: Column) -> Column:
    """Lower case, digits as 0, single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"\s\s+|[^\S ]", " "))


def longest_words(line: Column) -> Column:
    """Hashes of the line's seven longest words, most of which an edited line keeps.

    Long words are rare, so that few unlike lines share three of them.  Words of
    equal length are taken in the order of their hashes.  Lines with fewer than
    five different words are filled up, so that they can share three, too.
    """
    rank = lambda word: F.shiftleft((31 - F.least(F.length(word), F.lit(31))).cast("long"), 58)
    marks = F.array_distinct(F.transform(F.split(line, " "), lambda w: rank(w).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 6))))
    missing = F.array_repeat(F.lit((1 << 63) - 1), F.greatest(5 - F.size(marks), F.lit(0)))
    return F.slice(F.concat(F.sort_array(marks), missing), 1, LONGEST)


def lines_sharing_keys(texts: DataFrame) -> DataFrame:
    """The keys that several lines have, a key standing for three of a line's longest words.

    Returns key, id and length, and in ``other`` and ``other_length`` the line before
    it among those of the key, by length.  Most keys belong to one line alone.  The
    keys are dealt out in parts, one after the other, so that few are on disk at once.
    """
    words = store(texts.select("id", "length", *[F.get("longest", F.lit(i)).alias(f"w{i}") for i in range(LONGEST)]).distinct(), "long-words")
    keys = F.array(*[F.when(F.col(f"w{of[-1]}").isNotNull(), F.xxhash64(*[f"w{i}" for i in of])) for of in combinations(range(LONGEST), SHARED)])
    keyed = words.select("id", "length", F.explode(keys).alias("key")).filter("key is not null")
    in_key = Window.partitionBy("key").orderBy("length", "id")
    parts = []
    for part in range(KEY_PARTS):
        placed = keyed.filter(F.pmod("key", F.lit(KEY_PARTS)) == part).withColumns(
            {"other": F.lag("id").over(in_key), "other_length": F.lag("length").over(in_key), "next": F.lead("id").over(in_key)}
        )
        parts.append(store(placed.filter("other <> id or next <> id").drop("next"), "shared-keys"))
    return reduce(DataFrame.union, parts)


def edits_between_shared_words(line: Column, other: Column, most: Column) -> Column:
    """An upper bound of the edit distance, or null: the edits between words that both lines have in about the same place.

    It takes far less time than the distance of two long lines.
    """
    words = F.array_intersect(F.filter(F.split(line, " "), lambda w: F.length(w) > 3), F.split(other, " "))

    def cut(state: Column, word: Column) -> Column:
        mark = F.concat(F.lit(" "), word, F.lit(" "))
        here, there = F.instr(state["a"], mark), F.instr(state["b"], mark)
        rest = lambda text, at: F.substring(text, at + F.length(word) + 1, F.lit(1 << 30))
        between = F.levenshtein(F.left(state["a"], here), F.left(state["b"], there))
        near = (here > 0) & (there > 0) & (F.abs(here - there) <= 20) & (here <= 200)
        after = F.struct(rest(state["a"], here).alias("a"), rest(state["b"], there).alias("b"), (state["edits"] + between).alias("edits"))
        return F.when(near, after).otherwise(state)

    start = F.struct(line.alias("a"), other.alias("b"), F.lit(0).alias("edits"))
    ends_near = lambda s: F.greatest(F.length(s["a"]), F.length(s["b"])) <= 200
    return F.aggregate(words, start, cut, lambda s: F.when(ends_near(s) & (s["edits"] <= most), s["edits"] + F.levenshtein(s["a"], s["b"])))


def _most_edits(length: Column, similarity: float) -> Column:
    return F.floor(length * (1 - similarity) + 1e-9).cast("int")


def _links(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (id, other) whose edit similarity reaches ``similarity``, as a and b."""
    ids = pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct()
    texts = store(lines.select("id", F.col("normal").alias("line")).join(ids, "id", "left_semi").dropDuplicates(["id"]), "compared-lines")
    compared = pairs.join(texts, "id").join(texts.toDF("other", "other_line"), "other")
    compared = compared.repartition(pairs.count() // PAIRS_PER_TASK + 1, "id", "other")
    compared = compared.withColumn("most", _most_edits(F.greatest(F.length("line"), F.length("other_line")), similarity))
    bound = F.coalesce(edits_between_shared_words(F.col("line"), F.col("other_line"), F.col("most")) <= F.col("most"), F.lit(False))
    links = compared.filter(bound | F.expr("levenshtein(line, other_line, most) >= 0"))
    return store(links.select(F.col("id").alias("a"), F.col("other").alias("b")), "line-links")


def linked_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Groups of lines (id, normal) that share a key and are alike, directly or by way of others: node, component.

    Each line is first compared with the one before it in each key.  Of the other
    pairs, only those whose lines are not in one group by then can change a group.
    """
    texts = lines.select("id", F.length("normal").alias("length"), longest_words(F.col("normal")).alias("longest"))
    shared = lines_sharing_keys(texts)
    alike = F.abs(F.col("length") - F.col("other_length")) <= _most_edits(F.greatest("length", "other_length"), similarity)
    pair = [F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")]
    first = store(shared.filter((F.col("id") != F.col("other")) & alike).select(*pair).distinct(), "near-lines")
    links = _links(first, lines, similarity)
    groups = connected_components(links).withColumnRenamed("node", "id")
    placed = shared.select("key", "id", "length").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = store(placed.join(mixed.select("key"), "key", "left_semi").select("key", "id", "length", "component"), "open-keys")
    others = placed.toDF("key", "other", "other_length", "other_component")
    rest = placed.join(others, "key").filter((F.col("id") < F.col("other")) & (F.col("component") != F.col("other_component")) & alike)
    rest = store(rest.select("id", "other").distinct().join(first, ["id", "other"], "left_anti"), "near-lines")
    joined = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(joined.union(_links(rest, lines, similarity)))


def similar_lines(documents: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """One row per line of each document: doc_id, line_no, line, group, kept.

    Lines are compared without regard to case, digits and spacing.  Equal ones
    form a group, and so do those whose edit similarity (1 - distance / longer
    length) reaches ``similarity``, directly or by way of others.  Of all pairs,
    those that share three of their :func:`longest_words` count.  The occurrence with
    the smallest doc_id and line number stays.  Lines with fewer than ``min_words``
    words must be equal; empty ones have no group and always stay.  A null text
    has no lines.
    """
    split = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    split = split.select("doc_id", "line_no", normalised(F.col("line")).alias("normal"))
    split = store(split.withColumn("id", F.when(F.col("normal") != "", F.xxhash64("normal"))), "lines")
    longer_lines = split.filter(F.size(F.split("normal", " ")) >= min_words).select("id", "normal")
    groups = linked_lines(longer_lines, similarity).withColumnRenamed("node", "id")
    placed = split.select("doc_id", "line_no", "id").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    places = store(placed.select("doc_id", "line_no", "group"), "line-places")
    first = places.filter("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return places.join(store(first, "first-lines"), "group", "left").select(
        "doc_id", "line_no", "group", F.coalesce(F.struct("doc_id", "line_no") == F.col("first"), F.lit(True)).alias("kept")
    )


def without_similar_lines(documents: DataFrame, **options) -> DataFrame:
    """Each document's text without the lines that :func:`similar_lines` drops.

    Returns doc_id, text, n_lines and n_dropped.
    """
    dropped = similar_lines(documents, **options).filter("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    dropped = dropped.withColumnRenamed("doc_id", "of")
    joined = documents.select("doc_id", "text").join(dropped, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return joined.withColumns({"lines": lines, "gone": gone}).select(
        "doc_id",
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        F.size("gone").alias("n_dropped"),
    )
