"""Quality rules: text statistics and robust multivariate outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import filtered_by_row, store

SPACE, WORD_CHARACTER, SYMBOLS = r"[ \t-\r]+", r"[^ \t-\r]", r"[#*$%&|<>]"

#: Statistics of the outlier test, as shares, each with the spread that counts as ordinary in any group.
FEATURES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0.2),
    "symbol_share": ("least(n_symbols / greatest(n_words, 1), 1)", 0.02),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.15),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.12),
}
#: The chi-square distribution with four degrees of freedom: its median and its 0.9999 quantile.
CHI2_MEDIAN, CHI2_LIMIT = 3.3567, 23.5127


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts of every text; a null text has no words.

    Words are runs of anything but ASCII white space.  n_words; word_chars, the
    code points in words; n_symbols, the characters of ``#*$%&|<>``; n_lines, the
    lines that have a word, and n_dup_lines, those equal to an earlier one;
    n_repeat_words, the words in three-word windows that the text holds twice or
    more.
    """
    base = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "lang",
        "source",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.array_remove(F.split("text", SPACE), "").alias("words"),
    )
    windows = base.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.expr("cast(ceil(log2(size(words) + 2)) as int)").alias("place_bits"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("word_hashes"),
    )
    # Each window's hash gives way to its place in the low bits, so that sorting brings equal windows together.
    hashes = F.expr(
        "sort_array(transform(slice(word_hashes, 1, greatest(size(words) - 2, 0)), (w, i) -> shiftleft(shiftrightunsigned("
        "xxhash64(w, get(word_hashes, i + 1), get(word_hashes, i + 2)), place_bits), place_bits) | i))"
    )
    repeats = F.expr(
        "transform(filter(hashes, (h, i) -> shiftrightunsigned(h ^ get(hashes, i - 1), place_bits) = 0"
        " or shiftrightunsigned(h ^ get(hashes, i + 1), place_bits) = 0),"
        " h -> h & (shiftleft(1L, place_bits) - 1))"
    )
    return (
        windows.withColumn("hashes", hashes)
        .withColumn("repeats", repeats)
        .select(
            "doc_id",
            "lang",
            "source",
            "n_words",
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(
                "cast(size(array_distinct(concat(repeats, transform(repeats, r -> r + 1), transform(repeats, r -> r + 2)))) as long)"
            ).alias("n_repeat_words"),
        )
    )


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of f0, f1, ... from m0, m1, ..., by the covariance's triangular factor."""
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"f{i}") - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factor(moments: DataFrame, spreads: list[float]) -> DataFrame:
    """Cholesky factor of each row's covariance c00, c10, c11, ..., widened by the ordinary spreads."""
    for i in range(len(spreads)):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") + (spreads[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return moments


def outlier_distances(
    vectors: DataFrame, spreads: list[float], core: float = 0.75, steps: int = 3, prior_rows: int = 20
) -> DataFrame:
    """Robust squared distance of each row of ``vectors`` within its group.

    ``vectors`` has the columns row, pool, group, f0, f1, ...; a group lies in one
    pool.  Each estimate starts from medians; each step then takes mean and
    covariance of the ``core`` share of rows that lie nearest by the last
    estimate, which lowers the covariance's determinant until it settles.
    Distances are scaled so that their median is that of normal data.

    Pools are estimated first.  A group's values are then averaged with its
    pool's, which count as much as ``prior_rows`` rows of the group.  Thresholds and
    moments are combined before the shuffle, so that a group may hold most of the rows.
    """
    size = range(len(spreads))
    names = [f"m{i}" for i in size] + [f"c{i}{j}" for i in size for j in range(i + 1)]
    medians = [F.percentile_approx(f"f{i}", 0.5).alias(f"m{i}") for i in size]
    start = [F.lit(spreads[i] ** 2 if i == j else 0.0).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    moments = [F.avg(f"f{i}").alias(f"m{i}") for i in size]
    moments += [F.coalesce(F.covar_pop(f"f{i}", f"f{j}"), F.lit(0.0)).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    own = F.col("rows") / (F.col("rows") + prior_rows)

    def estimated(keys: list[str], pools: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Estimates with their scale, and the distances by them."""

        def averaged(found: DataFrame, columns: list[str]) -> DataFrame:
            if pools is None:
                return found
            prior = pools.select("pool", *[F.col(c).alias(f"pool_{c}") for c in columns])
            mixed = {c: own * F.col(c) + (1 - own) * F.col(f"pool_{c}") for c in columns}
            return found.join(prior, "pool").withColumns(mixed).drop(*[f"pool_{c}" for c in columns])

        def settled(found: DataFrame) -> DataFrame:
            return store(_factor(averaged(found, names), spreads).drop("rows"), "estimate")

        count = F.count("*").alias("rows")
        estimate = settled(vectors.groupBy(keys).agg(count, *medians).select("*", *start))
        distances = lambda: vectors.join(estimate, keys).withColumn("distance", _distance(len(spreads)))
        for _ in range(steps):
            # Stored, so that Spark knows how small it is and leaves the vectors where they are.
            limits = store(distances().groupBy(keys).agg(F.percentile_approx("distance", core).alias("limit")), "distance-limits")
            nearest = distances().join(limits, keys).filter("distance <= limit")
            estimate = settled(nearest.groupBy(keys).agg(count, *moments))
        median = F.greatest(F.percentile_approx("distance", 0.5) / CHI2_MEDIAN, F.lit(1.0))
        scale = averaged(distances().groupBy(keys).agg(count, F.log(median).alias("scale")), ["scale"]).drop("rows")
        return store(estimate.join(scale, keys), "scaled-estimate"), distances().join(scale, keys)

    pools, _ = estimated(["pool"], None)
    _, scaled = estimated(["pool", "group"], pools)
    return scaled.select("row", (F.col("distance") / F.exp("scale")).alias("distance"))


def quality_verdicts(documents: DataFrame, min_words: int = 50, prior_rows: int = 20) -> DataFrame:
    """Which documents pass the base rules and are no outliers for their language and source.

    A document fails the base rules with fewer than ``min_words`` words or with
    over half of them in repeated three-word windows.  The others are compared
    within their language and source; the fewer of them a source has, the more
    its language counts, by the weight of ``prior_rows`` documents.  Returns one row per row of
    ``documents``: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_lines, distance (null where the base
    rules failed).  Null languages and sources are groups like any other.
    """
    statistics = text_statistics(documents).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "base_failed": F.expr(f"n_words < {min_words} or 100 * n_repeat_words > 50 * n_words"),
        }
    )
    statistics = store(statistics, "text-statistics")
    passed = statistics.filter("not base_failed")
    features = [F.expr(value).cast("double").alias(f"f{i}") for i, (value, _) in enumerate(FEATURES.values())]
    pool, group = F.xxhash64("lang"), F.xxhash64(F.to_json(F.struct("lang", "source")))
    vectors = store(passed.select("row", pool.alias("pool"), group.alias("group"), *features), "text-vectors")
    distances = outlier_distances(vectors, [spread for _, spread in FEATURES.values()], prior_rows=prior_rows)
    return statistics.join(distances, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= CHI2_LIMIT)).alias("kept"),
        "n_lines",
        "distance",
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without those that :func:`quality_verdicts` rejects."""

    def kept(rows: DataFrame) -> DataFrame:
        ids = quality_verdicts(rows, **options).filter("kept").select(F.col("doc_id").alias("kept_id"))
        return rows.join(ids, rows["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")

    return filtered_by_row(documents, kept)
