"""Learned text quality, on texts made up here."""

import random

from pedalcube.llm.quality_model import score_quality

WORDS = "the a river stone walks over under green old house and then it was quiet again near that small bridge".split()


def made_up(seed, good):
    """Plain words, or words with signs behind them, as on broken pages."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("" if good else pick.choice(["$$$", "%%%", "!!"])) for _ in range(pick.randint(20, 80)))


def test_scores_of_documents_without_labels(spark):
    documents = [(i, made_up(i, i % 3 > 0), 0.5) for i in range(600)]
    table = spark.createDataFrame(documents, "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    scores = dict(map(tuple, score_quality(table, labels).collect()))
    assert len(scores) == 600 and all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]
    assert sum(right) >= 0.98 * len(right)
    assert dict(map(tuple, score_quality(table.repartition(7), labels).collect())) == scores


def test_odd_documents(spark):
    documents = [(1, None), (2, ""), (3, " \n"), (4, "x"), (4, "x"), (5, "word " * 200_000), (None, "a b")]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [row.score for row in score_quality(table, none).collect()] == [0.5] * 7
    one = spark.createDataFrame([(1, 1), (4, 1), (5, 0), (5, 0)], "doc_id long, quality int")
    scores = score_quality(table, one).filter("doc_id < 4").collect()
    assert len(scores) == 3 and len({row.score for row in scores}) == 1
    assert score_quality(table.limit(0), one).collect() == []
