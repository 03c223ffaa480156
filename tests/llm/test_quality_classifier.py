"""Learns to tell made-up good texts from made-up poor ones."""

import random

from fieldpulse.llm.quality_classifier import fit, score_documents


def _texts(n, seed):
    rng = random.Random(seed)
    good = "the river runs past an old mill and children play on its banks in summer".split()
    poor = "buy now click here free offer win cash !!! $$$ best price deal".split()
    for i in range(n):
        yield i, " ".join(rng.choices(poor if i % 2 else good, k=60)), 1 - i % 2


def test_tells_unseen_texts_apart(spark):
    rows = list(_texts(200, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(0, None), (999, 1)], "doc_id long, label int")
    weights = fit(docs, labels)
    unseen = spark.createDataFrame([(i, t, "old") for i, t, _ in _texts(100, 2)], "doc_id long, text string, score string")
    found = score_documents(unseen, weights).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found) >= 98


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "w" * 3_000_000), (None, "x")], "doc_id long, text string")
    weights = fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert all(abs(r.score - 0.5) < 0.01 for r in score_documents(docs, weights).collect())
    assert score_documents(docs.limit(0), weights).collect() == []
