"""Neighbours and fingerprints of made-up documents."""

from pyspark.sql import functions as F

from fieldpulse.llm import spot_signatures
from fieldpulse.llm.spot_signatures import likeness, signatures, with_neighbours


def test_every_document_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "ROWS_PER_SLICE", 7)
    texts = {i * i: f"text {i}" for i in range(60)} | {4: None, 9: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, slice string")
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    found = {r.doc_id: (r.text, r.next_text) for r in with_neighbours(docs).collect()}
    assert found == {i: (texts[i] or "", texts[following[i]] or "") for i in texts}


def test_no_documents_and_one(spark):
    schema = "doc_id long, text string"
    assert with_neighbours(spark.createDataFrame([], schema)).collect() == []
    (row,) = with_neighbours(spark.createDataFrame([(None, "alone")], schema)).collect()
    assert (row.doc_id, row.text, row.next_text) == (None, "alone", "alone")


def test_chains_survive_new_surroundings(spark):
    story = "The quick fox is in a dark forest. The old river is wide and a small boat sails."
    texts = [story, "Home | News | Login\n" + story.upper(), "Wholly other words here", None, "", "..."]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("h", signatures(F.col("text")))
    both = rows.alias("a").join(rows.alias("b"), F.col("a.i") <= F.col("b.i"))
    found = {(r[0], r[1]): r[2] for r in both.select("a.i", "b.i", likeness(F.col("a.h"), F.col("b.h"))).collect()}
    assert found[0, 1] == 1 and found[0, 2] == 0 and found[3, 4] == found[3, 5] == 1
    assert all(0 <= value <= 1 for value in found.values())


def test_small_likeness_of_sets_of_very_different_size(spark):
    sets = spark.range(1).select(F.sequence(F.lit(1), F.lit(400)).alias("a"), F.sequence(F.lit(1), F.lit(19)).alias("b"))
    assert sets.select(likeness(F.col("a"), F.col("b"))).first()[0] == 19 / 400
