import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "size string, slice int, target string, spans string, score string, group int, document string"
)
EXTRA = ("size", 1, "target", "spans", "score", 2, "document")


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, and one with a credential that is not real."""
    rng = random.Random(1)
    return [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(6)] + ["Write to someone@example.org today."]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), *EXTRA) for i, text, source in rows], SCHEMA)


def ids_and_texts(docs):
    assert all(tuple(r)[5:] == EXTRA for r in docs.collect())
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each_group_stays_and_texts_that_share_an_id_too(spark, texts):
    a, b, c, d, *_ = texts
    rows = [(5, a), (5, b), (5, c), (5, c), (9, a), (9, d), (3, b + " more"), (None, d), (7, None), (7, ""), (8, "")]
    docs = table(spark, [(i, text, "web") for i, text in rows])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(5, a), (5, c), (3, b + " more"), (None, d), (9, d), (7, None), (7, ""), (8, "")]
    found = ids_and_texts(kept)
    # A row without an id stays beside its copy.
    assert found == sorted(expected, key=str)


def test_redaction_and_mixing_keep_all_columns(spark, texts):
    docs = table(spark, [(i, text, f"s{i % 2}") for i, text in enumerate(texts)] + [(50, None, None)])
    redacted = pipeline.redact_personal_data(spark, docs, "")
    found = dict(ids_and_texts(redacted))
    assert "someone" not in found[6] and found[6].endswith(" today.") and found[0] == texts[0] and len(found) == 8
    assert all(r.n_chars == (len(r.text) if r.text is not None else None) for r in redacted.collect())
    mixed = pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(ids_and_texts(mixed)) <= set(ids_and_texts(docs)) and mixed.count() > 4


def test_poor_documents_go(spark, texts, scratch):
    poor = "$$ ## !! zzz 000 "
    rows = [(i, texts[i % 6] if i % 2 else poor * (i % 5 + 3), "web") for i in range(80)]
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = table(spark, rows)
    kept = pipeline.drop_poor_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert ids_and_texts(kept) == sorted(((i, text) for i, text, _ in rows if i % 2), key=str)
