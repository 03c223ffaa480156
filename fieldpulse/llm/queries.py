"""The corpus operators applied to the tables of a folder.

Each query takes a session and the tables folder, reads its whole table and returns one row per
document, page or piece. The tokenizer folder comes from the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import quality_classifier, spot_signatures
from fieldpulse.llm.host_reputation import SHARED_SUFFIXES, judge_urls
from fieldpulse.llm.html_text import extract_text
from fieldpulse.llm.jaccard_join import near_duplicate_groups
from fieldpulse.llm.packing import pack_documents
from fieldpulse.llm.pii import PATTERNS, with_personal_data
from fieldpulse.llm.quality_rules import judge_documents
from fieldpulse.llm.source_mix import mix_sources
from fieldpulse.llm.token_counts import section_token_counts

#: Addresses whose verdict is known.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Domains under which the sites of different owners lie.
SITE_HOSTS = ("example.com", "example.net", "example.org")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), threshold_pct=90, shingle_words=3)
    return groups.select("doc_id", "n_shingles", "component_id")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document."""
    return section_token_counts(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, and what they counted."""
    return judge_documents(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = with_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints, and how far they tell an edited text and an unrelated one from the document.

    The edited text has its second half replaced by the start of the next document.
    """
    docs = spot_signatures.with_neighbours(_table(spark, folder, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    docs = docs.withColumn("edited", edited).withColumn("edited_hashes", spot_signatures.signatures(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("hashes")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        spot_signatures.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address: by rule, else by the reputation of the host."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, (*SHARED_SUFFIXES, *SITE_HOSTS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document. A fifth of the ids, chosen by a checksum, are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.KEPT_FROM).cast("int").alias("predicted"),
    )
