"""Prepares the documents table for training: filter, de-duplicate, redact, mix and pack.

Each stage takes all documents that the one before it kept, and all but the last return
the columns of the documents table. Between stages the documents are written as Parquet to
the shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import quality_classifier
from fieldpulse.llm.jaccard_join import broadcast_if_small, near_duplicate_groups
from fieldpulse.llm.packing import pack_documents
from fieldpulse.llm.pii import redact, with_personal_data
from fieldpulse.llm.source_mix import mix_sources
from fieldpulse.session import checkpoint_reliably, new_output_dir


def _with_whole_row(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all columns together as `document`, where no stage's own columns touch them."""
    return docs.select(*used, F.struct(*docs.columns).alias("document"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier learned from the labels table takes for poor ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = quality_classifier.fit(docs, labels)
    scored = quality_classifier.score_documents(_with_whole_row(docs, "text"), weights)
    return scored.where(F.col("score") >= quality_classifier.KEPT_FROM).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text become one row. Different texts that share an id are
    different documents. Rows without an id are kept.
    """
    row = F.struct("doc_id", "text_hash")
    texts = near_duplicate_groups(docs).where("doc_id is not null").groupBy("doc_id", "text_hash")
    texts = checkpoint_reliably(texts.agg(F.min("group").alias("group"), F.count("*").alias("rows")))
    groups = texts.where("group is not null").groupBy("group").agg(F.min(row).alias("kept"), F.count("*").alias("texts"))
    dropped = texts.join(groups.where("texts > 1"), "group").where(row != F.col("kept"))
    changed = texts.where("rows > 1").join(dropped, ["doc_id", "text_hash"], "left_anti")
    changed = changed.select("doc_id", "text_hash", F.lit(True).alias("repeated"))
    changed = changed.unionByName(dropped.select("doc_id", "text_hash", F.lit(False).alias("repeated")))
    changed = checkpoint_reliably(changed)

    def matching(rows: DataFrame, how: str) -> DataFrame:
        same = (F.col("d.doc_id") == F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
        return docs.alias("d").join(broadcast_if_small(rows).alias("c"), same, how)

    once = matching(changed.where("repeated"), "left_semi").dropDuplicates(["doc_id", "text"])
    return matching(changed, "left_anti").unionByName(once)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and credentials in the text by their kind."""
    found = with_personal_data(_with_whole_row(docs, "text"))
    redacted = found.select("document", redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return redacted.select(*(new.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their share of the words."""
    mixed = mix_sources(_with_whole_row(docs, "doc_id", "source", "text"), keep=["document"])
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("document", copies.alias("copy")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences of 2,048."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of a tables folder. Returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
    return docs
