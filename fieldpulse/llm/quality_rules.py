"""Rejects documents that are too short, repeat themselves or do not look like their language.

A document's characters fall into classes, and its words into the commonest words of its language
and all others. Both histograms are compared with those of the language by the
Jensen-Shannon distance. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.text import WORD_GAP, shingle_hashes, words
from fieldpulse.session import checkpoint_reliably

#: The commonest function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it was on are as with be by at this from",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
}
#: Lower-case letters, other letters, digits, white space, marks of running text. The rest is one class.
CHARACTER_CLASSES = (r"\p{Ll}+", r"[\p{L}&&[^\p{Ll}]]+", r"\p{Nd}+", r"\s+", r"[.,;:?'\"()\-]+")

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
#: Texts with fewer characters or words than these are not compared with their language.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3


def judge_documents(
    docs: DataFrame,
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """One row per document: what was counted, both distances and the verdict `kept`.

    A document fails the base rules (`base_failed`) with fewer than 50 words, or if more than half of
    its words stand in three-word windows that occur twice or more in the text. One that passes is
    kept unless a distance exceeds its limit. References are the mean histograms of all
    documents of a language that pass the base rules.

    Distances are null, and do not count against a document, for texts under the minimum lengths;
    the word distance also for languages without a list of common words. Null texts have no words.
    Repeated rows repeat, extra columns are ignored, and an empty table gives an empty result.
    """
    counted = checkpoint_reliably(_histograms(_measured(docs)))
    references = (
        counted.where(~F.col("base_failed"))
        .groupBy("language")
        .agg(
            _mean("characters", len(CHARACTER_CLASSES) + 1).alias("characters"),
            _mean("common", len(COMMON_WORDS["en"].split()) + 1).alias("common"),
        )
    )
    distances = (
        counted.alias("d")
        .join(references.alias("r"), "language", "left")
        .select(
            "d.*",
            F.when(
                F.col("n_chars") >= MIN_CHARS_TO_COMPARE,
                jensen_shannon(F.col("d.characters"), F.col("r.characters")),
            ).alias("character_distance"),
            F.when(
                (F.col("n_words") >= MIN_WORDS_TO_COMPARE) & (F.col("language") != ""),
                jensen_shannon(F.col("d.common"), F.col("r.common")),
            ).alias("word_distance"),
        )
    )
    far = (F.coalesce("character_distance", F.lit(0.0)) > max_character_distance) | (
        F.coalesce("word_distance", F.lit(0.0)) > max_word_distance
    )
    return distances.withColumn("kept", ~F.col("base_failed") & ~far).drop("characters", "common")


def jensen_shannon(shares: Column, others: Column) -> Column:
    """The distance, from 0 to 1, of two histograms given as arrays of shares."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, others, lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    `hashes` are those of all windows in order. Sorting them with their places brings equal ones together.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # `transform` over a one-element array gives the sorted array a name, so it is built once.
    places = F.transform(
        F.array(ordered),
        lambda o: F.array_sort(
            F.transform(
                F.filter(
                    o,
                    lambda x, i: x["h"].eqNullSafe(F.get(o, i - 1)["h"]) | x["h"].eqNullSafe(F.get(o, i + 1)["h"]),
                ),
                lambda x: x["at"],
            )
        ),
    )
    covered = F.transform(
        places,
        lambda p: F.aggregate(
            p,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
            lambda a: a["n"],
        ),
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered[0]).otherwise(0)


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = docs.select(
        "doc_id",
        text.alias("text"),
        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("").alias("language"),
        words(text).alias("listed"),
        lines.alias("lines"),
    )
    hashed = listed.withColumn(
        "windows",
        F.when(F.size("listed") >= 3, shingle_hashes(F.col("listed"), 3)).otherwise(F.array().cast("array<bigint>")),
    )
    counted = hashed.select(
        "doc_id",
        "text",
        "language",
        F.length("text").alias("n_chars"),
        F.size("listed").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WORD_GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )
    return counted.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
    )


def _histograms(counted: DataFrame) -> DataFrame:
    """Replaces the text by its histograms of character classes and of common words."""
    classes = [F.length("text") - F.length(F.regexp_replace("text", c, "")) for c in CHARACTER_CLASSES]
    other = F.length("text") - sum(classes[1:], classes[0])
    found, listed = F.lit(None).cast("array<string>"), F.lit(None).cast("array<string>")
    for language, common in COMMON_WORDS.items():
        chosen = F.col("language") == language
        pattern = r"(?<!\p{L})(?:" + "|".join(common.split()) + r")(?!\p{L})"
        found = F.when(chosen, F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(0))).otherwise(found)
        listed = F.when(chosen, F.array(*map(F.lit, common.split()))).otherwise(listed)
    n_words = F.greatest(F.lit(1), "n_words", F.size("found"))
    common = F.transform("listed", lambda word: (F.size("found") - F.size(F.array_remove("found", word))) / n_words)
    return (
        counted.withColumn("characters", F.array(*(c / F.greatest(F.lit(1), "n_chars") for c in [*classes, other])))
        .withColumns({"found": found, "listed": listed})
        .withColumn("common", F.concat(common, F.array(1 - F.size("found") / n_words)))
        .drop("text", "found", "listed")
    )


def _mean(name: str, size: int) -> Column:
    return F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size)))
