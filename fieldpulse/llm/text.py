"""Columns over document text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and tab to carriage return; everything else belongs to words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order. Null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingle_hashes(word_list: Column, size: int) -> Column:
    """A 64-bit hash of each run of `size` words, in text order.

    A text with fewer words gives one hash of all its words, and one without words none.
    `word_list` is best a materialised column: it is read once per shingle.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.size(word_list) - size),
        lambda i: F.xxhash64(*(word_list[i + k] for k in range(size))),
    )
    return (
        F.when(F.size(word_list) >= size, runs)
        .when(F.size(word_list) > 0, F.array(F.xxhash64(word_list)))
        .otherwise(F.array().cast("array<bigint>"))
    )
