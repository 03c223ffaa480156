"""Attributes a document's tokens to its sections.

A document is encoded once and whole, as a model would read it. Encoding sections one by one
would give other tokens at their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import tokenizer

SCHEMA = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def line_starts(text: str) -> np.ndarray:
    """Where the lines of a text start, in code points. Each line includes its newline."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    starts = np.concatenate([[0], np.flatnonzero(points == 10) + 1])
    return starts[starts < max(len(points), 1)]


def section_token_counts(docs: DataFrame, tokenizer_folder: str, find_sections=line_starts) -> DataFrame:
    """Tokens of each section of each document.

    `find_sections` gives the ascending starts of a text's sections, the first being 0;
    each ends where the next begins. Returns `section` (from 0), `start` and `end` in code
    points, `n_tokens`, and `n_crossing`: those of them that reach into another section.

    A token belongs to the section that holds most of its characters, and to the earlier one
    if two hold as many. So every token counts once, and the counts of a document add up to its
    tokens. Null and empty texts have one empty section; repeated rows repeat.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = tokenizer.load(tokenizer_folder).spans
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                starts = find_sections(text)
                ends = np.append(starts[1:], len(text))
                owner, crossing = assign_tokens(*spans(text), starts)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(doc_id) else doc_id] * len(starts), dtype="Int64"),
                        "section": np.arange(len(starts), dtype=np.int32),
                        "start": starts,
                        "end": ends,
                        "n_tokens": np.bincount(owner, minlength=len(starts)),
                        "n_crossing": np.bincount(owner[crossing], minlength=len(starts)),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, SCHEMA)


def assign_tokens(
    token_start: np.ndarray, token_end: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether the token reaches into another one.

    Both spans and sections are sorted, so a binary search joins them. Only the few tokens
    that cross a boundary are measured against each section they touch.
    """
    owner = np.searchsorted(starts, token_start, side="right") - 1
    last = np.searchsorted(starts, token_end - 1, side="right") - 1
    crossing = last > owner
    for i in np.flatnonzero(crossing):
        edges = np.concatenate([[token_start[i]], starts[owner[i] + 1 : last[i] + 1], [token_end[i]]])
        owner[i] += int(np.argmax(np.diff(edges)))
    return owner, crossing
