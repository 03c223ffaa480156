"""Packs token sequences of documents into training windows of one length.

Every task packs its own documents online. A document longer than a window first fills
whole windows. Its rest goes to the fill level that keeps the sum of squared counts of
partly filled windows smallest; the counts stand in a level array. Windows still open at
the end are merged: the emptiest are cut to fill the others. The last one is cut at powers of
two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldpulse.llm import tokenizer

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
#: Tokens held in open windows before they are merged, and rows' tokens in one output batch.
MAX_OPEN_TOKENS = 8_000_000
BATCH_TOKENS = 1_000_000


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def pack_documents(
    docs: DataFrame, tokenizer_folder: str, window: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece: which tokens of a document lie where in which sequence.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit integers. `end_id`
    follows each document, so null and empty texts are one token long. Each token lies in
    exactly one piece, and pieces follow each other without a gap from offset 0. Repeated
    rows are packed once each, extra columns are ignored and an empty table gives no rows.

    Documents are sorted within their task, so a task that runs again packs them alike.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer.load(tokenizer_folder).ids
        first = TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype="<u4")
        documents = (
            (None if pd.isna(doc_id) else int(doc_id), np.concatenate([encode(text or ""), end]))
            for batch in batches
            for doc_id, text in zip(batch["doc_id"], batch["text"])
        )
        return _frames(enumerate(pack_tokens(documents, window), first))

    return (
        docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text").mapInPandas(pack, SCHEMA)
    )


def pack_tokens(documents: Iterator[tuple[int, np.ndarray]], window: int) -> Iterator[list[Piece]]:
    """Yields the finished sequences of `(doc_id, token ids)` documents, as lists of pieces."""
    counts = np.zeros(window + 1, dtype=np.int64)
    levels: dict[int, list[list[Piece]]] = {}
    held = 0
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= window:
            full, rest = rest.cut(window)
            yield [full]
        size = len(rest.ids)
        if not size:
            continue
        rest = rest._replace(ids=rest.ids.copy())  # lets go of the document's other tokens
        level = best_level(counts, size)
        target = levels[level].pop() if level else []
        counts[level] -= bool(level)
        held += size
        target.append(rest)
        if level + size == window:
            held -= window
            yield target
            continue
        levels.setdefault(level + size, []).append(target)
        counts[level + size] += 1
        if held > MAX_OPEN_TOKENS:
            *full, last = _merge(levels, window)
            yield from full
            held = sum(len(piece.ids) for piece in last)
            counts[:] = 0
            counts[held] = bool(last)
            levels = {held: [last]} if last else {}
    *full, last = _merge(levels, window)
    yield from full
    yield from _powers_of_two(last)


def best_level(counts: np.ndarray, size: int) -> int:
    """The fill level of the window that should take `size` tokens; 0 opens a new one.

    `counts[h]` is the number of open windows filled to `h`. Moving one from `h` to
    `h + size` changes the sum of squares by `2 * (counts[h + size] - counts[h] + 1)`; a
    window that becomes full leaves the sum. Of equal levels the fullest is taken.
    """
    top = len(counts) - 1 - size
    change = 2 * counts[size:] + 1
    change[-1] = 0
    change[1:] -= 2 * counts[1 : top + 1] - 1
    change[1:][counts[1 : top + 1] == 0] = np.iinfo(np.int64).max
    return top - int(np.argmin(change[::-1]))


def _merge(levels: dict[int, list[list[Piece]]], window: int) -> list[list[Piece]]:
    """Fills the fullest windows with pieces of the emptiest; only the last is not full."""
    waiting = [w for level in sorted(levels) for w in levels[level]]
    merged: list[list[Piece]] = []
    spare: list[Piece] = []
    low = 0
    while low < len(waiting):
        current = waiting.pop()
        room = window - sum(len(piece.ids) for piece in current)
        while room and (spare or low < len(waiting)):
            if not spare:
                spare = waiting[low]
                low += 1
            piece = spare.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            current.append(piece)
            room -= len(piece.ids)
        merged.append(current)
    if spare or not merged or _full(merged[-1], window):
        merged.append(spare)
    return merged


def _full(pieces: list[Piece], window: int) -> bool:
    return sum(len(piece.ids) for piece in pieces) == window


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts a partly filled window into sequences whose lengths are powers of two."""
    left = sum(len(piece.ids) for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= len(piece.ids)
        yield sequence


def _frames(sequences: Iterator[tuple[int, list[Piece]]]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    tokens = 0
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            size = len(piece.ids)
            rows.append(
                (piece.doc_id, piece.start, size, piece.ids.tobytes(), piece.doc_tokens, sequence_id, offset)
            )
            offset += size
        tokens += offset
        if tokens >= BATCH_TOKENS:
            yield frame()
            rows.clear()
            tokens = 0
    if rows:
        yield frame()
