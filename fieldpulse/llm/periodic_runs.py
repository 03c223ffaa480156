"""Finds runs: stretches of a text in which a group of words repeats again and again.

Whether two places of a text go on alike, and for how long, is answered from a sample. Only
the suffixes at the places of a difference cover are sorted. Any two places reach two sampled
ones after the same few words, which are compared directly; from there the answer is the smallest
common prefix between two sorted suffixes, kept in a sparse table.

For each period a grid of places one period apart is asked. A run of four periods or more covers
grid places that go on alike for at least two periods. The grids of all periods together hold
about n log n places. Many texts are searched at once, so that the work per text stays small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Every distance modulo `CYCLE` lies between two of the members of `COVER`.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
#: Texts are searched together until they hold so many words. A longer text is searched alone.
WORDS_AT_ONCE = 200_000
#: Grid places that are compared in one step.
PLACES_AT_ONCE = 2_000_000

#: For two places, modulo `CYCLE`, the number of words until both are sampled.
_TO_SAMPLE = np.array(
    [
        [next(k for k in range(CYCLE) if np.isin([(i + k) % CYCLE, (j + k) % CYCLE], COVER).all()) for j in range(CYCLE)]
        for i in range(CYCLE)
    ]
)

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """One row per document: `doc_id`, its `runs` by start and period, and its text without the repeats.

    Words are runs of characters other than space and tab to carriage return, numbered from 0. A run
    is a stretch of at least `min_words` words and `min_repeats` periods (4 or more) that no
    neighbouring word extends; its `period` is the smallest after which all its words repeat.
    `collapsed` holds the words, joined by one space, without those that a run contains after its
    first period.

    Null and blank texts have no runs and an empty `collapsed`. Repeated rows repeat, extra columns
    are ignored, and an empty table gives an empty result. Memory grows with the longest text,
    at about 200 bytes a word, and not with the number of documents.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be 4 or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _groups(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(texts))
                yield _found(ids, texts, min_words, min_repeats)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(search, SCHEMA)


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of consecutive texts, together about `WORDS_AT_ONCE`, and the first text's row."""
    first, group, size = 0, [], 0
    for row, text in enumerate(texts):
        # Splitting bytes knows the same white space: space and tab to carriage return.
        words = (text.as_py() or "").encode().split()
        if group and size + len(words) > WORDS_AT_ONCE:
            yield first, group
            first, group, size = row, [], 0
        group.append(words)
        size += len(words)
    if group:
        yield first, group


def _found(ids: pa.Array, texts: list[list[bytes]], min_words: int, min_repeats: int) -> pa.RecordBatch:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts])
    # A number of its own after each text keeps runs and comparisons within it.
    coded = np.empty(sizes.sum() + len(texts), dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    for at, words in zip(begins, texts):
        coded[at : at + len(words)] = list(map(numbers.__getitem__, words))
    coded[begins + sizes] = len(numbers) + np.arange(len(texts))
    start, length, period = find_runs(coded, sizes + 1, min_words, min_repeats)

    change = np.zeros(len(coded) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change[:-1]) > 0
    owner = np.searchsorted(begins, start, "right") - 1
    for text in set(owner.tolist()):
        kept = ~dropped[begins[text] : begins[text] + sizes[text]]
        texts[text] = list(compress(texts[text], kept))
    collapsed = [b" ".join(words) for words in texts]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - begins[owner], length, period)], fields=list(_RUN))
    return pa.RecordBatch.from_arrays(
        [ids, pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
        names=["doc_id", "runs", "collapsed"],
    )


def find_runs(
    coded: np.ndarray, sizes: np.ndarray, min_words: int = 6, min_repeats: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`start`, `length` and `period` of all runs, by start and period.

    `coded` holds one number per word, of texts of the given `sizes`. The last number of each text
    occurs nowhere else.
    """
    found = [np.empty((3, 0), dtype=np.int64)]
    common = CommonPrefixes(coded)
    for place, period, first in _grid(sizes, min_repeats):
        alike = common(place, place + period)
        before = np.concatenate([[0], alike[:-1]])
        # Of the grid places within a run, only the first has a mismatch on the way from the one before.
        hit = (alike >= (min_repeats - 2) * period) & (first | (before < period))
        found.append(_extended(common, place[hit], period[hit], alike[hit], first[hit]))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch also repeats after multiples of its smallest period.
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    kept = smallest & (length >= np.maximum(min_words, min_repeats * period))
    order = np.lexsort((period[kept], start[kept]))
    return start[kept][order], length[kept][order], period[kept][order]


def _grid(sizes: np.ndarray, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places one period apart, for all periods of each text: the place, the period, and whether it is the first.

    The places of one text and period stay together.
    """
    begins = np.cumsum(sizes) - sizes
    longest = (sizes - 1) // min_repeats
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    places = (sizes[text] - 1) // period
    part = np.cumsum(places) // PLACES_AT_ONCE
    for chosen in np.split(np.arange(len(text)), np.flatnonzero(np.diff(part)) + 1):
        if len(chosen):
            count = places[chosen]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            apart = np.repeat(period[chosen], count)
            yield np.repeat(begins[text[chosen]], count) + step * apart, apart, step == 0


def _extended(common, place, period, alike, first) -> np.ndarray:
    """The whole runs around grid places: `start`, `length` and `period`.

    A run starts less than one period before its first grid place. Halving finds the earliest
    place from which the words repeat up to there.
    """
    low, high = np.where(first, place, place - period + 1), place.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        reaches = common(middle, middle + period[open_]) >= place[open_] - middle
        high[open_[reaches]] = middle[reaches]
        low[open_[~reaches]] = middle[~reaches] + 1
    return np.stack([low, place + alike + period - low, period])


class CommonPrefixes:
    """Tells how many words two places of a text have in common from there on.

    The text must end with a number that occurs nowhere else. Called with two arrays of
    different places, returns an array.
    """

    def __init__(self, coded: np.ndarray):
        self._n = len(coded)
        self._coded = np.concatenate([coded, np.full(2 * CYCLE, -1)])
        cycles = np.arange(0, self._n, CYCLE)
        sampled = (cycles[:, None] + COVER).ravel()
        self._sampled = sampled[sampled < self._n]
        self._place = np.full(CYCLE, -1)
        self._place[COVER] = np.arange(len(COVER))
        self._rank, shared = self._sorted()
        self._least = [shared]
        while 2 << (len(self._least) - 1) <= len(shared):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each sampled suffix, and what each suffix has in common with the next by rank."""
        count = len(self._sampled)
        bits = int(self._coded.max() + 1).bit_length()
        keys = []
        for k in range(0, CYCLE, 63 // bits):
            key = np.zeros(count, dtype=np.int64)
            for word in range(k, min(CYCLE, k + 63 // bits)):
                key = (key << bits) | (self._coded[self._sampled + word] + 1)
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.ones(count, dtype=bool)
        new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
        rank = np.empty(count, dtype=np.int32)
        # Equal suffixes share the rank of the first of them.
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
        levels, step = [rank], len(COVER)
        # The suffix `step` further in the sample starts whole cycles later.
        while not new.all():
            tied = ~new
            tied[:-1] |= tied[1:]
            places = np.flatnonzero(tied)
            members = order[places]
            later = np.where(members + step < count, rank[np.minimum(members + step, count - 1)], -1)
            inner = np.lexsort((later, rank[members]))
            members, later = members[inner], later[inner]
            order[places] = members
            group = rank[members]
            new[places[1:]] |= (group[1:] == group[:-1]) & (later[1:] != later[:-1])
            rank = rank.copy()
            starts = np.maximum.accumulate(np.where(new, np.arange(count), 0))
            rank[members] = starts[places]
            levels.append(rank)
            step *= 2
        return rank, self._neighbours(order, levels)

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """What neighbours in the order have in common, by halving steps of whole cycles."""
        a, b = order[:-1].copy(), order[1:].copy()
        count, shared = len(order), np.zeros(max(len(order) - 1, 0), dtype=np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            rank, step = levels[depth], len(COVER) << depth
            inside = np.maximum(a, b) < count
            equal = inside & (rank[np.minimum(a, count - 1)] == rank[np.minimum(b, count - 1)])
            a[equal] += step
            b[equal] += step
            shared[equal] += CYCLE << depth
        inside = np.flatnonzero(np.maximum(a, b) < count)
        x, y = self._sampled[a[inside]], self._sampled[b[inside]]
        shared[inside] += self._compared(x, y, np.full(len(x), CYCLE))
        return shared.astype(np.int32)

    def _compared(self, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words of two places, up to `most` each, by looking at them."""
        equal = np.zeros(len(x), dtype=np.int64)
        going = np.arange(len(x))
        for k in range(CYCLE):
            going = going[(most[going] > k)]
            going = going[self._coded[x[going] + k] == self._coded[y[going] + k]]
            if not going.size:
                break
            equal[going] += 1
        return equal

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        ahead = _TO_SAMPLE[x % CYCLE, y % CYCLE]
        common = self._compared(x, y, ahead)
        synchronised = np.flatnonzero((common == ahead) & (np.maximum(x, y) + ahead < self._n))
        a, b = self._ranked(x[synchronised] + ahead[synchronised]), self._ranked(y[synchronised] + ahead[synchronised])
        low, high = np.minimum(a, b), np.maximum(a, b)
        width = np.frexp(high - low)[1] - 1
        least = np.empty(len(low), dtype=np.int64)
        for level in np.unique(width):
            of = np.flatnonzero(width == level)
            table = self._least[level]
            least[of] = np.minimum(table[low[of]], table[high[of] - (1 << level)])
        common[synchronised] += least
        return common

    def _ranked(self, place: np.ndarray) -> np.ndarray:
        return self._rank[place // CYCLE * len(COVER) + self._place[place % CYCLE]].astype(np.int64)
