import numpy as np
import pytest

from fieldpulse.llm import periodic_runs as searched
from fieldpulse.llm.periodic_runs import find_runs, periodic_runs


def every_run(words, min_words=6, min_repeats=4):
    """Tries each period from the smallest and walks over the whole text."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(min_words, min_repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((*stretch, period) for stretch, period in found.items())


@pytest.mark.parametrize("places", [7, 60, 2_000_000])
def test_runs_equal_an_exhaustive_search(monkeypatch, places):
    monkeypatch.setattr(searched, "PLACES_AT_ONCE", places)
    rng = np.random.default_rng(places)
    for _ in range(150):
        texts = [rng.integers(0, rng.integers(1, 4), rng.integers(0, 90)) for _ in range(rng.integers(1, 5))]
        for text in texts[1:]:
            loop = int(rng.integers(1, 20))
            text[len(text) // 3 :] = np.resize(text[:loop], len(text) - len(text) // 3) if len(text) else 0
        texts.append(texts[0])
        sizes = np.array([len(t) + 1 for t in texts])
        coded = np.concatenate([np.append(t, 10 + i) for i, t in enumerate(texts)])
        expected = [
            (start + begin, length, period)
            for begin, text in zip(np.cumsum(sizes) - sizes, texts)
            for start, length, period in every_run(text.tolist())
        ]
        assert list(zip(*(column.tolist() for column in find_runs(coded, sizes)))) == expected


def test_runs_and_collapsed_texts_of_a_table(spark):
    texts = [
        None,
        "",
        " \n\t ",
        "no no no no no",
        "a  no no\nno no\tno no b",
        "x " + "one two three " * 4 + "one y",
        "one\u00a0two " * 6,  # A no-break space belongs to the word.
        "é è " * 9 + "end end end end end end",
        "long " + "a b c d e f g " * 30_000,
    ]
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(5, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == len(rows)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = every_run(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i] == (runs, b" ".join(w for k, w in enumerate(words) if k not in repeats).decode())
    assert found[8] == ([(1, 210_000, 7)], "long a b c d e f g")
    assert periodic_runs(docs.limit(0)).collect() == []
