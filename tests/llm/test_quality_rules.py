import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldpulse.llm.quality_rules import COMMON_WORDS, jensen_shannon, judge_documents

SCHEMA = "doc_id long, text string, lang string, n_words string"


def _base(text):
    """The base counts of a text, window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def _prose(rng, n):
    common = COMMON_WORDS["en"].split()
    return " ".join(rng.choice(common) if rng.random() < 0.45 else f"{rng.choice('bcdfg')}{'aeiou'[rng.randrange(5)] * 3}{rng.choice('lmnrst')}" for _ in range(n))


def test_base_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [_prose(rng, n) for n in (10, 49, 50, 120, 400, 3000) for _ in range(6)]
    odd = [None, "", " \n\x0b", "a b", "a a a a", "x y z x y z\nx y z\n\nx y z é #*", "a b c " * 400, "a b c d e " * 3 + texts[3]]
    symbols = " ".join(f"{w}%%%" for w in texts[-1].split()[:300])
    names = " ".join(f"{rng.choice('bcdfgklm')}{rng.randrange(9**6)}".translate(str.maketrans("0123456789", "aeioulnrst")) for _ in range(300))
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts + odd + [symbols, names])] + [(900, texts[-2], None, ""), (901, texts[-1], "xx", "")]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _base(text), text
        assert not (r.base_failed and r.kept)
    clean = [found[i] for i, t in enumerate(texts) if len(t.split()) >= 50]
    assert all(r.kept for r in clean if not r.base_failed)
    assert not found[len(texts + odd)].kept and not found[len(texts + odd) + 1].kept
    assert found[901].kept and found[901].word_distance is None


def test_distance_of_histograms(spark):
    rows = [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.5, 0.5])]
    found = spark.createDataFrame(rows, "p array<double>, q array<double>").select(jensen_shannon(F.col("p"), F.col("q")))
    assert [r[0] for r in found.collect()] == pytest.approx([1.0, 0.0, 0.5579230452841438])


def test_an_empty_table_gives_no_rows(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
