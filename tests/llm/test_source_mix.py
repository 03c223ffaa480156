from collections import Counter

import pytest

from fieldpulse.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Shares words by weight and takes back what exceeds a limit, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if target[s] > most * sizes[s]} - full
        if not above:
            return target
        full |= above


def test_targets_and_taken_words(spark):
    rows, names = [], ["b", "a", None, "", "é", "Z", "blank"]
    for i in range(3000):
        source = names[i % 6 if i % 3 else 0]
        rows.append((i, "w " * (i * 7 % 40), source, "clash"))
    rows += [(9000, None, "blank", ""), (9001, " ", "blank", ""), (5, "w " * 35, "Z", ""), (5, "w " * 35, "Z", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)

    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    target, taken = _targets(sizes), Counter()
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 40
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)


def test_an_empty_table_gives_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
