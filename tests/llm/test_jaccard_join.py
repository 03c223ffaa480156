import random

import pytest

from fieldpulse.llm import jaccard_join
from fieldpulse.llm.jaccard_join import near_duplicate_groups

SCHEMA = "doc_id long, text string, n_shingles string"


def _set(text, size):
    listed = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split()
    runs = {tuple(listed[i : i + size]) for i in range(len(listed) - size + 1)}
    return runs or ({tuple(listed)} if listed else set())


def _groups(rows, pct, size):
    """Compares every pair of documents."""
    sets = {i: _set(text, size) for i, text, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= pct * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def _documents(seed):
    """Texts made up for the test: edited copies of several lengths with a shared passage."""
    rng = random.Random(seed)
    shared = [f"s{i}" for i in range(40)]
    rows = []
    for length in (1, 2, 3, 9, 11, 12, 25, 40, 90, 300):
        base = [f"w{rng.randrange(4000)}" for _ in range(length)]
        if length >= 90:
            base[5:5] = shared
        for copy in range(14):
            words = list(base)
            for _ in range(copy % 7):
                if rng.random() < 0.5:
                    words[rng.randrange(len(words))] = f"x{rng.randrange(30)}"
                elif len(words) > 1:
                    del words[rng.randrange(len(words))]
            rows.append((len(rows) * 3 + 1, " ".join(words), "extra"))
    rows += [(7000, None, None), (7001, "", ""), (7002, " \n\t ", ""), (7003, "ÉA  b\x0bc", ""), (7004, "Éa B C", "")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("pct,size,subset_cost", [(90, 3, 1), (80, 5, 0.01), (80, 5, 20), (60, 2, 1)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, pct, size, subset_cost):
    monkeypatch.setattr(jaccard_join, "SUBSET_COST", subset_cost)
    rows = _documents(pct)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), pct, size)
    assert sorted(tuple(r)[:3] for r in found.collect()) == _groups(rows, pct, size)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b c d", ""), (1, "a b c d", ""), (2, "a b c d", ""), (3, "q", "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 90, 3)
    assert sorted(tuple(r)[:3] for r in found.collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA), 90, 3).collect() == []


def test_each_text_of_a_repeated_id_is_compared(spark):
    a, b, c = ("a b c d e f g h", "k l m n o p q r s", "t u v")
    rows = [(5, a, ""), (5, b, ""), (5, c, ""), (9, a, ""), (3, b, ""), (7, None, ""), (7, c, ""), (5, b, "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 90, 3).collect()
    assert sorted(tuple(r)[:3] for r in found) == [
        (3, 7, 3), (5, 1, 5), (5, 6, 5), (5, 7, 3), (5, 7, 3), (7, 0, 7), (7, 1, 5), (9, 6, 5)
    ]
    assert len({r.group for r in found if r.component_id == 5}) == 2


def test_a_class_takes_few_places_among_many_near_copies(spark, monkeypatch):
    """Texts made up for the test: copies of one text, each with so many own edits that only some of them link."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{k}" for k in range(120)]
        for _ in range(4):
            words[rng.randrange(120)] = f"x{rng.randrange(8)}"
        rows.append((i, " ".join(words), ""))
    monkeypatch.setattr(jaccard_join, "SUBSET_COST", 0.01)
    places = []
    across = jaccard_join._across

    def counted(buckets, roots, ranked, pct):
        spare = {r.id: r.spare for r in ranked.select("id", "spare").collect()}
        places.extend((r["count"], spare[r.id] + 1) for r in buckets.groupBy("id").count().collect())
        return across(buckets, roots, ranked, pct)

    monkeypatch.setattr(jaccard_join, "_across", counted)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 80, 5)
    assert sorted(tuple(r)[:3] for r in found.collect()) == _groups(rows, 80, 5)
    assert places and all(taken <= most for taken, most in places)
