"""Typed names find the prospect meant. All names are made up."""

import os
import random
import re

import pytest

from fieldpulse.operators.name_matching import most_similar_names, sheet_name_matches
from fieldpulse.sources import schemas
from fieldpulse.sources.readers import read_position_sheets, read_prospects
from test_scouting import prospects


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_of_all(name, others):
    """Every other name of the highest similarity, after comparing with all."""
    near = {}
    for other in others:
        longer = max(len(name), len(other))
        found = edits(name, other) if longer else 1
        if name and 5 * found <= longer:
            near[other] = 1 - found / longer
    return {(o, s) for o, s in near.items() if s == max(near.values())}


def test_blocking_loses_no_similar_name(spark):
    rng = random.Random(2)
    others = {"".join(rng.choice("abc ") for _ in range(rng.randint(0, 30))).strip() for _ in range(150)}
    names = {"", "é"} | set(rng.sample(sorted(others), 20))
    for other in rng.sample(sorted(others), 110):
        letters = list(other)
        for _ in range(rng.randint(1, 1 + len(letters) // 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
        names.add("".join(letters))
    found = most_similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                               spark.createDataFrame([(o,) for o in others], "match string")).collect()
    expected = {(n, o, s) for n in names for o, s in best_of_all(n, others)}
    assert {(r.name, r.match, r.similarity) for r in found} == expected and len(found) == len(expected)
    assert len(expected) > 60


def test_ties_go_to_the_own_group_then_the_lowest_id(spark):
    people = prospects(spark, [(i, p, 2024, None, None, 0) for i, p in [(1, "WR"), (2, "RB"), (3, "RB"), (4, "QB")]])
    names = {1: "Sam Miller", 2: "Sam Mi  ller", 3: " SAM MILLER ", 4: "Zoë O'Neil"}
    people = people.replace({f"Player {i}": n for i, n in names.items()}, subset="player_name")
    lines = [(None, "sam  millar", "RB"), (None, "sam  millar", "RB"), (77, "Sam Miller", "OL"), (None, "Zoe O'Neil", None),
             (None, " ", "WR"), (99, "Nobody Else", "WR"), (1, "Somebody", "WR")]
    found = sheet_name_matches(spark.createDataFrame(lines, schemas.POSITION_SHEETS), people).collect()
    assert {(r.college_gsis_id, r.player_name): tuple(r)[3:] for r in found} == {
        (None, "sam  millar"): (3, " SAM MILLER ", 0.9, 2),
        (77, "Sam Miller"): (1, "Sam Miller", 1.0, 2),
        (None, "Zoe O'Neil"): (4, "Zoë O'Neil", 0.9, 1),
        (None, " "): (None, None, None, 0),
        (99, "Nobody Else"): (None, None, None, 0),
    }
    assert len(found) == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_sheets_match_as_if_all_names_were_compared(spark, data_dir, folder):
    def plain(name):
        return re.sub(r"\s+", " ", (name or "").lower()).strip()

    tables = os.path.join(data_dir, folder)
    people = read_prospects(spark, f"{tables}/prospects.parquet")
    others = {plain(r.player_name) for r in people.select("player_name").collect()}
    for r in sheet_name_matches(read_position_sheets(spark, f"{tables}/position_sheets.parquet"), people).collect():
        best = best_of_all(plain(r.player_name), others)
        assert (plain(r.matched_name), r.similarity) in best if best else (r.matched_id, r.tied) == (None, 0)
