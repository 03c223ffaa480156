"""Alike routes, plays and position fit, against plain loops on made-up players."""

import math
import os
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from fieldpulse.config import SPEED_PROFILE_METRICS
from fieldpulse.operators import outlook, plays
from fieldpulse.plans import catalog
from test_scouting import prospects


def aligned(a, b):
    """The cheapest alignment, cell by cell."""
    cost = np.full((len(a) + 1, len(b) + 1), np.inf)
    cost[0, 0] = 0
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            cost[i + 1, j + 1] = math.dist(p, q) + min(cost[i, j], cost[i, j + 1], cost[i + 1, j])
    return cost[-1, -1] / (len(a) + len(b))


def test_plays_of_a_drill(spark):
    begin = datetime(2024, 1, 1)
    rows = [("S", "a", 1, "Drive 1", 0, 5), ("S", "b", 1, "Drive 1", 1, 2), ("S", "c", 1, "Drive 1", 6, 7), ("S", "a", 2, "Drive 1", 6.5, 7.5),
            ("S", "a", 3, "Drive 1", 8.6, 9), ("S", "d", 1, "Drive 2", 1, 2), ("T", "a", 1, "Drive 1", 0, 1)]
    at = lambda s: begin + timedelta(seconds=s)
    routes = spark.createDataFrame([(*r[:4], at(r[4]), at(r[5])) for r in rows],
                                   "session_id string, gsis_id string, route_id long, drill_type string, start_ts timestamp, end_ts timestamp")
    found = {tuple(r)[:3]: tuple(r)[4:] for r in plays.practice_plays(routes.repartition(3)).collect()}
    first = (1, at(0), at(7.5), 4, 3)
    assert found == {("S", "a", 1): first, ("S", "b", 1): first, ("S", "c", 1): first, ("S", "a", 2): first,
                     ("S", "a", 3): (2, at(8.6), at(9), 1, 1), ("S", "d", 1): (1, at(1), at(2), 1, 1), ("T", "a", 1): (1, at(0), at(1), 1, 1)}


def test_position_fit_equals_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    codes = ["WR", "WR", "WR", "DC", "DC", "TE", "QB"]
    moves = {i: [*map(float, rng.normal(5, 1, 4)), 2.0] for i in range(len(codes))}
    profiles = spark.createDataFrame([(str(i), *m) for i, m in moves.items()] + [("9", None, 1.0, 1.0, 1.0, 1.0)],
                                     ", ".join(["gsis_id string", *(f"mean_{m} double" for m in SPEED_PROFILE_METRICS)]))
    people = prospects(spark, [*enumerate(codes), (9, "WR")])
    found = {(r.gsis_id, r.compared_group): (r.position_group, r.gap, r.rank) for r in outlook.position_fit(profiles, people).collect()}
    expected = {}
    spread = [statistics.stdev(moves[i][k] for i in range(6)) for k in range(5)]
    for i in range(6):
        gaps = []
        for group in ("DC", "TE", "WR"):
            others = [moves[j] for j in range(6) if codes[j] == group and j != i]
            if others:
                z = [(moves[i][k] - statistics.mean(o[k] for o in others)) / s if s else 0 for k, s in enumerate(spread)]
                gaps.append((math.sqrt(sum(v * v for v in z) / 5), group))
        expected |= {(str(i), group): (codes[i], pytest.approx(gap), rank) for rank, (gap, group) in enumerate(sorted(gaps), 1)}
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    spans = {}
    for r in catalog.practice_plays(spark, tables).collect():
        spans.setdefault((r.session_id, r.drill_type), set()).add((r.play_no, r.play_start, r.play_end))
    for found in spans.values():
        ordered = sorted(found)
        assert [n for n, *_ in ordered] == list(range(1, len(ordered) + 1))
        assert all(b[1] - a[2] > timedelta(seconds=1) for a, b in zip(ordered, ordered[1:]))
    near = catalog.route_alignment(spark, tables).collect()
    assert len({tuple(r)[:4] for r in near}) == len(near) and all(r.gsis_id != r.other_gsis_id for r in near)
    fit = catalog.position_fit(spark, tables).collect()
    assert len({tuple(r)[:2] for r in fit}) == len(fit)
