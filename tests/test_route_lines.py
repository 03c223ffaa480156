"""Phases of steady speed and outlines of paths, on made-up routes."""

import os
from itertools import combinations

import numpy as np
import pytest

from fieldpulse.operators import route_lines
from fieldpulse.operators.route_lines import outline, phase_ends
from fieldpulse.plans import catalog


def every_cut(speeds):
    """The cheapest of all ways to cut."""
    n, best = len(speeds), None
    for count in range(n):
        for cuts in combinations(range(1, n), count):
            ends = [*cuts, n]
            cost = sum(((speeds[a:b] - speeds[a:b].mean()) ** 2).sum() + 1 for a, b in zip([0, *ends], ends))
            if best is None or (round(cost, 9), len(ends), ends) < best:
                best = round(cost, 9), len(ends), ends
    return best[2]


def test_phases_equal_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(6)
    for _ in range(150):
        speeds = rng.integers(0, 5, rng.integers(1, 10)) * rng.choice([0.5, 1.0])
        assert phase_ends(speeds) == every_cut(speeds)
        assert phase_ends(speeds + 3) == phase_ends(speeds)
    assert phase_ends(np.full(500, 0.1)) == [500]


def test_routes_cut_together_equal_routes_cut_alone(monkeypatch):
    rng = np.random.default_rng(7)
    routes = [rng.integers(0, 5, n) * 0.5 for n in [*rng.integers(1, 10, 60), 0, 1, 9]]
    alone = [every_cut(speeds) if len(speeds) else [] for speeds in routes]
    for values in (1, 25, 20_000):
        monkeypatch.setattr(route_lines, "BLOCK_VALUES", values)
        assert route_lines.phase_ends_of_routes(routes) == alone
    assert route_lines.phase_ends_of_routes([]) == []
    with pytest.raises(ValueError):
        route_lines.phase_ends_of_routes([np.array([1.0, 2.0]), np.array([np.nan, 1.0])])


def test_phases_of_a_known_route(spark):
    speeds = [2.0] * 5 + [6.0] * 4 + [3.0] * 3
    frames = spark.createDataFrame([("S", "1", 1, i, v) for i, v in enumerate(speeds)] + [("S", "2", 1, 7, 4.0)],
                                   "session_id string, gsis_id string, route_id long, ts long, speed double")
    found = sorted(tuple(r)[1:2] + tuple(r)[3:] for r in route_lines.speed_change_points(frames.repartition(3)).collect())
    assert found == [("1", 1, 0, 5, 2.0, None), ("1", 2, 5, 4, 6.0, 4.0), ("1", 3, 9, 3, 3.0, -3.0), ("2", 1, 7, 1, 4.0, None)]


def test_phases_are_found_once(spark):
    frames = spark.createDataFrame([("S", "1", 1, 0, 2.0)], "session_id string, gsis_id string, route_id long, ts long, speed double")
    plan = route_lines.speed_change_points(frames)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_outlines_keep_corners_only():
    corner = np.array([(0, i) for i in range(6)] + [(i, 5) for i in range(1, 6)], dtype=float)
    assert outline(corner) == outline(corner[:, ::-1]) == [0, 5, 10]
    assert outline(np.array([(0.0, 0.0), (0.25, 1.0), (0.0, 2.0)])) == [0, 2]
    # There and back: both ends coincide, so the distance is to that place.
    assert outline(np.array([(0.0, 0.0), (0.0, 3.0), (0.0, 3.0), (0.0, 0.0)])) == [0, 1, 3]
    assert outline(np.array([(1.0, 1.0)])) == [0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_routes_stay_whole(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    points = {}
    for r in catalog.route_path(spark, tables).collect():
        points.setdefault(tuple(r)[:3], {})[r.point_no] = (r.across, r.along)
    kept = {}
    for r in catalog.route_outline(spark, tables).collect():
        assert points[tuple(r)[:3]][r.point_no] == (r.across, r.along)
        kept.setdefault(tuple(r)[:3], []).append(r.point_no)
    assert set(kept) == set(points)
    for route, numbers in kept.items():
        numbers.sort()
        assert (numbers[0], numbers[-1]) == (1, len(points[route]))
        for a, b in zip(numbers, numbers[1:]):
            start, end = (np.array(points[route][k]) for k in (a, b))
            for k in range(a + 1, b):
                steps = start + np.linspace(0, 1, 2001)[:, None] * (end - start)
                assert np.hypot(*(steps - points[route][k]).T).min() <= 0.2505
    frames = {}
    for r in catalog.speed_change_points(spark, tables).collect():
        frames[tuple(r)[:3]] = frames.get(tuple(r)[:3], 0) + r.frames
    assert frames == {route: len(p) for route, p in points.items()}
