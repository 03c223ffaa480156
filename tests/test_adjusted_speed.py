"""Adjusted speeds, survival curves, intervals and field maps on made-up players."""

import math
from collections import defaultdict

import numpy as np
import pytest

from fieldpulse.operators import adjusted_speed, field_map, validation
from fieldpulse.sources import schemas
from test_scouting import prospects

RUNS = "gsis_id string, drill_type string, avg_speed double"


def test_known_effects_are_recovered(spark):
    player = {"a": 4.0, "b": 6.0, "c": 5.0, "x": 3.0, "y": 7.0}
    drill = {"D1": 1.0, "D2": -0.5, "D3": 0.0, "E": 9.0}
    ran = [("a", "D1", 3), ("a", "D2", 1), ("b", "D2", 2), ("b", "D3", 5), ("c", "D1", 1), ("x", "E", 2), ("y", "E", 1)]
    routes = spark.createDataFrame([(p, d, player[p] + drill[d]) for p, d, n in ran for _ in range(n)], RUNS)
    found = {r.gsis_id: r for r in adjusted_speed.drill_adjusted_speed(routes).collect()}
    linked = [(p, d, n) for p, d, n in ran if d != "E"]
    shift = sum(n * drill[d] for _, d, n in linked) / sum(n for *_, n in linked)
    assert {p: r.linked_players for p, r in found.items()} == {"a": 3, "b": 3, "c": 3, "x": 2, "y": 2}
    assert [found[p].adjusted_speed for p in "abc"] == pytest.approx([player[p] + shift for p in "abc"])
    # Players of one drill only keep their plain mean.
    assert [found[p].adjusted_speed for p in "xy"] == pytest.approx([found[p].mean_avg_speed for p in "xy"])
    assert found["b"].routes == 7


def test_adjusted_speeds_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(8)
    rows = [(f"p{rng.integers(12)}", f"Drive {rng.integers(6)}", float(rng.normal(5, 1))) for _ in range(200)]
    players, drills = (sorted({r[k] for r in rows}) for k in (0, 1))
    design = np.zeros((len(rows) + 1, len(players) + len(drills)))
    for i, (p, d, _) in enumerate(rows):
        design[i, players.index(p)] = design[i, len(players) + drills.index(d)] = 1
        design[-1, len(players) + drills.index(d)] += 1
    effects = np.linalg.lstsq(design, np.array([r[2] for r in rows] + [0.0]), rcond=None)[0]
    found = {r.gsis_id: r.adjusted_speed for r in adjusted_speed.drill_adjusted_speed(spark.createDataFrame(rows, RUNS)).collect()}
    assert [found[p] for p in players] == pytest.approx(effects[: len(players)].tolist())


def test_few_routes_are_pulled_toward_the_group(spark):
    speeds = {"many": [6.0, 6.2] * 200, "one": [9.0], "slow": [4.0, 4.2] * 50}
    rows = [(p, "WR", v) for p, values in speeds.items() for v in values] + [("alone", "OL", 3.0), ("nogroup", None, 1.0)]
    routes = spark.createDataFrame(rows, "gsis_id string, position_group string, avg_speed double")
    found = {r.gsis_id: r for r in adjusted_speed.shrunken_speed_profile(routes).collect()}
    assert set(found) == {"many", "one", "slow", "alone"}
    assert (found["alone"].reliability, found["alone"].shrunken_speed) == (None, 3.0)
    assert found["many"].shrunken_speed == pytest.approx(6.1, abs=1e-3)
    assert found["one"].reliability < found["slow"].reliability < found["many"].reliability
    # Players who differ less than their own routes do are all taken for average.
    alike = spark.createDataFrame([(p, "WR", v) for p in "ab" for v in (4.0, 6.0)], routes.schema)
    assert [r.shrunken_speed for r in adjusted_speed.shrunken_speed_profile(alike).collect()] == [5.0, 5.0]


def tiers(spark, rows):
    return spark.createDataFrame(rows, "gsis_id long, position string, speed double, forecast_tier string")


def test_undrafted_players_stay_available(spark):
    people = prospects(spark, [(1, "WR", 2024, 1, 5, 0), (2, "WR", 2024, 1, 5, 0), (3, "WR", 2024, 3, 80, 0),
                               (4, "WR", 2024, None, None, 0), (5, "WR", 2024, 2, None, 0), (6, "WR", 2024, None, None, 0)])
    sheet = tiers(spark, [(i, "WR", 0.0, "High" if i < 6 else "Low") for i in range(1, 8)])
    found = validation.draft_survival_by_tier(sheet, people).collect()
    assert sorted(map(tuple, found)) == [("High", 5, 4, 2, 0.5), ("High", 80, 4, 1, 0.25)]


def test_intervals_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(3)
    speed = rng.normal(size=60)
    picks = np.round(130 - 40 * speed + 40 * rng.normal(size=60)).astype(int)
    rows = [(i, "WR", float(v), "") for i, v in enumerate(speed)] + [(70, "OT", 1.0, ""), (71, "OT", 2.0, ""), (71, "OT", 2.0, "")]
    people = prospects(spark, [(i, "WR", 2024, 1, int(p), 5) for i, p in enumerate(picks)]
                       + [(70, "OT", 2024, 1, 9, 3), (71, "OT", 2024, None, None, 4)])
    found = {(r.position, r.outcome): r for r in validation.correlation_intervals(tiers(spark, rows), people).collect()}
    again = validation.correlation_intervals(tiers(spark, rows[::-1]).repartition(3), people).collect()
    assert {(r.position, r.outcome): r.low for r in again} == pytest.approx({k: r.low for k, r in found.items()})
    drawn = rng.integers(0, 60, (4000, 60))
    low, high = np.percentile([np.corrcoef(speed[d], picks[d])[0, 1] for d in drawn], [2.5, 97.5])
    pick = found["WR", "pick"]
    assert pick.n == 60 and math.isclose(pick.corr, np.corrcoef(speed, picks)[0, 1])
    assert abs(pick.low - low) < 0.05 and abs(pick.high - high) < 0.05
    assert (found["WR", "snaps"].corr, found["WR", "snaps"].low) == (None, None)
    assert (found["OT", "pick"].n, found["OT", "pick"].high) == (1, None)
    assert found["OT", "snaps"][2:] == (3, pytest.approx(1), pytest.approx(1), pytest.approx(1))


def test_squares_add_up_to_the_larger_ones(spark):
    points = [("1", 0.0, 0.0, 2.0), ("1", -0.5, 3.9, 4.0), ("2", 1.99, 4.0, 6.0), ("2", 70.0, -33.0, 1.0), ("1", 0.5, 0.2, 3.0)]
    frames = spark.createDataFrame(points, "gsis_id string, x_s double, y_s double, speed double")
    cells = field_map.player_cells(frames).selectExpr("*", "'WR' AS position_group")
    found = {tuple(r)[1:4]: r for r in field_map.field_occupancy(cells).collect()}
    assert found[1, 0, 0][4:] == (2, 1, 2.5)
    assert found[32, 0, 0][4:] == (3, 2, pytest.approx(11 / 3))
    assert (2, 35, -17) in found and (4, -1, 0) in found
    inside = defaultdict(int)
    for (size, x, y), r in found.items():
        inside[size * 2, x // 2, y // 2] += r.frames
    assert all(found[cell].frames == frames for cell, frames in inside.items() if cell[0] <= 32)


def test_squares_of_many_players_are_counted_in_as_many_tasks_as_asked(spark):
    points = [(str(i % 40), float(i % 90) - 9.5, float(i % 70), 1.0 + i % 5) for i in range(3000)]
    frames = spark.createDataFrame(points, "gsis_id string, x_s double, y_s double, speed double")
    dealt = field_map.player_cells(frames, tasks=13)
    assert dealt.rdd.getNumPartitions() == 13
    assert sorted(dealt.collect()) == sorted(field_map.player_cells(frames).collect())
