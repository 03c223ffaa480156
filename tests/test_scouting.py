"""Scouting reports on small inputs with answers worked out by hand. All players and tracks are made up."""

import math

import numpy as np
import pytest

from fieldpulse.config import DEFAULT_THRESHOLDS, DRILL_FAMILIES, SPEED_PROFILE_METRICS
from fieldpulse.operators import coverage, outlook, reports, routes, shapes, validation
from fieldpulse.sources import readers, schemas, sinks
from fieldpulse.sources.schemas import TRACKING_FRAMES
from trajectories import track


def annotated(spark, rows, **changes):
    return routes.annotate_frames(spark.createDataFrame(rows, TRACKING_FRAMES), DEFAULT_THRESHOLDS.with_(**changes))


def prospects(spark, rows):
    """Prospects `(id, position, season, round, pick, snaps)` without further statistics."""
    names = ["college_gsis_id", "position", "draft_season", "draft_round", "draft_overall_selection", "total_snaps"]
    full = [{"player_name": f"Player {row[0]}", **dict(zip(names, row))} for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.PROSPECTS.fields) for r in full], schemas.PROSPECTS)


def profiles(spark, speeds):
    """Profiles whose five measures all equal the player's speed."""
    columns = ", ".join(f"mean_{m} double" for m in SPEED_PROFILE_METRICS)
    return spark.createDataFrame([(str(i), 1, *[float(v)] * 5) for i, v in speeds.items()],
                                 f"gsis_id string, routes long, {columns}")


def test_audit_names_every_reason(spark):
    frames = annotated(spark, track(50, y=lambda i: 0.5 * min(i, 60 - i)) + track(15, player="200"))
    found = {r.gsis_id: r for r in routes.route_retention_audit(frames, max_extraneous=0.4).where("route_id = 1").collect()}
    assert (found["100"].wasteful, found["100"].short_path, found["100"].kept) == (True, False, False)
    assert (found["200"].few_frames, found["200"].short_path, found["200"].brief) == (True, True, False)
    uncapped = routes.route_retention_audit(frames).where("kept").select("gsis_id").collect()
    assert [r.gsis_id for r in uncapped] == ["100"]


def test_family_speed_is_compared_with_drive_drills(spark):
    rows = track(20) + track(20, y=lambda i: 0.6 * i, drill="D4") + track(20, player="200", drill="Team")
    rows += track(20, player="200", drill="Team 9")
    labels = tuple(x for family in DRILL_FAMILIES.values() for x in family)
    found = reports.drill_family_speed(routes.route_metrics(
        spark.createDataFrame(rows, TRACKING_FRAMES), DEFAULT_THRESHOLDS.with_(drills=labels)))
    got = {(r.gsis_id, r.drill_family): (r.routes, r.speed_vs_drive and round(r.speed_vs_drive, 9)) for r in found.collect()}
    assert got == {("100", "Drive"): (1, 0), ("100", "D"): (1, 1), ("200", "Team"): (1, None)}


def test_tracker_bias_counts_each_player_once(spark):
    def told(player, n, off):
        return [(*row[:8], 5.0 + off) for row in track(n, player=player)]

    rows = told("1", 20, 0.0) + told("2", 30, 0.0) + told("3", 40, 3.0)
    found = {r.gsis_id: r for r in reports.tracker_speed_check(annotated(spark, rows)).collect()}
    assert [round(found[p].bias, 6) for p in "123"] == [0, 0, 3]
    assert math.isclose(found["3"].bias_z, 2 / math.sqrt(3), rel_tol=1e-6)
    assert math.isclose(found["3"].rmse, 3, rel_tol=1e-6)


def test_separation_is_to_the_nearest_other_defender(spark):
    sheets = spark.createDataFrame([(1, "A", "WR"), (1, "A", "DC"), (2, "B", "DS"), (2, "B", "DS"), (3, "C", "IB")],
                                   schemas.POSITION_SHEETS)
    rows = track(20, player="1") + track(20, player="2", x=lambda i: 3.0, t=lambda i: 0.05 + 0.1 * i)
    rows += track(20, player="3", x=lambda i: 1.0, t=lambda i: 60 + 0.1 * i)
    frames = annotated(spark, rows)
    found = {r.gsis_id: r for r in coverage.receiver_separation(routes.route_frames(frames), frames, sheets).collect()}
    assert set(found) == {"1"}
    assert (found["1"].frames, found["1"].covered_frames, found["1"].min_separation) == (16, 16, 3.0)
    assert found["1"].end_separation == 3.0


def test_separations_are_found_in_as_many_tasks_as_asked(spark):
    sheets = spark.createDataFrame([(1, "A", "WR"), (2, "B", "DS")], schemas.POSITION_SHEETS)
    frames = annotated(spark, track(40, player="1") + track(40, player="2", x=lambda i: 0.1 * i))
    kept = routes.route_frames(frames)
    found = coverage.receiver_separation(kept, frames, sheets, tasks=13)
    assert found.rdd.getNumPartitions() == 13
    assert found.collect() == coverage.receiver_separation(kept, frames, sheets).collect() != []


@pytest.mark.parametrize(("pause", "expected"), [(0.1, [(1, [90])]), (2.0, [(1, []), (2, [])])])
def test_turns_do_not_reach_over_a_pause(spark, pause, expected):
    along = [(0.1 * i, float(i), 0.0) for i in range(12)] + [(1.1 + pause + 0.1 * i, 11.0, float(i)) for i in range(12)]
    frames = spark.createDataFrame([("S", "1", "Drive 1", *row) for row in along],
                                   "session_id string, gsis_id string, drill_type string, at double, x_s double, y_s double")
    found = shapes.path_shapes(frames.selectExpr("*", "timestamp_micros(cast(round(at * 1e6) as long)) ts"))
    assert sorted((r.path, r.turns) for r in found.collect()) == expected


def test_frames_are_sorted_once_to_find_shapes(spark):
    frames = spark.createDataFrame([("S", "1", "Drive 1", 1, 0.0, 0.0)], "session_id string, gsis_id string, "
                                   "drill_type string, at long, x_s double, y_s double")
    found = shapes.path_shapes(frames.selectExpr("*", "timestamp_micros(at) ts"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_shapes_start_with_a_positive_turn(spark):
    def bent(i):  # ten steps along x, then along -y
        return (0.5 * min(i, 15), -0.5 * max(0, i - 15))

    rows = [("S", p, "Drive 1", k, i * 0.1, *xy(i)) for p, k, xy in
            [("1", 1, bent), ("2", 1, lambda i: (0.0, 0.5 * i))] for i in range(30)]
    frames = spark.createDataFrame(rows, "session_id string, gsis_id string, drill_type string, route_id long, "
                                         "at double, x_s double, y_s double").selectExpr("*", "timestamp_micros(cast(round(at * 1e6) as long)) ts")
    listed = spark.createDataFrame([("1", "WR"), ("2", "WR"), ("2", "RB")], "gsis_id string, position_group string")
    found = sorted((r.position_group, r["shape"], r.turns, r.paths, r.share)
                   for r in shapes.route_shape_clusters(frames, listed).collect())
    assert found == [("RB", "straight", 0, 1, 1.0), ("WR", "90", 1, 1, 0.5), ("WR", "straight", 0, 1, 0.5)]


def test_composite_score_ranks_drafted_players(spark):
    scores = spark.createDataFrame(
        [(1, "A", "WR", 2.0, -8.0), (2, "B", "WR", 1.0, 1.0), (3, "C", "WR", 1.0, None), (4, "D", "QB", 0.0, 0.0)],
        schemas.SCORE_SHEET)
    people = prospects(spark, [(1, "WR", 2024, 1, 5, 30), (2, "WR", 2024, 2, 40, 20), (3, "WR", 2024, None, None, 10),
                               (4, "WR", 2024, None, None, 5)])
    found = {(r.score, r.position_group): r for r in validation.composite_score_validation(scores, people).collect()}
    speed, weighted = found["speed", "ALL"], found["weighted", "ALL"]
    assert (speed.players, speed.drafted, speed.drafted_above_undrafted) == (4, 2, 0.875)
    assert (weighted.players, weighted.drafted_above_undrafted) == (3, 0.5)
    assert math.isclose(speed.corr_pick, -1)


def test_outlook_learns_from_earlier_classes_only(spark):
    seasons = {2020: range(1, 9), 2022: range(11, 19), 2023: range(21, 29)}
    speeds = {i: i % 10 for ids in seasons.values() for i in ids}

    def likely(last_class_drafted):
        rows = [(i, "WR", s, 1 if (i % 10 > 4 if s < 2023 else last_class_drafted) else None, None, 0)
                for s, ids in seasons.items() for i in ids]
        return {r.gsis_id: r for r in outlook.draft_outlook(profiles(spark, speeds), prospects(spark, rows)).collect()}

    found, other = likely(True), likely(False)
    assert found["1"].drafted_probability is None and found["1"].training_players == 0
    assert found["21"].training_players == 16
    assert found["21"].drafted_probability < 0.3 < 0.7 < found["28"].drafted_probability
    assert all(found[i].drafted_probability == other[i].drafted_probability for i in found)


def test_comparables_are_the_nearest_earlier_players(spark):
    people = prospects(spark, [(i, "WR", 2020, None, None, i) for i in range(1, 8)] + [(9, "WR", 2024, 1, 1, 0), (8, "RB", 2020, 1, 1, 0)])
    found = outlook.player_comparables(profiles(spark, {i: i for i in range(1, 8)} | {9: 3, 8: 3}), people)
    rows = sorted((r.rank, r.comparable_id, r.total_snaps) for r in found.collect())
    assert rows == [(1, "3", 3), (2, "2", 2), (3, "4", 4), (4, "1", 1), (5, "5", 5)]


def test_nearest_moves_keep_the_first_of_equal_ones():
    rng = np.random.default_rng(6)
    players, others = (rng.integers(0, 4, (n, 5)).astype(float) for n in (450, 60))
    found = {}
    for i, j, apart in outlook.nearest_moves(players, others):
        found.setdefault(i, []).append((round(apart, 9), j))
    for i, player in enumerate(players):
        assert sorted(found[i]) == sorted((round(math.dist(player, other), 9), j) for j, other in enumerate(others))[:5]


def test_statistics_come_back_from_text_unchanged(spark, scratch):
    odd = ["", "NA", " Al ", "a,b", 'say "x"', '"', "back\\slash\\", "two\nlines", "a\r\nb", "\rc\r", "Zoë", "#x", "\ufeffy"]
    people = prospects(spark, [(i, name, 2024, None, None, 0) for i, name in enumerate(odd)]).withColumn(
        "player_name", validation.F.col("position"))
    sinks.write_roster_csv(people, f"{scratch}/text")
    found = readers.read_statistics_csv(spark, f"{scratch}/text")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, people.collect()), key=str)
    spark.range(1).write.option("header", True).csv(f"{scratch}/other")
    with pytest.raises(readers.MissingColumnsError):
        readers.read_statistics_csv(spark, f"{scratch}/other")
