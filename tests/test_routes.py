"""Route measures on tracks with known answers, and properties of the route chain."""

import math

import pytest
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS
from fieldpulse.operators import routes as RT
from fieldpulse.operators import segmentation
from fieldpulse.sources.schemas import TRACKING_FRAMES
from trajectories import gap_after, track


def metrics(spark, rows, t=DEFAULT_THRESHOLDS):
    df = spark.createDataFrame(rows, TRACKING_FRAMES)
    return sorted((r.asDict() for r in RT.route_metrics(df, t).collect()),
                  key=lambda r: (r["session_id"], r["gsis_id"], r["route_id"]))


def check(route, **expected):
    for k, v in expected.items():
        assert math.isclose(route[k], v, rel_tol=1e-9, abs_tol=1e-9), (k, route[k], v)


CASES = {
    # name: (rows, [(route_id, frames, duration, avg_speed, p95_accel, max_accel, total_disp, net_disp)])
    "straight": (track(20), [(1, 16, 1.6, 5, 0, 0, 8, 7.5)]),
    "minimum": (track(16), [(1, 12, 1.2, 5, 0, 0, 6, 5.5)]),
    "spike": (track(20, x=lambda i: 50.0 if i == 10 else 0.0), [(1, 16, 1.6, 5, 0, 0, 8, 7.5)]),
    "negative": (track(20, y=lambda i: -0.5 * i), [(1, 16, 1.6, 5, 0, 0, 8, 7.5)]),
    "gap": (track(40, t=gap_after(20, 0.4)),
            [(1, 17, 1.7, 5, 0, 0, 8.5, 8), (2, 19, 2.3, 4.789473684210526, 6, 40, 9.5, 9)]),
    "fragment": (track(30, t=gap_after(8, 0.4)), [(2, 21, 2.5, 4.809523809523809, 2, 40, 10.5, 10)]),
    "null": (track(40, null_x_at={20}), [(1, 16, 1.6, 5, 0, 0, 8, 7.5), (2, 15, 1.5, 5, 0, 0, 7.5, 7)]),
    "repeated time": (track(40, t=lambda i: 0.1 * i - (0.1 if i >= 20 else 0.0)),
                      [(1, 17, 1.7, 5, 0, 0, 8.5, 8), (2, 18, 1.8, 5, 0, 0, 9, 8.5)]),
    "out and back": (track(50, y=lambda i: 0.5 * min(i, 60 - i)), [(1, 27, 2.7, 5, 0, 0, 13.5, 13)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_known_tracks(spark, name):
    rows, expected = CASES[name]
    got = metrics(spark, rows)
    assert len(got) == len(expected), got
    for route, (rid, frames, duration, avg, p95, mx, total, net) in zip(got, expected):
        assert route["route_id"] == rid
        assert route["frames"] == frames
        check(route, duration=duration, avg_speed=avg, p95_accel=p95, max_accel=mx, total_disp=total, net_disp=net)


def test_east_wobble(spark):
    rows = track(20, x=lambda i: 0.5 * i, y=lambda i: ((i // 2) % 2) / 16)
    (route,) = metrics(spark, rows)
    # the expected values are known to four places
    for k, v in dict(avg_speed=5.0195, total_disp=8.0311, net_disp=7.5, p95_accel=0.3891, max_accel=0.3891).items():
        assert abs(route[k] - v) < 5e-5, (k, route[k], v)
    assert route["frames"] == 16


@pytest.mark.parametrize("rows", [
    track(15),                                     # only eleven valid frames
    track(20, y=lambda i: float(i)),               # speed 10 is too fast
    track(20, y=lambda i: 0.25 * i),               # path too short
    track(80, y=lambda i: 0.5 * max(0, i - 59)),   # forward direction is 0
    track(20, x=lambda i: -0.5 * i, y=lambda i: ((i // 2) % 2) / 16),  # heading crosses ±π
], ids=["short", "fast", "slow", "idle", "west"])
def test_no_route(spark, rows):
    assert metrics(spark, rows) == []


def test_west_wobble_keeps_its_route_with_wrapped_heading(spark):
    east = metrics(spark, track(20, x=lambda i: 0.5 * i, y=lambda i: ((i // 2) % 2) / 16),
                   DEFAULT_THRESHOLDS.with_(wrap_heading=True))
    west = metrics(spark, track(20, x=lambda i: -0.5 * i, y=lambda i: ((i // 2) % 2) / 16),
                   DEFAULT_THRESHOLDS.with_(wrap_heading=True))
    assert len(east) == len(west) == 1
    for k in ("frames", "avg_speed", "total_disp", "net_disp", "p95_accel", "waste_ratio"):
        assert math.isclose(east[0][k], west[0][k], rel_tol=1e-9)


def test_drills_are_numbered_as_text(spark):
    rows = track(20, drill="Drive 2") + track(20, drill="Drive 10")
    got = metrics(spark, rows)
    assert [(r["drill_type"], r["route_id"]) for r in got] == [("Drive 10", 1), ("Drive 2", 2)]


def test_players_and_sessions_do_not_mix(spark):
    alone = metrics(spark, track(40, t=gap_after(20, 0.4)))
    batch = metrics(spark, track(40, t=gap_after(20, 0.4)) + track(20, player="200")
                    + track(30, session="S2", t=gap_after(8, 0.4)))
    mine = [r for r in batch if r["gsis_id"] == "100" and r["session_id"] == "S1"]
    assert [(r["route_id"], r["frames"]) for r in mine] == [(r["route_id"], r["frames"]) for r in alone]
    assert {(r["session_id"], r["gsis_id"]) for r in batch} == {("S1", "100"), ("S1", "200"), ("S2", "100")}


def test_resent_and_off_list_frames_change_nothing(spark):
    rows = track(20)
    noisy = rows + rows[3:6] + track(20, drill="drive 1") + track(20, drill="Drive 07")
    assert metrics(spark, noisy) == metrics(spark, rows)


def test_result_independent_of_row_order_and_partitions(spark, data_dir):
    from fieldpulse.sources import scan_tracking

    path = f"{data_dir}/odd/tracking_frames.parquet"
    base = RT.route_metrics(scan_tracking(spark, path))
    shuffled = RT.route_metrics(scan_tracking(spark, path).repartition(13).orderBy(F.rand(7)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_route_laws_on_real_tables(spark, data_dir):
    from fieldpulse.sources import scan_tracking

    df = RT.route_metrics(scan_tracking(spark, f"{data_dir}/sf0.01/tracking_frames.parquet"))
    bad = df.where((F.col("total_disp") < F.col("net_disp") - 1e-9) | (F.col("frames") < 12)
                   | (F.col("max_speed") < F.col("avg_speed") - 1e-9)).count()
    assert bad == 0
    assert df.select("session_id", "gsis_id", "route_id").distinct().count() == df.count()


def test_route_order_follows_the_clock_not_the_drill_label(spark):
    from fieldpulse.operators import reports, roster

    # "Drive 2" is run first; as text "Drive 10" sorts first and takes route id 1
    rows = track(20, drill="Drive 2") + track(30, y=lambda i: 0.3 * i, t=lambda i: 10 + 0.1 * i, drill="Drive 10")
    routes = RT.retained_route_measures(RT.annotate_frames(spark.createDataFrame(rows, TRACKING_FRAMES)))
    assert {r.drill_type: r.route_id for r in routes.collect()} == {"Drive 10": 1, "Drive 2": 2}
    prospects = spark.createDataFrame([(100, "Made Up", "WR")], "college_gsis_id long, player_name string, position string")
    got = {r.route_order: r for r in reports.route_order_fatigue(roster.attach_player_name(routes, prospects)).collect()}
    assert sorted(got) == [1, 2] and all(r.position_group == "WR" and r.routes == 1 for r in got.values())
    check(got[1].asDict(), mean_avg_speed=5.0, mean_relative_speed=1.25)
    check(got[2].asDict(), mean_avg_speed=3.0, mean_relative_speed=0.75)


def test_direction_balance_of_a_drill_run_both_ways(spark):
    from fieldpulse.operators import kinematics, reports
    from fieldpulse.operators.frames import player_drive_frames

    rows = track(20, session="S1") + track(20, session="S2", y=lambda i: -0.5 * i)
    kin = kinematics.frame_kinematics(player_drive_frames(spark.createDataFrame(rows, TRACKING_FRAMES)))
    (r,) = reports.drill_direction_balance(kin).collect()
    # frames 0 and 19 have no smoothed y and frame 1 no earlier one: 17 steps per practice
    assert (r.sessions, r.steps, r.toward_pos_y, r.toward_neg_y) == (2, 34, 17, 17)
    assert (r.sessions_forward_pos, r.sessions_forward_neg, r.pos_share, r.neg_share) == (1, 1, 0.5, 0.5)


def test_recovery_time_between_two_drills(spark):
    from fieldpulse.operators import reports

    # frames 3 to 18 of each track are valid: routes run 0.3-1.8 s and 10.3-11.8 s
    rows = track(20, drill="Drive 2") + track(20, t=lambda i: 10 + 0.1 * i, drill="Drive 3")
    routes = RT.retained_route_measures(RT.annotate_frames(spark.createDataFrame(rows, TRACKING_FRAMES)))
    got = {r.route_order: r for r in reports.route_recovery_time(routes).collect()}
    assert got[1].drill_type == "Drive 2" and got[1].rest_seconds is None
    assert got[2].drill_type == "Drive 3"
    check(got[2].asDict(), rest_seconds=8.5, avg_speed=5.0)


def test_drill_speed_ranking_within_each_drill(spark):
    from fieldpulse.operators import reports

    rows = (track(30, player="1") + track(30, y=lambda i: 0.4 * i, player="2")
            + track(30, y=lambda i: 0.3 * i, player="3") + track(30, player="1", drill="Drive 5"))
    got = {(r.drill_type, r.gsis_id): r for r in
           reports.drill_speed_ranking(RT.route_metrics(spark.createDataFrame(rows, TRACKING_FRAMES))).collect()}
    assert [got[("Drive 1", p)].speed_pct_rank for p in ("3", "2", "1")] == [0.0, 0.5, 1.0]
    # one player in a drill has no rank
    assert got[("Drive 5", "1")].speed_pct_rank is None and got[("Drive 5", "1")].routes == 1


def test_acceleration_bursts_on_a_track_with_a_gap(spark):
    from fieldpulse.operators import reports

    # the known "gap" track: route 1 runs evenly, route 2 accelerates once (peak 40) after the gap
    rows = track(40, t=gap_after(20, 0.4)) + track(20, player="200")
    frames = RT.route_frames(RT.annotate_frames(spark.createDataFrame(rows, TRACKING_FRAMES)))
    got = {r.gsis_id: r for r in reports.acceleration_bursts(frames).collect()}
    assert got["100"].bursts == 1
    check(got["100"].asDict(), max_peak_accel=40.0, mean_peak_accel=40.0)
    assert got["200"].bursts == 0 and got["200"].max_peak_accel is None


def test_session_speed_trend_orders_practices_by_date(spark):
    import datetime

    from fieldpulse.operators import reports

    # made-up route rows: S2 is listed first but practised a day later; S3 is not a known practice
    routes = spark.createDataFrame([("S2", "1", 5.0), ("S2", "1", 7.0), ("S1", "1", 4.0), ("S3", "1", 9.0)],
                                   "session_id string, gsis_id string, avg_speed double")
    day = datetime.date(2024, 1, 1)
    sessions = spark.createDataFrame(
        [("S1", day, datetime.datetime(2024, 1, 1, 9)), ("S2", day + datetime.timedelta(days=1),
                                                          datetime.datetime(2024, 1, 2, 9))],
        "session_id string, practice_date date, start_time timestamp")
    got = [(r.practice_no, r.session_id, r.routes, r.mean_avg_speed, r.change_from_previous)
           for r in reports.session_speed_trend(routes, sessions).orderBy("practice_no").collect()]
    assert got == [(1, "S1", 1, 4.0, None), (2, "S2", 2, 6.0, 2.0)]


@pytest.mark.parametrize("before, expected", [((0.6, 0.4), None), ((0.6, 0.5), False), ((0.7, 0.4), False), ((None, 0.4), False)])
def test_a_missing_speed_stops_nothing_after_a_fast_frame(spark, before, expected):
    rows = [("S", "1", "Drive 1", i, 0.0, 0.0, 0.0, speed, 0.1, 0.1, 1.0) for i, speed in enumerate((*before, None))]
    frames = spark.createDataFrame(rows, "session_id string, gsis_id string, drill_type string, ts long, x double, "
                                         "y double, s double, speed double, dy double, dt double, forward_dir double")
    last = segmentation.flag_stops(frames).orderBy(F.desc("ts")).first()
    assert (last.stop_low_speed, last.stop_route) == (expected, expected)


def test_tasks_of_the_route_chain_grow_with_the_frames(spark, monkeypatch):
    from fieldpulse.operators import frames

    monkeypatch.setattr(frames, "FRAMES_PER_TASK", 100)
    rows = [("S", str(i % 50), "Drive 1", "2024-01-01T10:00:00.000", float(i), 0.0, 0.0, 0.0, 0.0) for i in range(1000)]
    chosen = frames.player_drive_frames(spark.createDataFrame(rows, TRACKING_FRAMES))
    assert chosen.rdd.getNumPartitions() == 12 and chosen.count() == 1000
