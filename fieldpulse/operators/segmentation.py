"""Motion validity, stop flags, route starts, route numbering and acceleration.

A route is an unbroken run of valid motion in a drill, cut where a stop
flag fires. Routes are numbered per ``(session_id, gsis_id)`` over the
player's frames ordered by drill label as text, then time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, RouteThresholds
from fieldpulse.operators.kinematics import DRILL_KEY, drill_window, player_window


def flag_heading(frames: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``heading_ok``: tight turn limit above the split speed, loose at or below; NULL if either input is NULL."""
    speed, dh = F.col("speed"), F.col("delta_heading")
    ok = (F.when(speed > t.heading_speed_split, dh < t.heading_limit_fast)
          .when(speed <= t.heading_speed_split, dh < t.heading_limit_slow))
    return frames.withColumn("heading_ok", ok)


def flag_valid_motion(frames: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``valid_motion``: plausible purposeful running; strict bounds, never NULL."""
    speed, step = F.col("speed"), F.col("xy_disp")
    valid = (speed.isNotNull() & (speed < t.max_speed)
             & (step > t.min_step) & (step < t.max_step)
             & F.col("heading_ok")
             & ((speed > t.slow_speed) | (F.col("forward_progress") > t.min_slow_progress)))
    return flag_heading(frames, t).withColumn("valid_motion", F.coalesce(valid, F.lit(False)))


def flag_stops(frames: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS, keys=DRILL_KEY) -> DataFrame:
    """Adds the four stop flags and their three-valued OR ``stop_route``.

    ``stop_low_speed``: slow now and one frame back, and under the looser
    limit two back. Missing earlier frames and speeds count false, so a NULL
    current speed gives NULL only after two slow frames. ``stop_backward``: a large step against the drill's
    forward direction. ``stop_gap``: a long time step. ``stop_drill``: the
    drill label changed from the previous frame (inside one drill group
    false, NULL on its first frame).
    """
    w = drill_window(keys)
    speed = F.col("speed")
    low = ((speed < t.stop_speed)
           & F.coalesce(F.lag(speed < t.stop_speed, 1).over(w), F.lit(False))
           & F.coalesce(F.lag(speed < t.stop_speed_two_back, 2).over(w), F.lit(False)))
    dy = F.col("dy")
    return (frames
            .withColumn("stop_low_speed", low)
            .withColumn("stop_backward", (F.signum(dy) != F.col("forward_dir")) & (F.abs(dy) > t.backward_step))
            .withColumn("stop_gap", F.col("dt") > t.gap_seconds)
            .withColumn("stop_drill", F.col("drill_type") != F.lag("drill_type").over(w))
            .withColumn("stop_route", F.col("stop_low_speed") | F.col("stop_backward")
                        | F.col("stop_gap") | F.col("stop_drill")))


def mark_route_starts(frames: DataFrame, keys=DRILL_KEY) -> DataFrame:
    """``route_start``: a valid frame that has a stop flag (NULL read as true) or follows a non-valid frame.

    A drill group's first frame has no previous frame, which counts as not valid.
    Also adds ``accel``: speed change over ``dt`` from the previous frame of the
    same route (a valid frame that is not a start), NULL elsewhere.
    """
    w = drill_window(keys)
    v = F.col("valid_motion")
    prev_v = F.coalesce(F.lag(v).over(w), F.lit(False))
    start = v & (F.coalesce(F.col("stop_route"), F.lit(True)) | ~prev_v)
    accel = F.when(v & ~start, F.try_divide(F.col("speed") - F.lag("speed").over(w), F.col("dt")))
    return frames.withColumn("route_start", start).withColumn("accel", accel)


def assign_route_ids(frames: DataFrame) -> DataFrame:
    """``route_id``: running count of starts over the player's session, on valid frames only."""
    running = F.sum(F.col("route_start").cast("long")).over(
        player_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return frames.withColumn("route_id", F.when(F.col("valid_motion"), running))


def segment_routes(kinematics: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Kinematics -> validity, stop flags, starts, route ids and acceleration."""
    return assign_route_ids(mark_route_starts(flag_stops(flag_valid_motion(kinematics, t), t)))
