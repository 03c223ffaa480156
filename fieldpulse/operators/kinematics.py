"""Smoothing and kinematics of drive frames.

Frames are ordered within a drill group ``(session_id, gsis_id, drill_type)``
by ``ts``, then ``x``, ``y`` and ``s`` with NULLs last. Every window here partitions
by that group; a caller that first hash-partitions by ``(session_id,
gsis_id)`` satisfies all of them, and the later per-player windows, with one
exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, RouteThresholds
from fieldpulse.functions.columns import median_of_three, sign_of_median, wrapped_angle_change

PLAYER_KEY = ("session_id", "gsis_id")
DRILL_KEY = ("session_id", "gsis_id", "drill_type")


def frame_order() -> list[Column]:
    return [F.col("ts").asc(), *(F.col(c).asc_nulls_last() for c in ("x", "y", "s"))]


def drill_window(keys=DRILL_KEY):
    """Ordered window over one drill group (or over a slice of one, when ``keys`` name a chunk)."""
    return Window.partitionBy(*keys).orderBy(*frame_order())


def player_window():
    """Ordered window over a player's session: drill label as text, then time."""
    return Window.partitionBy(*PLAYER_KEY).orderBy(F.col("drill_type").asc(), *frame_order())


def order_frames(frames: DataFrame) -> DataFrame:
    """Adds ``frame_no``: each frame's position in its player's session, drill label as text then time.

    A numbering window per player session, not a global sort.
    """
    return frames.withColumn("frame_no", F.row_number().over(player_window()).cast("long"))


def smooth_positions(frames: DataFrame, keys=DRILL_KEY) -> DataFrame:
    """Adds ``x_s, y_s``: centred three-frame median; NULL at the drill's edges and beside a NULL."""
    w = drill_window(keys)
    out = frames
    for c in ("x", "y"):
        out = out.withColumn(f"{c}_s", median_of_three(F.lag(c).over(w), F.col(c), F.lead(c).over(w)))
    return out


def frame_deltas(smoothed: DataFrame, keys=DRILL_KEY) -> DataFrame:
    """Adds ``dx, dy`` (change in smoothed position), ``dt`` (seconds), ``xy_disp`` and ``speed``.

    ``dt`` is the exact microsecond difference over a million; ``speed`` is
    NULL when ``dt`` is 0.
    """
    w = drill_window(keys)
    micros = F.unix_micros(F.col("ts"))
    return (smoothed
            .withColumn("dx", F.col("x_s") - F.lag("x_s").over(w))
            .withColumn("dy", F.col("y_s") - F.lag("y_s").over(w))
            .withColumn("dt", (micros - F.lag(micros).over(w)) / F.lit(1e6))
            .withColumn("xy_disp", F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")))
            .withColumn("speed", F.try_divide(F.col("xy_disp"), F.col("dt"))))


def heading_change(deltas: DataFrame, thresholds: RouteThresholds = DEFAULT_THRESHOLDS, keys=DRILL_KEY) -> DataFrame:
    """Adds ``heading = atan2(dy, dx)`` and its absolute change ``delta_heading``.

    The change is not wrapped at ±π unless ``thresholds.wrap_heading`` is set.
    """
    w = drill_window(keys)
    out = deltas.withColumn("heading", F.atan2(F.col("dy"), F.col("dx")))
    d = F.abs(F.col("heading") - F.lag("heading").over(w))
    if thresholds.wrap_heading:
        d = wrapped_angle_change(d)
    return out.withColumn("delta_heading", d)


def dy_sign_parts(dy=None) -> dict:
    """Aggregates whose values give the sign of the median ``dy`` (see :func:`sign_of_median`)."""
    dy = F.col("dy") if dy is None else dy
    return {
        "_neg": F.count_if(dy < 0),
        "_zero": F.count_if(dy == 0),
        "_pos": F.count_if(dy > 0),
        "_max_neg": F.max(F.when(dy < 0, dy)),
        "_min_pos": F.min(F.when(dy > 0, dy)),
    }


def forward_progress(deltas: DataFrame) -> DataFrame:
    """Adds ``forward_dir`` (sign of the drill's median ``dy``) and ``forward_progress = dy × forward_dir``.

    The sign of the median comes from counts of negative, zero and positive
    steps plus the largest negative and smallest positive step, so no
    group's values are buffered for sorting.
    """
    g = Window.partitionBy(*DRILL_KEY)
    parts = {name: agg.over(g) for name, agg in dy_sign_parts().items()}
    fd = sign_of_median(*(F.col(c) for c in parts))
    return (deltas.withColumns(parts)
            .withColumn("forward_dir", fd)
            .withColumn("forward_progress", F.col("dy") * F.col("forward_dir"))
            .drop(*parts))


def frame_kinematics(drive_frames: DataFrame, thresholds: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Drive frames -> smoothed positions and step kinematics, one row per frame."""
    return forward_progress(heading_change(frame_deltas(smooth_positions(drive_frames)), thresholds))
