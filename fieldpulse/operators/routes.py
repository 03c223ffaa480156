"""Candidate routes, retention and route measures.

Route measures are aggregated once per candidate route and filtered
afterwards (a HAVING), so the retained routes' frames are never joined back
to compute them: a retained route keeps all of its candidate frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, RouteThresholds
from fieldpulse.operators.frames import player_drive_frames
from fieldpulse.operators.kinematics import frame_kinematics
from fieldpulse.operators.segmentation import segment_routes
from fieldpulse.sources.schemas import ROUTE_METRICS_COLUMNS

ROUTE_KEY = ("session_id", "gsis_id", "route_id")
SUMMARY_COLUMNS = ("frames", "valid_speed_frames", "valid_accel_frames", "duration", "total_disp")


def annotate_frames(raw_frames: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Raw frames -> drive frames with smoothing, kinematics, flags, route ids and acceleration.

    One hash exchange on ``(session_id, gsis_id)``, taken before
    de-duplication, feeds the de-duplication and every window of the chain.
    """
    return segment_routes(frame_kinematics(player_drive_frames(raw_frames, t), t), t)


def _retained(frames: Column, speed_frames: Column, duration: Column, total_disp: Column,
              t: RouteThresholds) -> Column:
    return ((frames >= t.min_frames) & (speed_frames >= t.min_speed_frames)
            & (duration >= t.min_duration) & (total_disp >= t.min_total_disp))


def _summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("frames"),
        F.count("speed").alias("valid_speed_frames"),
        F.count("accel").alias("valid_accel_frames"),
        F.coalesce(F.sum("dt"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.sum("xy_disp"), F.lit(0.0)).alias("total_disp"),
    ]


def route_summary(annotated: DataFrame) -> DataFrame:
    """Every candidate route: frame counts, duration and path length, before retention."""
    return (annotated.where(F.col("route_id").isNotNull())
            .groupBy(*ROUTE_KEY).agg(*_summary_aggs()))


def good_routes(summary: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Candidate routes long and large enough to measure; no cap on extraneous distance."""
    return summary.where(_retained(F.col("frames"), F.col("valid_speed_frames"), F.col("duration"),
                                   F.col("total_disp"), t))


def candidate_route_measures(annotated: DataFrame) -> DataFrame:
    """All route measures of every candidate route, in one aggregation.

    The grouping key contains the player key the frames are already
    partitioned by, so this adds no exchange. Exact percentiles buffer one
    route's values, which is bounded by the length of a single run.
    """
    net = F.sqrt((F.col("_x1") - F.col("_x0")) ** 2 + (F.col("_y1") - F.col("_y0")) ** 2)
    return (annotated.where(F.col("route_id").isNotNull())
            .groupBy(*ROUTE_KEY)
            .agg(F.min("drill_type").alias("drill_type"),
                 F.min("ts").alias("start_ts"),
                 F.max("ts").alias("end_ts"),
                 *_summary_aggs(),
                 F.avg("speed").alias("avg_speed"),
                 F.percentile("speed", 0.75).alias("p75_speed"),
                 F.max("speed").alias("max_speed"),
                 F.percentile("accel", 0.95).alias("p95_accel"),
                 F.max("accel").alias("max_accel"),
                 F.min_by("x_s", "ts").alias("_x0"), F.max_by("x_s", "ts").alias("_x1"),
                 F.min_by("y_s", "ts").alias("_y0"), F.max_by("y_s", "ts").alias("_y1"))
            .withColumn("net_disp", net)
            .withColumn("extraneous_dist", F.col("total_disp") - F.col("net_disp"))
            .withColumn("waste_ratio", F.try_divide(F.col("extraneous_dist"), F.col("net_disp")))
            .drop("_x0", "_x1", "_y0", "_y1"))


def retained_route_measures(annotated: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Every measure of each retained route, with ``start_ts`` and ``end_ts``, its first and last frame times."""
    measures = candidate_route_measures(annotated)
    return measures.where(_retained(F.col("frames"), F.col("valid_speed_frames"), F.col("duration"),
                                    F.col("total_disp"), t))


def route_metrics_from_annotated(annotated: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return retained_route_measures(annotated, t).select(*ROUTE_METRICS_COLUMNS)


def route_metrics(raw_frames: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Raw frames -> one row of speed, acceleration and efficiency measures per retained route."""
    return route_metrics_from_annotated(annotate_frames(raw_frames, t), t)


def route_retention_audit(annotated: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS,
                          max_extraneous: float | None = None) -> DataFrame:
    """Every candidate route with the reasons that speak against keeping it, and whether it is kept.

    ``max_extraneous`` caps the distance run beyond the straight line, in yards; without it
    there is no cap, and the kept routes are those of :func:`good_routes`.
    """
    wasteful = F.lit(False) if max_extraneous is None else F.coalesce(
        F.col("extraneous_dist") > max_extraneous, F.lit(False))
    reasons = {
        "few_frames": (F.col("frames") < t.min_frames) | (F.col("valid_speed_frames") < t.min_speed_frames),
        "brief": F.col("duration") < t.min_duration,
        "short_path": F.col("total_disp") < t.min_total_disp,
        "wasteful": wasteful,
    }
    return (candidate_route_measures(annotated)
            .select(*ROUTE_KEY, "frames", "duration", "total_disp", "extraneous_dist",
                    *(reason.alias(name) for name, reason in reasons.items()))
            .withColumn("kept", ~(F.col("few_frames") | F.col("brief") | F.col("short_path") | F.col("wasteful"))))


def player_route_metrics(raw_frames: DataFrame, player: str, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Route metrics of one player; the player filter reaches the Parquet scan."""
    return route_metrics(raw_frames.where(F.col("gsis_id") == player), t)


def route_frames(annotated: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Frames of retained routes only.

    The retention test is evaluated as window aggregates over each route,
    which the player partitioning already satisfies: no join back and no
    second pass over the frames.
    """
    r = Window.partitionBy(*ROUTE_KEY)
    keep = _retained(F.count(F.lit(1)).over(r), F.count("speed").over(r),
                     F.coalesce(F.sum("dt").over(r), F.lit(0.0)),
                     F.coalesce(F.sum("xy_disp").over(r), F.lit(0.0)), t)
    return (annotated.where(F.col("route_id").isNotNull())
            .withColumn("_keep", keep).where("_keep").drop("_keep"))


def route_path(frames_of_routes: DataFrame) -> DataFrame:
    """Ordered smoothed points of each retained route: ``across = y_s``, ``along = x_s``."""
    w = Window.partitionBy(*ROUTE_KEY).orderBy("ts")
    return frames_of_routes.select(
        *ROUTE_KEY,
        F.row_number().over(w).cast("long").alias("point_no"),
        F.col("y_s").alias("across"),
        F.col("x_s").alias("along"),
    )
