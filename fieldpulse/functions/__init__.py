"""Column-level functions (``Column -> Column``), all built from Spark's own expressions."""

from fieldpulse.functions.columns import (
    forecast_tier,
    match_drill_family,
    median_of_three,
    normalize_player_id,
    parse_frame_time,
    position_group,
    projection_pct,
    projection_score,
    quadrant,
    sign_of_median,
    wrapped_angle_change,
)

__all__ = [
    "forecast_tier",
    "match_drill_family",
    "median_of_three",
    "normalize_player_id",
    "parse_frame_time",
    "position_group",
    "projection_pct",
    "projection_score",
    "quadrant",
    "sign_of_median",
    "wrapped_angle_change",
]
