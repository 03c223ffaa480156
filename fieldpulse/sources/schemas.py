"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACKING_FRAMES = _struct(
    ("session_id", S), ("gsis_id", S), ("drill_type", S), ("ts", S),
    ("x", D), ("y", D), ("z", D), ("a", D), ("s", D),
)
TRACKING_REQUIRED = ("session_id", "gsis_id", "drill_type", "ts", "x", "y")
FRAME_COLUMNS = tuple(f.name for f in TRACKING_FRAMES.fields)

PROSPECTS = _struct(
    ("college_gsis_id", L), ("rookie_season", I), ("player_name", S), ("position", S), ("draft_season", I),
    ("draft_round", I), ("draft_overall_selection", I), ("scrambles", I), ("qb_pressures", I),
    ("qb_pressure_to_sack_rate", D), ("inside_runs", I), ("outside_runs", I), ("change_of_direction_runs", I),
    ("designed_qb_runs", I), ("man_coverage_targets", I), ("zone_coverage_targets", I),
    ("pressures_allowed", I), ("pressures", I), ("pressure_rate", D), ("run_defense_tackles", I),
    ("primary_in_coverage_total", I), ("man_coverage_responsibility_total", I),
    ("primary_in_coverage_yards_allowed", I), ("total_snaps", I), ("passing_attempts", I),
    ("passing_dropbacks", I), ("passing_completions", I), ("passing_completion_percentage", D),
    ("passing_yards", I), ("passing_touchdowns", I), ("passing_sacks", I), ("passing_interceptions", I),
    ("rushing_attempts", I), ("rushing_yards", I), ("rushing_touchdowns", I), ("receiving_targets", I),
    ("receiving_receptions", I), ("receiving_yards", I), ("receiving_yards_per_route_run", D),
    ("receiving_touchdowns", I), ("receiving_yards_after_catch", I), ("defense_interceptions", I),
    ("defense_pass_breakups", I),
)
PROSPECTS_REQUIRED = ("college_gsis_id", "player_name", "position")

POSITION_SHEETS = _struct(("college_gsis_id", L), ("player_name", S), ("position_group", S))
POSITION_SHEETS_REQUIRED = ("college_gsis_id", "player_name", "position_group")

SCORE_SHEET = _struct(
    ("gsis_id", L), ("player_name", S), ("position", S),
    ("avg_speed_z", D), ("avg_production_z", D),
)
SCORE_SHEET_REQUIRED = tuple(f.name for f in SCORE_SHEET.fields)

PRACTICE_SESSIONS = _struct(
    ("session_id", S), ("season", I), ("practice_date", T.DateType()), ("practice_name", S),
    ("site", S), ("start_time", T.TimestampType()),
)
PRACTICE_SESSIONS_REQUIRED = ("session_id", "season", "practice_date")

TIER_TABLE = _struct(
    ("gsis_id", L), ("player_name", S), ("position", S), ("speed", D), ("production", D),
    ("projection_pct", D), ("forecast_tier", S),
)

ROUTE_METRICS_COLUMNS = (
    "session_id", "gsis_id", "drill_type", "route_id", "frames", "duration", "avg_speed",
    "p75_speed", "max_speed", "p95_accel", "max_accel", "total_disp", "net_disp",
    "extraneous_dist", "waste_ratio",
)

ROSTER_ROUTE_METRICS = _struct(
    ("session_id", S), ("gsis_id", S), ("drill_type", S), ("route_id", L), ("frames", L),
    ("duration", D), ("avg_speed", D), ("p75_speed", D), ("max_speed", D), ("p95_accel", D),
    ("max_accel", D), ("total_disp", D), ("net_disp", D), ("extraneous_dist", D),
    ("waste_ratio", D), ("player_name", S), ("position_group", S),
)
