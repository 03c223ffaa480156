"""Named queries over a tables folder.

Each function takes a ``SparkSession`` and a folder holding the input tables
(``tracking_frames``, ``prospects``, ``position_sheets``, ``score_sheet``,
``practice_sessions``, one Parquet dataset each) and returns a DataFrame.
Jobs with outputs write them under a fresh folder of the session's output
root (see :mod:`fieldpulse.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, DRILL_FAMILIES
from fieldpulse.functions.columns import normalize_player_id, parse_frame_time
from fieldpulse.operators import (adjusted_speed, alignment, coverage, field_map, name_matching, outlook, plays,
                                  route_lines, shapes)
from fieldpulse.operators import frames as FR
from fieldpulse.operators import reports as RE
from fieldpulse.operators import roster as RO
from fieldpulse.operators import routes as RT
from fieldpulse.operators import scoring as SC
from fieldpulse.operators import tiers as TI
from fieldpulse.operators import validation as VA
from fieldpulse.plans import appends, jobs
from fieldpulse.session import checkpoint_reliably, new_output_dir
from fieldpulse.sources import readers, sinks
from fieldpulse.sources.readers import table_path

FRAME_KEY = ("session_id", "gsis_id", "drill_type", "ts")


def _frames(spark, d):
    return readers.scan_tracking(spark, table_path(d, "tracking_frames"))


def _prospects(spark, d):
    return readers.read_prospects(spark, table_path(d, "prospects"))


def _sheets(spark, d):
    return readers.read_position_sheets(spark, table_path(d, "position_sheets"))


def _sessions(spark, d):
    return readers.read_practice_sessions(spark, table_path(d, "practice_sessions"))


def _scores(spark, d):
    return readers.read_score_table(spark, table_path(d, "score_sheet"))


def _drive(spark, d):
    return FR.select_drive_frames(_frames(spark, d))


def _annotated(spark, d, t=DEFAULT_THRESHOLDS):
    return RT.annotate_frames(_frames(spark, d), t)


def _route_metrics(spark, d, t=DEFAULT_THRESHOLDS):
    return RT.route_metrics(_frames(spark, d), t)


def _roster_routes(spark, d):
    return RO.roster_route_metrics(_route_metrics(spark, d), _sheets(spark, d))


def _profiles(spark, d):
    return SC.player_speed_profile(_route_metrics(spark, d))


def _speed_z(spark, d):
    return SC.speed_zscore(_profiles(spark, d), _prospects(spark, d))


def _tiers(spark, d):
    return TI.tier_table(_scores(spark, d))


# --- intake -----------------------------------------------------------------

def frame_intake_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw frame with its status, split into clean and quarantine tables."""
    return jobs.split_intake(spark, table_path(tables_dir, "tracking_frames"),
                             new_output_dir(spark, "frame_intake"))


def parse_frame_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frames(spark, tables_dir).select("session_id", "gsis_id", "drill_type", "ts",
                                             parse_frame_time("ts").alias("ts_parsed"))


def select_drive_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drive(spark, tables_dir)


def normalize_player_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prospects(spark, tables_dir).select(
        "college_gsis_id", normalize_player_id("college_gsis_id").alias("gsis_id"))


def distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.distinct_players(_frames(spark, tables_dir))


def distinct_drills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.distinct_drills(_frames(spark, tables_dir))


def prospects_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_roster(spark, table_path(tables_dir, "prospects"))


def score_sheet_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir)


def position_sheets_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.store_position_sheets(spark, table_path(tables_dir, "position_sheets"),
                                      new_output_dir(spark, "position_sheets"))


def session_frame_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.session_frame_quality(FR.count_copies(_frames(spark, tables_dir)), _annotated(spark, tables_dir))


# --- frames to routes ---------------------------------------------------------

def smooth_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(*FRAME_KEY, "x", "y", "x_s", "y_s")


def frame_kinematics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(
        *FRAME_KEY, "dx", "dy", "dt", "xy_disp", "speed", "heading", "delta_heading",
        "forward_dir", "forward_progress")


def motion_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(
        *FRAME_KEY, "speed", "xy_disp", "heading_ok", "valid_motion")


def route_stop_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(
        *FRAME_KEY, "stop_low_speed", "stop_backward", "stop_gap", "stop_drill", "stop_route")


def frame_route_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(*FRAME_KEY, "valid_motion", "route_start", "route_id")


def route_acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).select(*FRAME_KEY, "route_id", "speed", "accel")


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_summary(_annotated(spark, tables_dir))


def good_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.good_routes(RT.route_summary(_annotated(spark, tables_dir)))


def route_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_frames(_annotated(spark, tables_dir)).select(
        "session_id", "gsis_id", "drill_type", "route_id", "ts", "x_s", "y_s", "dt", "xy_disp", "speed", "accel")


def route_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_metrics(spark, tables_dir).select(*RT.ROUTE_KEY, "avg_speed", "p75_speed", "max_speed")


def route_accel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_metrics(spark, tables_dir).select(*RT.ROUTE_KEY, "p95_accel", "max_accel")


def route_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_metrics(spark, tables_dir).select(
        *RT.ROUTE_KEY, "total_disp", "net_disp", "extraneous_dist", "waste_ratio")


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_metrics(spark, tables_dir)


def wrapped_heading_route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_metrics(spark, tables_dir, DEFAULT_THRESHOLDS.with_(wrap_heading=True))


def route_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_path(RT.route_frames(_annotated(spark, tables_dir)))


# --- roster -------------------------------------------------------------------

def position_group_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.position_group_map(_prospects(spark, tables_dir))


def tracked_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.tracked_prospects(_prospects(spark, tables_dir), _frames(spark, tables_dir))


def untracked_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.untracked_prospects(_prospects(spark, tables_dir), _frames(spark, tables_dir))


def tracked_position_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.tracked_position_sheets(_sheets(spark, tables_dir), _frames(spark, tables_dir))


def sheet_prospect_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.sheet_prospect_mismatches(_sheets(spark, tables_dir), _prospects(spark, tables_dir))


def route_metrics_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.attach_player_name(_route_metrics(spark, tables_dir), _prospects(spark, tables_dir))


def roster_route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: named route metrics per sheet group, exported one folder per group."""
    return jobs.export_roster_routes(spark, table_path(tables_dir, "tracking_frames"),
                                     table_path(tables_dir, "position_sheets"),
                                     new_output_dir(spark, "roster_routes"))


def session_route_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every session into a fresh accumulated route table; returns the table."""
    return appends.load_sessions(spark, table_path(tables_dir, "tracking_frames"),
                                 table_path(tables_dir, "position_sheets"),
                                 new_output_dir(spark, "route_table"))


# --- scoring ------------------------------------------------------------------

def player_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profiles(spark, tables_dir)


def speed_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _speed_z(spark, tables_dir)


def production_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.production_zscore(_prospects(spark, tables_dir))


def full_roster_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    prospects = _prospects(spark, tables_dir)
    return SC.full_roster_scores(_speed_z(spark, tables_dir), SC.production_zscore(prospects), prospects)


def tracking_to_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tracking_to_tiers(spark, table_path(tables_dir, "tracking_frames"),
                                  table_path(tables_dir, "prospects"),
                                  new_output_dir(spark, "tracking_to_tiers"))


# --- tiers --------------------------------------------------------------------

def projection_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = readers.read_score_sheet(spark, table_path(tables_dir, "score_sheet")).distinct()
    return TI.with_projection_score(sheet, speed="avg_speed_z", production="avg_production_z")


def _ranked(spark, d):
    return TI.position_percent_rank(TI.with_projection_score(_scores(spark, d)))


def position_percent_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(spark, tables_dir).select("gsis_id", "position", "score", "pct_rank")


def projection_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.with_tiers(_ranked(spark, tables_dir)).select("gsis_id", "position", "pct_rank", "projection_pct")


def forecast_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.with_tiers(_ranked(spark, tables_dir)).select(
        "gsis_id", "position", "projection_pct", "forecast_tier")


def tier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.build_tier_table(spark, _scores(spark, tables_dir), new_output_dir(spark, "tier_table"))


def tier_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "tier_export")
    sinks.write_tiers_csv(_tiers(spark, tables_dir), out)
    return sinks.read_tiers_csv(spark, out)


def speed_production_quadrant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.speed_production_quadrant(_tiers(spark, tables_dir))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.scatter_points(_tiers(spark, tables_dir))


def tier_counts_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.tier_counts_by_position(_tiers(spark, tables_dir))


# --- validation -----------------------------------------------------------------

def draft_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VA.draft_validation(_tiers(spark, tables_dir), _prospects(spark, tables_dir))


def score_outcome_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VA.score_outcome_correlation(_tiers(spark, tables_dir), _prospects(spark, tables_dir))


def draft_round_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VA.draft_round_speed(_speed_z(spark, tables_dir), _prospects(spark, tables_dir))


# --- reports --------------------------------------------------------------------

def player_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.player_session_summary(_annotated(spark, tables_dir))


def drill_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.drill_route_summary(_route_metrics(spark, tables_dir))


def top_routes_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.top_routes_per_position(_roster_routes(spark, tables_dir))


def fastest_players_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.fastest_players_per_position(_profiles(spark, tables_dir), _prospects(spark, tables_dir))


def position_waste_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.position_waste_distribution(checkpoint_reliably(_roster_routes(spark, tables_dir)))


def season_position_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = RO.attach_player_name(_route_metrics(spark, tables_dir), _prospects(spark, tables_dir))
    return RE.season_position_speed(named, _sessions(spark, tables_dir))


def route_threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.route_threshold_sensitivity(RT.route_summary(_annotated(spark, tables_dir)))


def session_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.session_participation(_sessions(spark, tables_dir), _frames(spark, tables_dir),
                                    _route_metrics(spark, tables_dir))


def approx_route_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.approx_route_speed_quantiles(RT.route_frames(_annotated(spark, tables_dir)), _sheets(spark, tables_dir))


def approx_tracked_player_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.approx_tracked_player_count(_frames(spark, tables_dir))


def route_order_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean route speed by a route's order in the player's practice, per sheet group."""
    routes = RT.retained_route_measures(_annotated(spark, tables_dir))
    return RE.route_order_fatigue(RO.attach_player_name(routes, _prospects(spark, tables_dir)))


def drill_direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drill and player, the shares of steps toward +y and toward -y."""
    return RE.drill_direction_balance(_annotated(spark, tables_dir))


def tier_weight_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast tier of every score-sheet player under several speed/production weight pairs."""
    return TI.tier_weight_stability(_scores(spark, tables_dir))


def route_recovery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds of rest before each retained route, next to that route's speed."""
    return RE.route_recovery_time(RT.retained_route_measures(_annotated(spark, tables_dir)))


def drill_speed_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's percentile of mean route speed within each drill."""
    return RE.drill_speed_ranking(_route_metrics(spark, tables_dir))


def session_speed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's mean route speed per practice in date order, and its change from the previous one."""
    return RE.session_speed_trend(_route_metrics(spark, tables_dir), _sessions(spark, tables_dir))


def acceleration_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and practice, runs of strong acceleration inside retained routes."""
    return RE.acceleration_bursts(RT.route_frames(_annotated(spark, tables_dir)))


def drill_family_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's route speed in the three drill families, next to that in the drive drills."""
    labels = tuple(label for family in DRILL_FAMILIES.values() for label in family)
    return RE.drill_family_speed(_route_metrics(spark, tables_dir, DEFAULT_THRESHOLDS.with_(drills=labels)))


def tracker_speed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trackers whose own speed disagrees with the speed derived from positions."""
    return RE.tracker_speed_check(_annotated(spark, tables_dir))


def route_retention_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why every candidate route is kept or dropped, with at most 20 yards of extraneous distance."""
    return RT.route_retention_audit(_annotated(spark, tables_dir), max_extraneous=20)


def receiver_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the nearest defender was from each receiver during and at the end of every route."""
    annotated = _annotated(spark, tables_dir)
    tasks = FR.task_count(_frames(spark, tables_dir))
    return coverage.receiver_separation(RT.route_frames(annotated), annotated, _sheets(spark, tables_dir), tasks)


def route_shape_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which paths each position group ran, told by their turns."""
    return shapes.route_shape_clusters(RT.route_frames(_annotated(spark, tables_dir)),
                                       RO.sheet_players(_sheets(spark, tables_dir)))


def _grouped(spark, d, rows):
    """Rows of players whose prospect has a sheet group, with that ``position_group``."""
    return SC.grouped_profiles(rows, _prospects(spark, d))


def sheet_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest prospect, by name, for each sheet line whose player id is missing or unknown."""
    return name_matching.sheet_name_matches(_sheets(spark, tables_dir), _prospects(spark, tables_dir))


def drill_adjusted_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's route speed with the drills' own influence removed."""
    return adjusted_speed.drill_adjusted_speed(_route_metrics(spark, tables_dir))


def shrunken_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's typical route speed, pulled toward the position group where few routes back it."""
    return adjusted_speed.shrunken_speed_profile(_grouped(spark, tables_dir, _route_metrics(spark, tables_dir)))


def draft_survival_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each forecast tier still available after every pick that took one of its players."""
    return VA.draft_survival_by_tier(_tiers(spark, tables_dir), _prospects(spark, tables_dir))


def correlation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the speed score goes with draft position and rookie snaps, with 95% intervals."""
    return VA.correlation_intervals(_tiers(spark, tables_dir), _prospects(spark, tables_dir))


def field_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where on the field each position group ran and how fast, at six zoom levels."""
    tasks = FR.task_count(_frames(spark, tables_dir))
    cells = field_map.player_cells(RT.route_frames(_annotated(spark, tables_dir)), tasks)
    return field_map.field_occupancy(_grouped(spark, tables_dir, cells))


def speed_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route cut into phases of steady speed."""
    return route_lines.speed_change_points(RT.route_frames(_annotated(spark, tables_dir)))


def route_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few points needed to draw every route's path faithfully."""
    return route_lines.route_outline(route_path(spark, tables_dir))


def route_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most alike routes of other players of the position group for every route."""
    frames = RT.route_frames(_annotated(spark, tables_dir))
    return alignment.route_alignment(frames, _grouped(spark, tables_dir, frames.select("gsis_id").distinct()))


def practice_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which routes were run together as one play, and when each play began and ended."""
    return plays.practice_plays(RT.retained_route_measures(_annotated(spark, tables_dir)))


# --- outlook --------------------------------------------------------------------

def composite_score_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the weighted score or speed alone better matches draft results and early playing time."""
    return VA.composite_score_validation(full_roster_scores(spark, tables_dir), _prospects(spark, tables_dir))


def draft_outlook_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each tracked prospect is to be drafted, learned from earlier classes.

    Writes each class's mean log loss, beside that of a constant guess, under the output root.
    """
    found = checkpoint_reliably(outlook.draft_outlook(_profiles(spark, tables_dir), _prospects(spark, tables_dir)))
    sinks.write_csv(outlook.outlook_log_loss(found), new_output_dir(spark, "draft_outlook_log_loss"))
    return found.drop("drafted_share")


def player_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earlier prospects who moved most like each tracked one, and what became of them."""
    return outlook.player_comparables(_profiles(spark, tables_dir), _prospects(spark, tables_dir))


def position_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every tracked prospect moves from each position group, the most alike group first."""
    return outlook.position_fit(_profiles(spark, tables_dir), _prospects(spark, tables_dir))


def rookie_stats_text_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the prospects as delimited text and reads them back unchanged."""
    out = new_output_dir(spark, "rookie_stats_text")
    sinks.write_roster_csv(_prospects(spark, tables_dir), out)
    return readers.read_statistics_csv(spark, out)


# --- streaming ------------------------------------------------------------------

def streaming_frame_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fieldpulse.streaming import frame_quality

    return frame_quality.run_to_completion(spark, table_path(tables_dir, "tracking_frames"),
                                           new_output_dir(spark, "stream_frame_quality"))


def streaming_route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fieldpulse.streaming import route_metrics as stream_routes

    return stream_routes.run_to_completion(spark, table_path(tables_dir, "tracking_frames"),
                                           new_output_dir(spark, "stream_route_metrics"))
