"""Plain SQL (DuckDB dialect) stating what each named query in :mod:`catalog` returns.

Each ``<QUERY>_SQL`` constant is written independently of the Spark
operators, over views named after the input tables; the tests run it with
DuckDB and compare the query's rows with its rows. Approximate queries have
no statement: their results are checked against bounds.
"""

from __future__ import annotations

import math
import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_CHAIN_PATH = os.path.join(os.path.dirname(_HERE), "operators", "frame_chain.sql")

DRIVE_LIST = ", ".join(f"'Drive {i}'" for i in range(1, 14))


def frame_chain(wrap_heading: bool = False) -> str:
    with open(_CHAIN_PATH) as f:
        chain = f.read()
    if wrap_heading:
        d = "abs(heading - lag(heading) OVER w)"
        chain = chain.replace(f"{d} AS delta_heading", f"least({d}, {2 * math.pi!r} - {d}) AS delta_heading")
    return chain


ROUTE_COLS = ("session_id, gsis_id, drill_type, route_id, frames, duration, avg_speed, p75_speed, max_speed, "
              "p95_accel, max_accel, total_disp, net_disp, extraneous_dist, waste_ratio")

# one row per frame of a retained route (the retention test over the candidate table)
ROUTE_FRAMES_CTE = """,
route_frames AS (
    SELECT a.* FROM annotated a
    JOIN retained r ON a.session_id = r.session_id AND a.gsis_id = r.gsis_id AND a.route_id = r.route_id
)
"""

GROUP_MAP = """CASE WHEN position IN ('OC', 'OG', 'OT') THEN 'OL'
     WHEN position IN ('RB', 'WR', 'TE', 'DT', 'DE', 'IB', 'OB', 'DC', 'DS') THEN position END"""

SHEET_PLAYERS = """sheet_players AS (
    SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, position_group, min(player_name) AS player_name
    FROM position_sheets
    WHERE college_gsis_id IS NOT NULL
      AND position_group IN ('RB', 'WR', 'TE', 'OL', 'DT', 'DE', 'IB', 'OB', 'DC', 'DS')
    GROUP BY 1, 2
)"""

ROSTER_ROUTES = f""",
{SHEET_PLAYERS},
roster_routes AS (
    SELECT m.*, s.player_name, s.position_group
    FROM route_metrics m JOIN sheet_players s ON m.gsis_id = s.gsis_id
)
"""

SCORING = f""",
profiles AS (
    SELECT gsis_id, count(*) AS routes, avg(avg_speed) AS mean_avg_speed, avg(p75_speed) AS mean_p75_speed,
           avg(max_speed) AS mean_max_speed, avg(p95_accel) AS mean_p95_accel, avg(max_accel) AS mean_max_accel
    FROM route_metrics GROUP BY gsis_id
),
grouped AS (
    SELECT p.*, g.position_group FROM profiles p
    JOIN (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, {GROUP_MAP} AS position_group FROM prospects) g
      ON p.gsis_id = g.gsis_id
    WHERE g.position_group IS NOT NULL
),
speed_z AS (
    SELECT gsis_id, position_group,
        CASE WHEN nz > 0 THEN zs / nz END AS speed_z
    FROM (
        SELECT gsis_id, position_group,
            coalesce(z1, 0) + coalesce(z2, 0) + coalesce(z3, 0) + coalesce(z4, 0) + coalesce(z5, 0) AS zs,
            (z1 IS NOT NULL)::INT + (z2 IS NOT NULL)::INT + (z3 IS NOT NULL)::INT
              + (z4 IS NOT NULL)::INT + (z5 IS NOT NULL)::INT AS nz
        FROM (
            SELECT gsis_id, position_group,
                CASE WHEN stddev_samp(mean_avg_speed) OVER g <> 0 THEN (mean_avg_speed - avg(mean_avg_speed) OVER g) / stddev_samp(mean_avg_speed) OVER g END AS z1,
                CASE WHEN stddev_samp(mean_p75_speed) OVER g <> 0 THEN (mean_p75_speed - avg(mean_p75_speed) OVER g) / stddev_samp(mean_p75_speed) OVER g END AS z2,
                CASE WHEN stddev_samp(mean_max_speed) OVER g <> 0 THEN (mean_max_speed - avg(mean_max_speed) OVER g) / stddev_samp(mean_max_speed) OVER g END AS z3,
                CASE WHEN stddev_samp(mean_p95_accel) OVER g <> 0 THEN (mean_p95_accel - avg(mean_p95_accel) OVER g) / stddev_samp(mean_p95_accel) OVER g END AS z4,
                CASE WHEN stddev_samp(mean_max_accel) OVER g <> 0 THEN (mean_max_accel - avg(mean_max_accel) OVER g) / stddev_samp(mean_max_accel) OVER g END AS z5
            FROM grouped
            WINDOW g AS (PARTITION BY position_group)
        )
    )
)
"""

_PRODUCTION_METRICS = {
    "total_snaps": ("RB", "WR", "TE", "OL", "DT", "DE", "IB", "OB", "DC", "DS"),
    "rushing_yards": ("RB",), "rushing_touchdowns": ("RB",),
    "receiving_yards": ("RB", "WR", "TE"),
    "receiving_receptions": ("WR", "TE"), "receiving_touchdowns": ("WR", "TE"),
    "pressures": ("DT", "DE", "IB", "OB"),
    "run_defense_tackles": ("DT", "DE", "IB", "OB", "DC", "DS"),
    "defense_interceptions": ("DC", "DS"), "defense_pass_breakups": ("DC", "DS"),
}


def _production_cte() -> str:
    zs = []
    for m, groups in _PRODUCTION_METRICS.items():
        gl = ", ".join(f"'{g}'" for g in groups)
        v = f"coalesce(CAST({m} AS DOUBLE), 0)"
        zs.append(f"CASE WHEN position_group IN ({gl}) AND stddev_samp({v}) OVER g <> 0 "
                  f"THEN ({v} - avg({v}) OVER g) / stddev_samp({v}) OVER g END AS z_{m}")
    names = [f"z_{m}" for m in _PRODUCTION_METRICS]
    total = " + ".join(f"coalesce({n}, 0)" for n in names)
    count = " + ".join(f"({n} IS NOT NULL)::INT" for n in names)
    return f""",
production_z AS (
    SELECT college_gsis_id, position_group, CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END AS production_z
    FROM (
        SELECT college_gsis_id, position_group, {", ".join(zs)}
        FROM (SELECT *, {GROUP_MAP} AS position_group FROM prospects) p
        WHERE position_group IS NOT NULL
        WINDOW g AS (PARTITION BY position_group)
    )
)
"""


def _tiers_cte(source: str, by: str = "position", score: str = "0.75 * speed + 0.25 * production") -> str:
    """Tier table over ``source`` (columns gsis_id, player_name, position, speed, production), ranked within ``by``."""
    return f""",
scored AS (SELECT *, {score} AS score FROM {source}),
ranked AS (
    SELECT *,
        CASE WHEN score IS NOT NULL AND count(score) OVER (PARTITION BY {by}) > 1
             THEN CAST(rank() OVER (PARTITION BY {by}, score IS NULL ORDER BY score) - 1 AS DOUBLE)
                  / (count(score) OVER (PARTITION BY {by}) - 1) END AS pct_rank
    FROM scored
),
pct AS (
    SELECT *,
        CASE WHEN pct_rank IS NULL THEN NULL
             WHEN abs(pct_rank - floor(pct_rank * 100) / 100) < abs(ceil(pct_rank * 100) / 100 - pct_rank)
                  THEN floor(pct_rank * 100)
             WHEN abs(ceil(pct_rank * 100) / 100 - pct_rank) < abs(pct_rank - floor(pct_rank * 100) / 100)
                  THEN ceil(pct_rank * 100)
             WHEN floor(pct_rank * 100) % 2 = 0 THEN floor(pct_rank * 100)
             ELSE ceil(pct_rank * 100) END AS projection_pct
    FROM ranked
),
tiers_full AS (
    SELECT *,
        CASE WHEN projection_pct >= 80 THEN 'Tier 1: Draftable Player + Expected Contributor'
             WHEN projection_pct >= 60 THEN 'Tier 2a: Draftable Player + Needs Development to Consistently Produce'
             WHEN projection_pct >= 40 THEN 'Tier 2b: PFA + Limited Athletic Ceiling'
             WHEN projection_pct >= 20 THEN 'Tier 3: Routine Practice Squad Player'
             ELSE 'Tier 4: Camp Invite/90-Man Roster Player' END AS forecast_tier,
        CASE WHEN speed >= 0 AND production >= 0 THEN 'Q1: Projectable Athleticism / Higher Production'
             WHEN speed >= 0 AND production < 0 THEN 'Q2: Projectable Athleticism / Lower Production'
             WHEN speed < 0 AND production < 0 THEN 'Q3: Non-Projectable Athleticism / Lower Production'
             WHEN speed < 0 AND production >= 0 THEN 'Q4: Non-Projectable Athleticism / Higher Production'
             END AS quadrant
    FROM pct
),
tiers AS (
    SELECT gsis_id, player_name, position, speed, production, projection_pct, forecast_tier FROM tiers_full
)
"""


SHEET_TIERS = ("WITH sheet AS (SELECT DISTINCT gsis_id, player_name, position, avg_speed_z AS speed, "
               "avg_production_z AS production FROM score_sheet)" + _tiers_cte("sheet"))

PARSED_TS = ("TRY_CAST(NULLIF(regexp_extract(ts, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)', 1), '') "
             "AS TIMESTAMP)")

CLASSIFIED = f"""WITH parsed AS (
    SELECT session_id, gsis_id, drill_type, ts, {PARSED_TS} AS ts_parsed, x, y, z, a, s FROM tracking_frames
),
classified AS (
    SELECT *,
        CASE WHEN ts_parsed IS NULL THEN 'bad_time'
             WHEN x IS NULL OR y IS NULL THEN 'no_position'
             WHEN row_number() OVER (PARTITION BY session_id, gsis_id, drill_type, ts, x, y, z, a, s) > 1
                  THEN 'duplicate'
             ELSE 'ok' END AS status
    FROM parsed
)
"""


FRAME_CHAIN = frame_chain()
FRAME_KEY_COLS = "session_id, gsis_id, drill_type, ts"

PARSE_FRAME_TIME_SQL = f"SELECT session_id, gsis_id, drill_type, ts, {PARSED_TS} AS ts_parsed FROM tracking_frames"
FRAME_INTAKE_VALIDATION_SQL = CLASSIFIED + "SELECT * FROM classified"
SELECT_DRIVE_FRAMES_SQL = FRAME_CHAIN + "SELECT session_id, gsis_id, drill_type, ts, x, y, z, a, s FROM drive_ok"
NORMALIZE_PLAYER_ID_SQL = "SELECT college_gsis_id, CAST(college_gsis_id AS VARCHAR) AS gsis_id FROM prospects"
DISTINCT_PLAYERS_SQL = "SELECT DISTINCT gsis_id FROM tracking_frames"
DISTINCT_DRILLS_SQL = ("SELECT drill_type, count(*) AS frames, count(DISTINCT gsis_id) AS players "
                        "FROM tracking_frames GROUP BY drill_type")
SMOOTH_POSITIONS_SQL = FRAME_CHAIN + f"SELECT {FRAME_KEY_COLS}, x, y, x_s, y_s FROM smoothed"
FRAME_KINEMATICS_SQL = FRAME_CHAIN + (f"SELECT {FRAME_KEY_COLS}, dx, dy, dt, xy_disp, speed, heading, delta_heading, forward_dir, "
                                 "forward_progress FROM validity")
MOTION_VALIDITY_SQL = FRAME_CHAIN + f"SELECT {FRAME_KEY_COLS}, speed, xy_disp, heading_ok, valid_motion FROM valid"
ROUTE_STOP_FLAGS_SQL = FRAME_CHAIN + (f"SELECT {FRAME_KEY_COLS}, stop_low_speed, stop_backward, stop_gap, stop_drill, stop_route "
                                 "FROM starts")
FRAME_ROUTE_IDS_SQL = FRAME_CHAIN + f"SELECT {FRAME_KEY_COLS}, valid_motion, route_start, CAST(route_id AS BIGINT) AS route_id FROM annotated"
ROUTE_ACCELERATION_SQL = FRAME_CHAIN + f"SELECT {FRAME_KEY_COLS}, CAST(route_id AS BIGINT) AS route_id, speed, accel FROM annotated"
ROUTE_SUMMARY_SQL = FRAME_CHAIN + ("SELECT session_id, gsis_id, CAST(route_id AS BIGINT) AS route_id, frames, "
                              "valid_speed_frames, valid_accel_frames, duration, total_disp FROM candidates")
GOOD_ROUTES_SQL = FRAME_CHAIN + ("SELECT session_id, gsis_id, CAST(route_id AS BIGINT) AS route_id, frames, "
                            "valid_speed_frames, valid_accel_frames, duration, total_disp FROM retained")
ROUTE_FRAMES_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + (
    "SELECT session_id, gsis_id, drill_type, CAST(route_id AS BIGINT) AS route_id, ts, x_s, y_s, dt, xy_disp, "
    "speed, accel FROM route_frames")
ROUTE_SPEED_STATS_SQL = FRAME_CHAIN + "SELECT session_id, gsis_id, route_id, avg_speed, p75_speed, max_speed FROM route_metrics"
ROUTE_ACCEL_STATS_SQL = FRAME_CHAIN + "SELECT session_id, gsis_id, route_id, p95_accel, max_accel FROM route_metrics"
ROUTE_EFFICIENCY_SQL = FRAME_CHAIN + ("SELECT session_id, gsis_id, route_id, total_disp, net_disp, extraneous_dist, "
                                 "waste_ratio FROM route_metrics")
ROUTE_METRICS_SQL = FRAME_CHAIN + "SELECT * FROM route_metrics"
STREAMING_ROUTE_METRICS_SQL = ROUTE_METRICS_SQL
WRAPPED_HEADING_ROUTE_METRICS_SQL = frame_chain(wrap_heading=True) + "SELECT * FROM route_metrics"
ROUTE_PATH_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + (
    "SELECT session_id, gsis_id, CAST(route_id AS BIGINT) AS route_id, "
    "row_number() OVER (PARTITION BY session_id, gsis_id, route_id ORDER BY ts) AS point_no, "
    "y_s AS across, x_s AS along FROM route_frames")
POSITION_GROUP_MAP_SQL = f"SELECT college_gsis_id, position, {GROUP_MAP} AS position_group FROM prospects"
TRACKED_PROSPECTS_SQL = ("SELECT college_gsis_id, player_name, position FROM prospects WHERE "
                          "CAST(college_gsis_id AS VARCHAR) IN (SELECT gsis_id FROM tracking_frames)")
UNTRACKED_PROSPECTS_SQL = ("SELECT college_gsis_id, player_name, position FROM prospects WHERE "
                            "CAST(college_gsis_id AS VARCHAR) NOT IN (SELECT gsis_id FROM tracking_frames "
                            "WHERE gsis_id IS NOT NULL)")
TRACKED_POSITION_SHEETS_SQL = ("SELECT college_gsis_id, player_name, position_group FROM position_sheets WHERE "
                                "CAST(college_gsis_id AS VARCHAR) IN (SELECT gsis_id FROM tracking_frames)")
SHEET_PROSPECT_MISMATCHES_SQL = f"""
    SELECT l.college_gsis_id, l.player_name, l.position_group,
        CASE WHEN l.college_gsis_id IS NULL THEN 'missing_id'
             WHEN p.college_gsis_id IS NULL THEN 'unknown_player'
             WHEN p.position_group IS DISTINCT FROM l.position_group THEN 'group_mismatch' END AS issue
    FROM (SELECT DISTINCT college_gsis_id, player_name, position_group FROM position_sheets) l
    LEFT JOIN (SELECT college_gsis_id, {GROUP_MAP} AS position_group FROM prospects) p
      ON l.college_gsis_id = p.college_gsis_id
    WHERE l.college_gsis_id IS NULL OR p.college_gsis_id IS NULL
       OR p.position_group IS DISTINCT FROM l.position_group"""
ROUTE_METRICS_WITH_NAMES_SQL = FRAME_CHAIN + f""",
    names AS (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, player_name, position,
                     {GROUP_MAP} AS position_group FROM prospects)
    SELECT m.*, n.player_name, n.position, n.position_group FROM route_metrics m JOIN names n USING (gsis_id)"""
ROSTER_ROUTE_METRICS_SQL = FRAME_CHAIN + ROSTER_ROUTES + "SELECT * FROM roster_routes"
SESSION_ROUTE_APPEND_SQL = ROSTER_ROUTE_METRICS_SQL
PLAYER_SPEED_PROFILE_SQL = FRAME_CHAIN + SCORING + "SELECT * FROM profiles"
SPEED_ZSCORE_SQL = FRAME_CHAIN + SCORING + "SELECT * FROM speed_z"
PRODUCTION_ZSCORE_SQL = "WITH x AS (SELECT 1)" + _production_cte() + "SELECT * FROM production_z"
FULL_SCORES_CTES = FRAME_CHAIN + SCORING + _production_cte() + """,
    full_scores AS (
        SELECT CAST(z.gsis_id AS BIGINT) AS gsis_id, p.player_name, p.position,
               z.speed_z AS avg_speed_z, pz.production_z AS avg_production_z
        FROM speed_z z
        LEFT JOIN prospects p ON CAST(z.gsis_id AS BIGINT) = p.college_gsis_id
        LEFT JOIN production_z pz ON CAST(z.gsis_id AS BIGINT) = pz.college_gsis_id
    ),
    full_sheet AS (SELECT gsis_id, player_name, position, avg_speed_z AS speed,
                          avg_production_z AS production FROM full_scores)
"""
FULL_ROSTER_SCORES_SQL = FULL_SCORES_CTES + "SELECT * FROM full_scores"
TRACKING_TO_TIERS_SQL = (FULL_SCORES_CTES + _tiers_cte("full_sheet") +
                          "SELECT gsis_id, player_name, position, speed, production, projection_pct, "
                          "forecast_tier, quadrant FROM tiers_full")
SCORE_SHEET_INTAKE_SQL = ("SELECT DISTINCT gsis_id, player_name, position, avg_speed_z AS speed, "
                           "avg_production_z AS production FROM score_sheet")
PROSPECTS_INTAKE_SQL = ("SELECT college_gsis_id, CAST(college_gsis_id AS VARCHAR) AS gsis_id, position, "
                         "player_name FROM prospects")
POSITION_SHEETS_INTAKE_SQL = ("SELECT college_gsis_id, player_name, position_group FROM position_sheets "
                               "WHERE position_group IN ('RB', 'WR', 'TE', 'OL', 'DT', 'DE', 'IB', 'OB', 'DC', 'DS')")
PROJECTION_SCORE_SQL = ("SELECT *, 0.75 * avg_speed_z + 0.25 * avg_production_z AS score "
                         "FROM (SELECT DISTINCT * FROM score_sheet)")
POSITION_PERCENT_RANK_SQL = SHEET_TIERS + "SELECT gsis_id, position, score, pct_rank FROM ranked"
PROJECTION_PCT_SQL = SHEET_TIERS + "SELECT gsis_id, position, pct_rank, projection_pct FROM pct"
FORECAST_TIER_SQL = SHEET_TIERS + "SELECT gsis_id, position, projection_pct, forecast_tier FROM tiers_full"
TIER_TABLE_SQL = SHEET_TIERS + "SELECT * FROM tiers"
TIER_EXPORT_ROUNDTRIP_SQL = TIER_TABLE_SQL
SPEED_PRODUCTION_QUADRANT_SQL = SHEET_TIERS + (
    "SELECT gsis_id, position, speed, production, forecast_tier, quadrant FROM tiers_full")
SCATTER_POINTS_SQL = SHEET_TIERS + (
    "SELECT gsis_id, player_name AS label, production AS px, speed AS py, forecast_tier AS series, quadrant "
    "FROM tiers_full")
TIER_COUNTS_BY_POSITION_SQL = SHEET_TIERS + (
    "SELECT position, forecast_tier, count(*) AS players, "
    "count(*) / sum(count(*)) OVER (PARTITION BY position) AS share FROM tiers GROUP BY 1, 2")
DRAFT_VALIDATION_SQL = SHEET_TIERS + """
    SELECT forecast_tier, count(*) AS players, count(draft_round) AS drafted,
           count(draft_round) / count(*) AS drafted_rate, avg(draft_round) AS mean_round,
           avg(CASE WHEN draft_round IS NOT NULL THEN draft_overall_selection END) AS mean_pick
    FROM tiers t JOIN prospects p ON t.gsis_id = p.college_gsis_id GROUP BY forecast_tier"""
SCORE_OUTCOME_CORRELATION_SQL = SHEET_TIERS + """
    SELECT t.position,
        count(CASE WHEN speed IS NOT NULL AND draft_overall_selection IS NOT NULL THEN 1 END) AS n_pick,
        CASE WHEN stddev_samp(CASE WHEN draft_overall_selection IS NOT NULL THEN speed END)
                  * stddev_samp(CASE WHEN speed IS NOT NULL THEN draft_overall_selection END) <> 0
             THEN covar_samp(speed, draft_overall_selection)
                  / (stddev_samp(CASE WHEN draft_overall_selection IS NOT NULL THEN speed END)
                     * stddev_samp(CASE WHEN speed IS NOT NULL THEN draft_overall_selection END)) END AS corr_pick,
        count(CASE WHEN speed IS NOT NULL AND total_snaps IS NOT NULL THEN 1 END) AS n_snaps,
        CASE WHEN stddev_samp(CASE WHEN total_snaps IS NOT NULL THEN speed END)
                  * stddev_samp(CASE WHEN speed IS NOT NULL THEN total_snaps END) <> 0
             THEN covar_samp(speed, total_snaps)
                  / (stddev_samp(CASE WHEN total_snaps IS NOT NULL THEN speed END)
                     * stddev_samp(CASE WHEN speed IS NOT NULL THEN total_snaps END)) END AS corr_snaps
    FROM tiers t JOIN prospects p ON t.gsis_id = p.college_gsis_id GROUP BY t.position"""
DRAFT_ROUND_SPEED_SQL = FRAME_CHAIN + SCORING + """
    SELECT p.draft_round, count(*) AS players, avg(z.speed_z) AS mean_speed_z
    FROM speed_z z JOIN prospects p ON z.gsis_id = CAST(p.college_gsis_id AS VARCHAR) GROUP BY p.draft_round"""
PLAYER_SESSION_SUMMARY_SQL = FRAME_CHAIN + """,
    per_route AS (
        SELECT session_id, gsis_id, route_id, count(*) AS frames,
            route_id IS NOT NULL AND count(*) >= 12 AND count(speed) >= 2 AND coalesce(sum(dt), 0) >= 0.5
                AND coalesce(sum(xy_disp), 0) >= 6 AS kept,
            avg(speed) AS avg_speed, max(speed) AS max_speed
        FROM annotated GROUP BY session_id, gsis_id, route_id
    )
    SELECT session_id, gsis_id, sum(frames) AS drive_frames, count(route_id) AS candidate_routes,
           count(CASE WHEN kept THEN 1 END) AS retained_routes,
           avg(CASE WHEN kept THEN avg_speed END) AS mean_avg_speed,
           max(CASE WHEN kept THEN max_speed END) AS top_speed
    FROM per_route GROUP BY session_id, gsis_id"""
DRILL_ROUTE_SUMMARY_SQL = FRAME_CHAIN + """
    SELECT drill_type, count(*) AS routes, count(DISTINCT (session_id, gsis_id)) AS players,
           avg(avg_speed) AS mean_avg_speed, avg(waste_ratio) AS mean_waste_ratio
    FROM route_metrics GROUP BY drill_type"""
TOP_ROUTES_PER_POSITION_SQL = FRAME_CHAIN + ROSTER_ROUTES + """
    SELECT position_group, rank, session_id, gsis_id, route_id, drill_type, max_speed, avg_speed FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY position_group
            ORDER BY max_speed DESC, session_id, gsis_id, route_id) AS INTEGER) AS rank FROM roster_routes)
    WHERE rank <= 10"""
FASTEST_PLAYERS_PER_POSITION_SQL = FRAME_CHAIN + SCORING + f"""
    SELECT position_group, rank, gsis_id, player_name, routes, mean_max_speed FROM (
        SELECT g.position_group, p.gsis_id, g.player_name, p.routes, p.mean_max_speed,
            CAST(row_number() OVER (PARTITION BY g.position_group
                ORDER BY p.mean_max_speed DESC, p.gsis_id) AS INTEGER) AS rank
        FROM profiles p JOIN (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, player_name,
                                     {GROUP_MAP} AS position_group FROM prospects) g USING (gsis_id)
        WHERE g.position_group IS NOT NULL)
    WHERE rank <= 5"""
POSITION_WASTE_DISTRIBUTION_SQL = FRAME_CHAIN + ROSTER_ROUTES + """
    SELECT position_group, count(*) AS routes, quantile_cont(waste_ratio, 0.25) AS p25,
           quantile_cont(waste_ratio, 0.5) AS p50, quantile_cont(waste_ratio, 0.75) AS p75
    FROM roster_routes GROUP BY position_group"""
SEASON_POSITION_SPEED_SQL = FRAME_CHAIN + f"""
    SELECT ps.season, n.position_group, count(*) AS routes, avg(m.avg_speed) AS mean_avg_speed,
           avg(m.max_speed) AS mean_max_speed
    FROM route_metrics m
    JOIN (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, {GROUP_MAP} AS position_group
          FROM prospects) n USING (gsis_id)
    JOIN practice_sessions ps USING (session_id)
    WHERE n.position_group IS NOT NULL
    GROUP BY 1, 2"""
ROUTE_THRESHOLD_SENSITIVITY_SQL = FRAME_CHAIN + """
    SELECT g.min_frames, g.min_total_disp, count(c.route_id) AS routes,
           count(DISTINCT CASE WHEN c.route_id IS NOT NULL THEN (c.session_id, c.gsis_id) END) AS players
    FROM (SELECT CAST(f AS BIGINT) AS min_frames, CAST(d AS DOUBLE) AS min_total_disp
          FROM (VALUES (12), (16), (20)) a(f), (VALUES (6), (8), (10)) b(d)) g
    LEFT JOIN candidates c
      ON c.frames >= g.min_frames AND c.total_disp >= g.min_total_disp
         AND c.valid_speed_frames >= 2 AND c.duration >= 0.5
    GROUP BY 1, 2"""
SESSION_PARTICIPATION_SQL = FRAME_CHAIN + """
    SELECT ps.session_id, ps.season, ps.practice_date,
        coalesce(f.players, 0) AS players, coalesce(f.frames, 0) AS frames, coalesce(r.routes, 0) AS routes
    FROM practice_sessions ps
    LEFT JOIN (SELECT session_id, count(DISTINCT gsis_id) AS players, count(*) AS frames
               FROM tracking_frames GROUP BY 1) f USING (session_id)
    LEFT JOIN (SELECT session_id, count(*) AS routes FROM route_metrics GROUP BY 1) r USING (session_id)"""
SESSION_FRAME_QUALITY_SQL = FRAME_CHAIN.replace("WITH\n", CLASSIFIED + ",\n", 1) + f"""
    SELECT q.session_id, q.gsis_id, q.rows, q.bad_time, q.no_position, q.duplicate, q.off_list,
           coalesce(g.gaps, 0) AS gaps, g.max_gap
    FROM (SELECT session_id, gsis_id, count(*) AS rows,
                 count(CASE WHEN status = 'bad_time' THEN 1 END) AS bad_time,
                 count(CASE WHEN status = 'no_position' THEN 1 END) AS no_position,
                 count(CASE WHEN status = 'duplicate' THEN 1 END) AS duplicate,
                 count(CASE WHEN drill_type NOT IN ({DRIVE_LIST}) THEN 1 END) AS off_list
          FROM classified GROUP BY 1, 2) q
    LEFT JOIN (SELECT session_id, gsis_id, count(CASE WHEN dt > 0.25 THEN 1 END) AS gaps,
                      max(CASE WHEN dt > 0.25 THEN dt END) AS max_gap
               FROM deltas GROUP BY 1, 2) g USING (session_id, gsis_id)"""
STREAMING_FRAME_QUALITY_SQL = CLASSIFIED + """
    SELECT session_id, count(*) AS rows, count(CASE WHEN status = 'ok' THEN 1 END) AS ok,
           count(CASE WHEN status = 'bad_time' THEN 1 END) AS bad_time,
           count(CASE WHEN status = 'no_position' THEN 1 END) AS no_position,
           count(CASE WHEN status = 'duplicate' THEN 1 END) AS duplicate
    FROM classified GROUP BY session_id"""

ROUTE_ORDER_FATIGUE_SQL = FRAME_CHAIN + f""",
    route_starts AS (
        SELECT session_id, gsis_id, route_id, min(ts) AS start_ts
        FROM annotated WHERE route_id IS NOT NULL GROUP BY 1, 2, 3
    ),
    named AS (
        SELECT r.*, st.start_ts, n.position_group
        FROM retained r
        JOIN route_starts st USING (session_id, gsis_id, route_id)
        JOIN (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, {GROUP_MAP} AS position_group
              FROM prospects) n USING (gsis_id)
        WHERE n.position_group IS NOT NULL
    ),
    ordered AS (
        SELECT *,
            row_number() OVER (PARTITION BY session_id, gsis_id ORDER BY start_ts, drill_type, route_id) AS route_order,
            CASE WHEN avg(avg_speed) OVER (PARTITION BY session_id, gsis_id) <> 0
                 THEN avg_speed / avg(avg_speed) OVER (PARTITION BY session_id, gsis_id) END AS relative_speed
        FROM named
    )
    SELECT position_group, CAST(route_order AS INTEGER) AS route_order, count(*) AS routes,
           avg(avg_speed) AS mean_avg_speed, avg(max_speed) AS mean_max_speed,
           avg(relative_speed) AS mean_relative_speed
    FROM ordered GROUP BY 1, 2"""

DRILL_DIRECTION_BALANCE_SQL = FRAME_CHAIN + """,
    per_session AS (
        SELECT session_id, gsis_id, drill_type, count(dy) AS steps,
               count(CASE WHEN dy > 0 THEN 1 END) AS pos, count(CASE WHEN dy < 0 THEN 1 END) AS neg,
               max(forward_dir) AS fwd
        FROM kinematics GROUP BY 1, 2, 3
    )
    SELECT drill_type, gsis_id, count(*) AS sessions, sum(steps) AS steps,
           sum(pos) AS toward_pos_y, sum(neg) AS toward_neg_y,
           count(CASE WHEN fwd > 0 THEN 1 END) AS sessions_forward_pos,
           count(CASE WHEN fwd < 0 THEN 1 END) AS sessions_forward_neg,
           CASE WHEN sum(steps) <> 0 THEN CAST(sum(pos) AS DOUBLE) / sum(steps) END AS pos_share,
           CASE WHEN sum(steps) <> 0 THEN CAST(sum(neg) AS DOUBLE) / sum(steps) END AS neg_share
    FROM per_session GROUP BY 1, 2"""

TIER_WEIGHT_STABILITY_SQL = (
    "WITH sheet AS (SELECT DISTINCT gsis_id, player_name, position, avg_speed_z AS speed, "
    "avg_production_z AS production FROM score_sheet), "
    "weighted AS (SELECT s.*, CAST(w.a AS DOUBLE) AS speed_weight, CAST(w.b AS DOUBLE) AS production_weight "
    "FROM sheet s CROSS JOIN (VALUES (0.5, 0.5), (0.6, 0.4), (0.75, 0.25), (0.9, 0.1), (1.0, 0.0)) w(a, b))"
    + _tiers_cte("weighted", by="speed_weight, production_weight, position",
                 score="speed_weight * speed + production_weight * production")
    + """,
    with_base AS (
        SELECT *, max(CASE WHEN speed_weight = 0.75 AND production_weight = 0.25 THEN forecast_tier END)
                      OVER (PARTITION BY gsis_id, player_name, position, speed, production) AS base_tier
        FROM tiers_full
    )
    SELECT gsis_id, player_name, position, speed_weight, production_weight, projection_pct, forecast_tier,
           base_tier, forecast_tier <> base_tier AS tier_changed
    FROM with_base""")

ROUTE_RECOVERY_TIME_SQL = FRAME_CHAIN + """,
    route_times AS (
        SELECT session_id, gsis_id, route_id, min(ts) AS start_ts, max(ts) AS end_ts
        FROM annotated WHERE route_id IS NOT NULL GROUP BY 1, 2, 3
    ),
    timed AS (
        SELECT r.session_id, r.gsis_id, CAST(r.route_id AS BIGINT) AS route_id, r.drill_type, r.avg_speed,
               r.max_speed, t.start_ts, t.end_ts
        FROM retained r JOIN route_times t USING (session_id, gsis_id, route_id)
    )
    SELECT session_id, gsis_id, route_id, drill_type,
           CAST(row_number() OVER w AS INTEGER) AS route_order,
           (epoch_us(start_ts) - epoch_us(lag(end_ts) OVER w)) / 1e6 AS rest_seconds,
           avg_speed, max_speed
    FROM timed
    WINDOW w AS (PARTITION BY session_id, gsis_id ORDER BY start_ts, drill_type, route_id)"""

DRILL_SPEED_RANKING_SQL = FRAME_CHAIN + """,
    per_player AS (
        SELECT drill_type, gsis_id, count(*) AS routes, avg(avg_speed) AS mean_avg_speed
        FROM route_metrics GROUP BY 1, 2
    )
    SELECT *,
        CASE WHEN mean_avg_speed IS NOT NULL AND count(mean_avg_speed) OVER (PARTITION BY drill_type) > 1
             THEN CAST(rank() OVER (PARTITION BY drill_type, mean_avg_speed IS NULL ORDER BY mean_avg_speed) - 1
                       AS DOUBLE) / (count(mean_avg_speed) OVER (PARTITION BY drill_type) - 1) END AS speed_pct_rank
    FROM per_player"""

SESSION_SPEED_TREND_SQL = FRAME_CHAIN + """,
    per_practice AS (
        SELECT session_id, gsis_id, count(*) AS routes, avg(avg_speed) AS mean_avg_speed
        FROM route_metrics GROUP BY 1, 2
    )
    SELECT p.gsis_id, p.session_id, s.practice_date,
           CAST(row_number() OVER w AS INTEGER) AS practice_no, p.routes, p.mean_avg_speed,
           p.mean_avg_speed - lag(p.mean_avg_speed) OVER w AS change_from_previous
    FROM per_practice p JOIN practice_sessions s USING (session_id)
    WINDOW w AS (PARTITION BY p.gsis_id ORDER BY s.practice_date, s.start_time, p.session_id)"""

ACCELERATION_BURSTS_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + """,
    flagged AS (
        SELECT *, coalesce(accel > 3.0, false) AS hot FROM route_frames
    ),
    starts_marked AS (
        SELECT *, hot AND NOT coalesce(lag(hot) OVER w, false) AS burst_start
        FROM flagged WINDOW w AS (PARTITION BY session_id, gsis_id, route_id ORDER BY ts)
    ),
    numbered AS (
        SELECT *, sum(CASE WHEN burst_start THEN 1 ELSE 0 END) OVER (
            PARTITION BY session_id, gsis_id, route_id ORDER BY ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
        FROM starts_marked
    ),
    bursts AS (
        SELECT session_id, gsis_id, route_id, burst, max(accel) AS peak, count(*) AS n
        FROM numbered WHERE hot GROUP BY 1, 2, 3, 4
    ),
    per_player AS (
        SELECT session_id, gsis_id, count(*) AS bursts, avg(peak) AS mean_peak_accel,
               max(peak) AS max_peak_accel, avg(n) AS mean_burst_frames
        FROM bursts GROUP BY 1, 2
    )
    SELECT p.session_id, p.gsis_id, coalesce(b.bursts, 0) AS bursts, b.mean_peak_accel, b.max_peak_accel,
           b.mean_burst_frames
    FROM (SELECT DISTINCT session_id, gsis_id FROM route_frames) p
    LEFT JOIN per_player b USING (session_id, gsis_id)"""


ROUTE_RETENTION_AUDIT_SQL = FRAME_CHAIN + """
    SELECT session_id, gsis_id, CAST(route_id AS BIGINT) AS route_id, frames, duration, total_disp,
           total_disp - net_disp AS extraneous_dist, frames < 12 OR valid_speed_frames < 2 AS few_frames,
           duration < 0.5 AS brief, total_disp < 6 AS short_path, total_disp - net_disp > 20 AS wasteful,
           frames >= 12 AND valid_speed_frames >= 2 AND duration >= 0.5 AND total_disp >= 6
             AND total_disp - net_disp <= 20 AS kept
    FROM candidates"""

_ALL_FAMILIES = "('D1', 'D2', 'D3', 'D4', 'D5', 'D6', 'D7', 'D8', 'D9', 'D10', 'Team', 'Team 1', 'Team 2', 'Team 3', "
DRILL_FAMILY_SPEED_SQL = FRAME_CHAIN.replace("drill_type IN (", "drill_type IN " + _ALL_FAMILIES, 1) + """,
    speeds AS (
        SELECT gsis_id, regexp_extract(drill_type, '^(Drive|Team|D)', 1) AS drill_family, count(*) AS routes,
               avg(avg_speed) AS mean_avg_speed, avg(max_speed) AS mean_max_speed
        FROM route_metrics GROUP BY 1, 2
    )
    SELECT s.*, s.mean_avg_speed - d.mean_avg_speed AS speed_vs_drive
    FROM speeds s LEFT JOIN speeds d ON s.gsis_id = d.gsis_id AND d.drill_family = 'Drive'"""

TRACKER_SPEED_CHECK_SQL = FRAME_CHAIN + """,
    trackers AS (
        SELECT session_id, gsis_id, count(*) AS frames, avg(s - speed) AS bias, sqrt(avg((s - speed) ^ 2)) AS rmse
        FROM annotated WHERE valid_motion AND s IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, CASE WHEN stddev_samp(bias) OVER w <> 0 THEN (bias - avg(bias) OVER w) / stddev_samp(bias) OVER w END AS bias_z
    FROM trackers WINDOW w AS (PARTITION BY session_id)"""

RECEIVER_SEPARATION_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + """,
    defenders AS (
        SELECT session_id, gsis_id, ts, x_s, y_s FROM annotated
        WHERE x_s IS NOT NULL AND y_s IS NOT NULL AND gsis_id IN (
            SELECT CAST(college_gsis_id AS VARCHAR) FROM position_sheets WHERE position_group IN ('IB', 'OB', 'DC', 'DS'))
    ),
    separations AS (
        SELECT r.session_id, r.gsis_id, r.route_id, r.ts,
               min(sqrt((r.x_s - d.x_s) ^ 2 + (r.y_s - d.y_s) ^ 2)) AS separation
        FROM route_frames r LEFT JOIN defenders d
          ON r.session_id = d.session_id AND r.gsis_id <> d.gsis_id
         AND d.ts BETWEEN r.ts - INTERVAL 50 MILLISECOND AND r.ts + INTERVAL 50 MILLISECOND
        WHERE r.gsis_id IN (
            SELECT CAST(college_gsis_id AS VARCHAR) FROM position_sheets WHERE position_group IN ('RB', 'WR', 'TE'))
        GROUP BY 1, 2, 3, 4
    )
    SELECT session_id, gsis_id, CAST(route_id AS BIGINT) AS route_id, count(*) AS frames,
           count(separation) AS covered_frames, avg(separation) AS mean_separation,
           min(separation) AS min_separation, last(separation ORDER BY ts) AS end_separation
    FROM separations GROUP BY 1, 2, 3"""

COMPOSITE_SCORE_VALIDATION_SQL = FULL_SCORES_CTES + f""",
    players AS (
        SELECT f.*, p.draft_round, p.draft_overall_selection AS pick, p.total_snaps, {GROUP_MAP.replace("position", "p.position")} AS own_group
        FROM full_scores f JOIN prospects p ON f.gsis_id = p.college_gsis_id
    ),
    valued AS (
        SELECT 'speed' AS score, round(avg_speed_z, 9) AS v, * FROM players
        UNION ALL SELECT 'weighted', round(0.75 * avg_speed_z + 0.25 * avg_production_z, 9), * FROM players
    ),
    listed AS (
        SELECT own_group AS position_group, * FROM valued WHERE v IS NOT NULL
        UNION ALL SELECT 'ALL', * FROM valued WHERE v IS NOT NULL
    ),
    pairs AS (
        SELECT a.score, a.position_group, avg(CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END) AS higher
        FROM listed a JOIN listed b ON a.score = b.score AND a.position_group = b.position_group
        WHERE a.draft_round IS NOT NULL AND b.draft_round IS NULL GROUP BY 1, 2
    ),
    counted AS (
        SELECT score, position_group, count(*) AS players, count(draft_round) AS drafted,
               CASE WHEN count(pick) > 1 AND min(pick) < max(pick)
                     AND min(v) FILTER (pick IS NOT NULL) < max(v) FILTER (pick IS NOT NULL) THEN corr(v, pick) END AS corr_pick,
               CASE WHEN count(*) > 1 AND min(total_snaps) < max(total_snaps) AND min(v) < max(v)
                    THEN corr(v, total_snaps) END AS corr_snaps
        FROM listed GROUP BY 1, 2
    )
    SELECT c.score, c.position_group, players, drafted, higher AS drafted_above_undrafted, corr_pick, corr_snaps
    FROM counted c LEFT JOIN pairs p ON c.score = p.score AND c.position_group = p.position_group"""

_METRIC_NAMES = ("avg_speed", "p75_speed", "max_speed", "p95_accel", "max_accel")
PLAYER_COMPARABLES_SQL = FRAME_CHAIN + SCORING + f""",
    moves AS (
        SELECT gsis_id, position_group, {", ".join(
            f"CASE WHEN stddev_samp(mean_{m}) OVER g <> 0 THEN (mean_{m} - avg(mean_{m}) OVER g) / stddev_samp(mean_{m}) OVER g END AS z_{m}"
            for m in _METRIC_NAMES)}
        FROM grouped WINDOW g AS (PARTITION BY position_group)
    ),
    known AS (
        SELECT m.*, p.draft_season, p.player_name, p.draft_round, p.total_snaps
        FROM moves m JOIN prospects p ON m.gsis_id = CAST(p.college_gsis_id AS VARCHAR)
        WHERE {" AND ".join(f"z_{m} IS NOT NULL" for m in _METRIC_NAMES)}
    ),
    compared AS (
        SELECT a.gsis_id, b.gsis_id AS comparable_id, b.player_name AS comparable_name, b.draft_round, b.total_snaps,
               round(sqrt({" + ".join(f"(a.z_{m} - b.z_{m}) ^ 2" for m in _METRIC_NAMES)}), 9) AS distance
        FROM known a JOIN known b ON a.position_group = b.position_group AND b.draft_season < a.draft_season
    )
    SELECT gsis_id, CAST(row_number() OVER (PARTITION BY gsis_id ORDER BY distance, comparable_id) AS INT) AS rank,
           comparable_id, comparable_name, distance, draft_round, total_snaps
    FROM compared QUALIFY rank <= 5"""

ROOKIE_STATS_TEXT_INTAKE_SQL = "SELECT * FROM prospects"

ROUTE_SHAPE_CLUSTERS_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + f""",
    {SHEET_PLAYERS},
    marked AS (
        SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1000000, true) AS starts FROM route_frames
        WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts)
    ),
    paths AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts) AS path FROM marked
    ),
    lines AS (
        SELECT *, x_s - lag(x_s, 5) OVER w AS ax, y_s - lag(y_s, 5) OVER w AS ay,
               lead(x_s, 5) OVER w - x_s AS bx, lead(y_s, 5) OVER w - y_s AS b_y
        FROM paths WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type, path ORDER BY ts)
    ),
    angles AS (
        SELECT *, CASE WHEN ax IS NULL OR ay IS NULL OR bx IS NULL OR b_y IS NULL THEN 0
                       WHEN (ax = 0 AND ay = 0) OR (bx = 0 AND b_y = 0) THEN 0
                       WHEN ax * b_y - ay * bx = 0 AND ax * bx + ay * b_y < 0 THEN 180
                       ELSE round(degrees(atan2(ax * b_y - ay * bx, ax * bx + ay * b_y)) / 45) * 45 END AS angle
        FROM lines
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY session_id, gsis_id, drill_type, path ORDER BY ts)
                  - row_number() OVER (PARTITION BY session_id, gsis_id, drill_type, path, sign(angle) ORDER BY ts) AS island
        FROM angles
    ),
    bends AS (
        SELECT session_id, gsis_id, drill_type, path, min(ts) AS began, arg_max(angle, abs(angle))::INT AS size
        FROM numbered WHERE angle <> 0 GROUP BY session_id, gsis_id, drill_type, path, sign(angle), island
    ),
    shaped AS (
        SELECT p.session_id, p.gsis_id, p.drill_type, p.path, count(b.size) AS turns,
               CASE WHEN count(b.size) = 0 THEN 'straight'
                    ELSE string_agg((b.size * sign(b.first_size))::INT::VARCHAR, ',' ORDER BY b.began) END AS shape
        FROM (SELECT DISTINCT session_id, gsis_id, drill_type, path FROM paths) p
        LEFT JOIN (SELECT *, first_value(size) OVER (PARTITION BY session_id, gsis_id, drill_type, path ORDER BY began) AS first_size
                   FROM bends) b USING (session_id, gsis_id, drill_type, path)
        GROUP BY 1, 2, 3, 4
    )
    SELECT position_group, shape, turns, count(*) AS paths, count(DISTINCT gsis_id) AS players,
           count(*) / sum(count(*)) OVER (PARTITION BY position_group) AS share
    FROM shaped JOIN sheet_players USING (gsis_id) GROUP BY 1, 2, 3"""


DRAFT_SURVIVAL_BY_TIER_SQL = SHEET_TIERS + """,
    outcomes AS (
        SELECT forecast_tier, p.draft_overall_selection AS pick
        FROM tiers t JOIN prospects p ON t.gsis_id = p.college_gsis_id
        WHERE p.draft_overall_selection IS NOT NULL OR p.draft_round IS NULL
    )
    SELECT a.forecast_tier, a.pick, count(*) AS players, count_if(b.pick = a.pick) AS taken,
           count_if(b.pick IS NULL OR b.pick > a.pick) / count(*) AS available_share
    FROM (SELECT DISTINCT * FROM outcomes WHERE pick IS NOT NULL) a JOIN outcomes b USING (forecast_tier)
    GROUP BY ALL"""

GROUPED_ROUTES = f""",
    groups AS (SELECT CAST(college_gsis_id AS VARCHAR) AS gsis_id, {GROUP_MAP} AS position_group FROM prospects)"""

SHRUNKEN_SPEED_PROFILE_SQL = FRAME_CHAIN + GROUPED_ROUTES + """,
    runs AS (
        SELECT gsis_id, position_group, avg_speed, count(*) OVER p AS n, avg(avg_speed) OVER p AS own,
               count(*) OVER g AS total, avg(avg_speed) OVER g AS m
        FROM route_metrics JOIN groups USING (gsis_id) WHERE position_group IS NOT NULL
        WINDOW p AS (PARTITION BY position_group, gsis_id), g AS (PARTITION BY position_group)
    ),
    spread AS (
        SELECT position_group, count(DISTINCT gsis_id) AS k, any_value(total) AS total,
               sum((avg_speed - own) ^ 2) / nullif(any_value(total) - count(DISTINCT gsis_id), 0) AS w,
               sum((own - m) ^ 2) AS apart, nullif(any_value(total) - sum(n) / any_value(total), 0) AS divisor
        FROM runs GROUP BY 1
    ),
    parts AS (
        SELECT position_group, round(w, 9) AS w,
               round(CASE WHEN apart < (k - 1) * w THEN 0 ELSE (apart - (k - 1) * w) / divisor END, 9) AS b
        FROM spread WHERE divisor IS NOT NULL
    ),
    players AS (
        SELECT DISTINCT gsis_id, position_group, n AS routes, own AS mean_avg_speed, m AS group_speed FROM runs
    )
    SELECT p.*, b / nullif(b + w / routes, 0) AS reliability,
           coalesce(group_speed + b / nullif(b + w / routes, 0) * (mean_avg_speed - group_speed), mean_avg_speed) AS shrunken_speed
    FROM players p LEFT JOIN parts USING (position_group)"""

FIELD_OCCUPANCY_SQL = FRAME_CHAIN + ROUTE_FRAMES_CTE + GROUPED_ROUTES + """
    SELECT position_group, cell_size, CAST(floor(x_s / cell_size) AS BIGINT) AS cell_x,
           CAST(floor(y_s / cell_size) AS BIGINT) AS cell_y, count(*) AS frames,
           count(DISTINCT gsis_id) AS players, avg(speed) AS mean_speed
    FROM route_frames JOIN groups USING (gsis_id), (VALUES (1), (2), (4), (8), (16), (32)) sizes(cell_size)
    WHERE position_group IS NOT NULL GROUP BY 1, 2, 3, 4"""


def statements() -> dict[str, str]:
    """Query name -> its statement."""
    return {
        "parse_frame_time": PARSE_FRAME_TIME_SQL,
        "frame_intake_validation": FRAME_INTAKE_VALIDATION_SQL,
        "select_drive_frames": SELECT_DRIVE_FRAMES_SQL,
        "normalize_player_id": NORMALIZE_PLAYER_ID_SQL,
        "distinct_players": DISTINCT_PLAYERS_SQL,
        "distinct_drills": DISTINCT_DRILLS_SQL,
        "smooth_positions": SMOOTH_POSITIONS_SQL,
        "frame_kinematics": FRAME_KINEMATICS_SQL,
        "motion_validity": MOTION_VALIDITY_SQL,
        "route_stop_flags": ROUTE_STOP_FLAGS_SQL,
        "frame_route_ids": FRAME_ROUTE_IDS_SQL,
        "route_acceleration": ROUTE_ACCELERATION_SQL,
        "route_summary": ROUTE_SUMMARY_SQL,
        "good_routes": GOOD_ROUTES_SQL,
        "route_frames": ROUTE_FRAMES_SQL,
        "route_speed_stats": ROUTE_SPEED_STATS_SQL,
        "route_accel_stats": ROUTE_ACCEL_STATS_SQL,
        "route_efficiency": ROUTE_EFFICIENCY_SQL,
        "route_metrics": ROUTE_METRICS_SQL,
        "streaming_route_metrics": STREAMING_ROUTE_METRICS_SQL,
        "wrapped_heading_route_metrics": WRAPPED_HEADING_ROUTE_METRICS_SQL,
        "route_path": ROUTE_PATH_SQL,
        "position_group_map": POSITION_GROUP_MAP_SQL,
        "tracked_prospects": TRACKED_PROSPECTS_SQL,
        "untracked_prospects": UNTRACKED_PROSPECTS_SQL,
        "tracked_position_sheets": TRACKED_POSITION_SHEETS_SQL,
        "sheet_prospect_mismatches": SHEET_PROSPECT_MISMATCHES_SQL,
        "route_metrics_with_names": ROUTE_METRICS_WITH_NAMES_SQL,
        "roster_route_metrics": ROSTER_ROUTE_METRICS_SQL,
        "session_route_append": SESSION_ROUTE_APPEND_SQL,
        "player_speed_profile": PLAYER_SPEED_PROFILE_SQL,
        "speed_zscore": SPEED_ZSCORE_SQL,
        "production_zscore": PRODUCTION_ZSCORE_SQL,
        "full_roster_scores": FULL_ROSTER_SCORES_SQL,
        "tracking_to_tiers": TRACKING_TO_TIERS_SQL,
        "score_sheet_intake": SCORE_SHEET_INTAKE_SQL,
        "prospects_intake": PROSPECTS_INTAKE_SQL,
        "position_sheets_intake": POSITION_SHEETS_INTAKE_SQL,
        "projection_score": PROJECTION_SCORE_SQL,
        "position_percent_rank": POSITION_PERCENT_RANK_SQL,
        "projection_pct": PROJECTION_PCT_SQL,
        "forecast_tier": FORECAST_TIER_SQL,
        "tier_table": TIER_TABLE_SQL,
        "tier_export_roundtrip": TIER_EXPORT_ROUNDTRIP_SQL,
        "speed_production_quadrant": SPEED_PRODUCTION_QUADRANT_SQL,
        "scatter_points": SCATTER_POINTS_SQL,
        "tier_counts_by_position": TIER_COUNTS_BY_POSITION_SQL,
        "draft_validation": DRAFT_VALIDATION_SQL,
        "score_outcome_correlation": SCORE_OUTCOME_CORRELATION_SQL,
        "draft_round_speed": DRAFT_ROUND_SPEED_SQL,
        "player_session_summary": PLAYER_SESSION_SUMMARY_SQL,
        "drill_route_summary": DRILL_ROUTE_SUMMARY_SQL,
        "top_routes_per_position": TOP_ROUTES_PER_POSITION_SQL,
        "fastest_players_per_position": FASTEST_PLAYERS_PER_POSITION_SQL,
        "position_waste_distribution": POSITION_WASTE_DISTRIBUTION_SQL,
        "season_position_speed": SEASON_POSITION_SPEED_SQL,
        "route_threshold_sensitivity": ROUTE_THRESHOLD_SENSITIVITY_SQL,
        "session_participation": SESSION_PARTICIPATION_SQL,
        "session_frame_quality": SESSION_FRAME_QUALITY_SQL,
        "streaming_frame_quality": STREAMING_FRAME_QUALITY_SQL,
        "route_order_fatigue": ROUTE_ORDER_FATIGUE_SQL,
        "drill_direction_balance": DRILL_DIRECTION_BALANCE_SQL,
        "tier_weight_stability": TIER_WEIGHT_STABILITY_SQL,
        "route_recovery_time": ROUTE_RECOVERY_TIME_SQL,
        "drill_speed_ranking": DRILL_SPEED_RANKING_SQL,
        "session_speed_trend": SESSION_SPEED_TREND_SQL,
        "acceleration_bursts": ACCELERATION_BURSTS_SQL,
        "composite_score_validation": COMPOSITE_SCORE_VALIDATION_SQL,
        "drill_family_speed": DRILL_FAMILY_SPEED_SQL,
        "player_comparables": PLAYER_COMPARABLES_SQL,
        "receiver_separation": RECEIVER_SEPARATION_SQL,
        "rookie_stats_text_intake": ROOKIE_STATS_TEXT_INTAKE_SQL,
        "route_retention_audit": ROUTE_RETENTION_AUDIT_SQL,
        "route_shape_clusters": ROUTE_SHAPE_CLUSTERS_SQL,
        "draft_survival_by_tier": DRAFT_SURVIVAL_BY_TIER_SQL,
        "shrunken_speed_profile": SHRUNKEN_SPEED_PROFILE_SQL,
        "field_occupancy": FIELD_OCCUPANCY_SQL,
        "tracker_speed_check": TRACKER_SPEED_CHECK_SQL,
    }
