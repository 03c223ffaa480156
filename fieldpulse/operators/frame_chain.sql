-- Frames to candidate routes, written independently in plain SQL (DuckDB
-- dialect) over a view named tracking_frames. Tests compare the Spark
-- operators with it. Each CTE matches one stage of the route chain; the
-- statements that use it append their own final SELECT.
WITH
drive_raw AS (
    SELECT DISTINCT session_id, gsis_id, drill_type, ts, x, y, z, a, s
    FROM tracking_frames
    WHERE drill_type IN ('Drive 1', 'Drive 2', 'Drive 3', 'Drive 4', 'Drive 5', 'Drive 6',
                         'Drive 7', 'Drive 8', 'Drive 9', 'Drive 10', 'Drive 11', 'Drive 12',
                         'Drive 13')
),
drive AS (
    SELECT session_id, gsis_id, drill_type,
           TRY_CAST(NULLIF(regexp_extract(ts, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1), '')
                    AS TIMESTAMP) AS ts,
           x, y, z, a, s
    FROM drive_raw
),
drive_ok AS (
    SELECT * FROM drive WHERE ts IS NOT NULL
),
smoothed AS (
    SELECT *,
        CASE WHEN lag(x) OVER w IS NOT NULL AND x IS NOT NULL AND lead(x) OVER w IS NOT NULL
             THEN greatest(least(lag(x) OVER w, x), least(greatest(lag(x) OVER w, x), lead(x) OVER w)) END AS x_s,
        CASE WHEN lag(y) OVER w IS NOT NULL AND y IS NOT NULL AND lead(y) OVER w IS NOT NULL
             THEN greatest(least(lag(y) OVER w, y), least(greatest(lag(y) OVER w, y), lead(y) OVER w)) END AS y_s
    FROM drive_ok
    WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts, x NULLS LAST, y NULLS LAST, s NULLS LAST)
),
deltas AS (
    SELECT *,
        x_s - lag(x_s) OVER w AS dx,
        y_s - lag(y_s) OVER w AS dy,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6 AS dt
    FROM smoothed
    WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts, x NULLS LAST, y NULLS LAST, s NULLS LAST)
),
steps AS (
    SELECT *,
        sqrt(dx * dx + dy * dy) AS xy_disp,
        CASE WHEN dt <> 0 THEN sqrt(dx * dx + dy * dy) / dt END AS speed,
        atan2(dy, dx) AS heading
    FROM deltas
),
kinematics AS (
    SELECT *,
        abs(heading - lag(heading) OVER w) AS delta_heading,
        CAST(sign(median(dy) OVER (PARTITION BY session_id, gsis_id, drill_type)) AS DOUBLE) AS forward_dir
    FROM steps
    WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts, x NULLS LAST, y NULLS LAST, s NULLS LAST)
),
validity AS (
    SELECT *,
        dy * forward_dir AS forward_progress,
        CASE WHEN speed > 0.9 THEN delta_heading < 0.6
             WHEN speed <= 0.9 THEN delta_heading < 1.2 END AS heading_ok
    FROM kinematics
),
valid AS (
    SELECT *,
        coalesce(speed IS NOT NULL AND speed < 9 AND xy_disp > 0.1 AND xy_disp < 1.2 AND heading_ok
                 AND (speed > 0.9 OR forward_progress > 0.2), false) AS valid_motion
    FROM validity
),
stops AS (
    SELECT *,
        speed < 0.5 AND coalesce(lag(speed < 0.5, 1) OVER w, false)
                    AND coalesce(lag(speed < 0.7, 2) OVER w, false) AS stop_low_speed,
        (sign(dy) <> forward_dir) AND abs(dy) > 0.3 AS stop_backward,
        dt > 0.25 AS stop_gap,
        drill_type <> lag(drill_type) OVER w AS stop_drill,
        coalesce(lag(valid_motion) OVER w, false) AS prev_valid,
        lag(speed) OVER w AS prev_speed
    FROM valid
    WINDOW w AS (PARTITION BY session_id, gsis_id, drill_type ORDER BY ts, x NULLS LAST, y NULLS LAST, s NULLS LAST)
),
starts AS (
    SELECT *,
        stop_low_speed OR stop_backward OR stop_gap OR stop_drill AS stop_route,
        valid_motion AND (coalesce(stop_low_speed OR stop_backward OR stop_gap OR stop_drill, true)
                          OR NOT prev_valid) AS route_start
    FROM stops
),
annotated AS (
    SELECT *,
        CASE WHEN valid_motion THEN
            sum(CASE WHEN route_start THEN 1 ELSE 0 END) OVER (
                PARTITION BY session_id, gsis_id
                ORDER BY drill_type, ts, x NULLS LAST, y NULLS LAST, s NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS route_id,
        CASE WHEN valid_motion AND NOT route_start AND dt <> 0 THEN (speed - prev_speed) / dt END AS accel
    FROM starts
),
candidates AS (
    SELECT session_id, gsis_id, route_id,
        min(drill_type) AS drill_type,
        count(*) AS frames,
        count(speed) AS valid_speed_frames,
        count(accel) AS valid_accel_frames,
        coalesce(sum(dt), 0) AS duration,
        coalesce(sum(xy_disp), 0) AS total_disp,
        avg(speed) AS avg_speed,
        quantile_cont(speed, 0.75) AS p75_speed,
        max(speed) AS max_speed,
        quantile_cont(accel, 0.95) AS p95_accel,
        max(accel) AS max_accel,
        sqrt((arg_max(x_s, ts) - arg_min(x_s, ts)) ^ 2 + (arg_max(y_s, ts) - arg_min(y_s, ts)) ^ 2) AS net_disp
    FROM annotated
    WHERE route_id IS NOT NULL
    GROUP BY session_id, gsis_id, route_id
),
retained AS (
    SELECT *,
        total_disp - net_disp AS extraneous_dist,
        CASE WHEN net_disp <> 0 THEN (total_disp - net_disp) / net_disp END AS waste_ratio
    FROM candidates
    WHERE frames >= 12 AND valid_speed_frames >= 2 AND duration >= 0.5 AND total_disp >= 6
),
route_metrics AS (
    SELECT session_id, gsis_id, drill_type, CAST(route_id AS BIGINT) AS route_id, frames, duration,
           avg_speed, p75_speed, max_speed, p95_accel, max_accel, total_disp, net_disp,
           extraneous_dist, waste_ratio
    FROM retained
)
