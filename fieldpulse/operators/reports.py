"""Report tables over frames, routes and rosters.

Each report aggregates partially before any shuffle; windows run only over
already-aggregated tables or use a row-number limit that Spark applies per
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, DRILL_FAMILIES, RouteThresholds
from fieldpulse.functions.columns import match_drill_family, normalize_player_id
from fieldpulse.operators.frames import (
    STATUS_BAD_TIME,
    STATUS_NO_POSITION,
    STATUS_OK,
)
from fieldpulse.operators.ranking import exact_quantiles, percent_rank_within
from fieldpulse.operators.roster import position_group_map, sheet_players
from fieldpulse.session import checkpoint_reliably

PLAYER_KEY = ("session_id", "gsis_id")


def player_session_summary(annotated: DataFrame, t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per (session, player) with a drive frame: drive frames, candidate and retained routes, speeds.

    Two aggregations over the annotated frames, both keyed by the player key
    the frames are partitioned by: per route (non-route frames form one group
    per player), then per player. No exchange, no join back.
    """
    per_route = annotated.groupBy(*PLAYER_KEY, "route_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count("speed").alias("speed_frames"),
        F.coalesce(F.sum("dt"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.sum("xy_disp"), F.lit(0.0)).alias("total_disp"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"))
    is_route = F.col("route_id").isNotNull()
    kept = (is_route & (F.col("frames") >= t.min_frames) & (F.col("speed_frames") >= t.min_speed_frames)
            & (F.col("duration") >= t.min_duration) & (F.col("total_disp") >= t.min_total_disp))
    return per_route.groupBy(*PLAYER_KEY).agg(
        F.sum("frames").cast("long").alias("drive_frames"),
        F.count_if(is_route).alias("candidate_routes"),
        F.count_if(kept).alias("retained_routes"),
        F.avg(F.when(kept, F.col("avg_speed"))).alias("mean_avg_speed"),
        F.max(F.when(kept, F.col("max_speed"))).alias("top_speed"))


def drill_route_summary(routes: DataFrame) -> DataFrame:
    """Per drill with a retained route: routes, players, mean speed and mean waste ratio."""
    per_player = routes.groupBy("drill_type", *PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_speed").alias("speed_sum"),
        F.sum("waste_ratio").alias("waste_sum"), F.count("waste_ratio").alias("waste_n"))
    return per_player.groupBy("drill_type").agg(
        F.sum("n").cast("long").alias("routes"),
        F.count(F.lit(1)).alias("players"),
        (F.sum("speed_sum") / F.sum("n")).alias("mean_avg_speed"),
        F.try_divide(F.sum("waste_sum"), F.sum("waste_n").cast("double")).alias("mean_waste_ratio"))


def top_routes_per_position(roster_routes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest routes of each position group (ties by session, player, route).

    A ``row_number() <= k`` filter lets Spark keep only ``k`` rows per group
    in each map task before the shuffle (window group limit).
    """
    w = Window.partitionBy("position_group").orderBy(
        F.col("max_speed").desc(), "session_id", "gsis_id", "route_id")
    return (roster_routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("position_group", "rank", "session_id", "gsis_id", "route_id", "drill_type",
                    "max_speed", "avg_speed"))


def fastest_players_per_position(profiles: DataFrame, prospects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` players with the highest mean top speed per sheet group."""
    people = (position_group_map(prospects).join(prospects.select("college_gsis_id", "player_name"),
                                                 "college_gsis_id")
              .where(F.col("position_group").isNotNull())
              .select(normalize_player_id("college_gsis_id").alias("gsis_id"), "player_name", "position_group"))
    w = Window.partitionBy("position_group").orderBy(F.col("mean_max_speed").desc(), F.col("gsis_id").asc())
    return (profiles.join(people, "gsis_id", "inner")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("position_group", "rank", "gsis_id", "player_name", "routes", "mean_max_speed"))


def position_waste_distribution(roster_routes: DataFrame) -> DataFrame:
    """Per position group: routes and exact 25th, 50th and 75th percentiles of the waste ratio."""
    counts = roster_routes.groupBy("position_group").agg(F.count(F.lit(1)).alias("routes"))
    qs = exact_quantiles(roster_routes, ["position_group"], "waste_ratio",
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return counts.join(qs, "position_group", "left").select("position_group", "routes", "p25", "p50", "p75")


def season_position_speed(named_routes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (season, sheet group): routes and mean average / top speed; unknown sessions left out."""
    return (named_routes.where(F.col("position_group").isNotNull())
            .join(sessions.select("session_id", "season"), "session_id", "inner")
            .groupBy("season", "position_group")
            .agg(F.count(F.lit(1)).alias("routes"), F.avg("avg_speed").alias("mean_avg_speed"),
                 F.avg("max_speed").alias("mean_max_speed")))


def route_threshold_sensitivity(summary: DataFrame, min_frames=(12, 16, 20), min_total_disp=(6.0, 8.0, 10.0),
                                t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Retained routes and players for each pair of minimum frames and minimum path length.

    Every pair is one conditional count in the same aggregation, so the
    summary is read once; the pairs are then unpivoted into rows.
    """
    pairs = [(f, d) for f in min_frames for d in min_total_disp]
    base = ((F.col("valid_speed_frames") >= t.min_speed_frames) & (F.col("duration") >= t.min_duration))

    def passes(f, d):
        return base & (F.col("frames") >= f) & (F.col("total_disp") >= d)

    per_player = summary.groupBy(*PLAYER_KEY).agg(
        *[F.count_if(passes(f, d)).alias(f"_r{i}") for i, (f, d) in enumerate(pairs)])
    totals = per_player.agg(
        *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).cast("long").alias(f"_r{i}") for i in range(len(pairs))],
        *[F.count_if(F.col(f"_r{i}") > 0).alias(f"_p{i}") for i in range(len(pairs))])
    rows = F.array(*[F.struct(F.lit(int(f)).cast("long").alias("min_frames"),
                              F.lit(float(d)).alias("min_total_disp"),
                              F.col(f"_r{i}").alias("routes"), F.col(f"_p{i}").cast("long").alias("players"))
                     for i, (f, d) in enumerate(pairs)])
    return totals.select(F.explode(rows).alias("_pair")).select("_pair.*")


def session_participation(sessions: DataFrame, frames: DataFrame, routes: DataFrame) -> DataFrame:
    """Per practice: distinct players, frames received (repeats included) and retained routes; zeros when absent."""
    per_player = frames.groupBy("session_id", "gsis_id").agg(F.count(F.lit(1)).alias("n"))
    received = per_player.groupBy("session_id").agg(
        F.count("gsis_id").alias("players"), F.sum("n").cast("long").alias("frames"))
    kept = routes.groupBy("session_id").agg(F.count(F.lit(1)).alias("routes"))
    return (sessions.select("session_id", "season", "practice_date")
            .join(received, "session_id", "left").join(kept, "session_id", "left")
            .select("session_id", "season", "practice_date",
                    F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                    F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
                    F.coalesce("routes", F.lit(0)).cast("long").alias("routes")))


def approx_route_speed_quantiles(route_frames: DataFrame, sheets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sheet group: frames with a speed and approximate 50th, 90th and 99th percentile speed.

    ``percentile_approx`` keeps a fixed-size sketch per group that merges
    map-side; its rank error is at most ``frames / accuracy``.
    """
    listed = sheet_players(sheets).select("gsis_id", "position_group")
    frames = route_frames.where(F.col("speed").isNotNull()).join(listed, "gsis_id", "inner")
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (frames.groupBy("position_group")
            .agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
            .select("position_group", "frames", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99")))


def approx_tracked_player_count(frames: DataFrame) -> DataFrame:
    """Per practice: an HLL sketch estimate of the distinct players tracked.

    The sketch (DataSketches HLL) is exact while it is in its list and set
    modes, which covers small practices, and has about 0.8% standard error
    beyond; sketches merge map-side.
    """
    return (frames.groupBy("session_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("gsis_id", 14)).cast("long").alias("players_est")))


def session_frame_quality(counted: DataFrame, annotated: DataFrame,
                          t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per (session, player): rows, bad times, missing positions, re-sends, off-list drills and time gaps.

    ``counted`` are the distinct raw rows of :func:`~fieldpulse.operators.frames.count_copies`.
    """
    def rows(test, n=None):
        return F.coalesce(F.sum(F.when(test, F.col("copies") if n is None else n)), F.lit(0)).cast("long")

    feed = counted.groupBy(*PLAYER_KEY).agg(
        F.sum("copies").cast("long").alias("rows"),
        rows(F.col("status") == STATUS_BAD_TIME).alias("bad_time"),
        rows(F.col("status") == STATUS_NO_POSITION).alias("no_position"),
        rows(F.col("status") == STATUS_OK, F.col("copies") - 1).alias("duplicate"),
        rows(~F.coalesce(match_drill_family("drill_type", t.drills), F.lit(False))).alias("off_list"))
    gap = F.col("dt") > t.gap_seconds
    gaps = annotated.groupBy(*PLAYER_KEY).agg(
        F.count_if(gap).alias("gaps"), F.max(F.when(gap, F.col("dt"))).alias("max_gap"))
    return (feed.join(gaps, list(PLAYER_KEY), "left")
            .select(*PLAYER_KEY, "rows", "bad_time", "no_position", "duplicate", "off_list",
                    F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "max_gap"))


def route_recovery_time(routes: DataFrame) -> DataFrame:
    """Rest before each retained route: seconds from the end of the player's previous retained route.

    ``routes`` carry ``start_ts`` and ``end_ts``
    (:func:`~fieldpulse.operators.routes.retained_route_measures`). Routes
    are ordered by start time within each (session, player), as in
    :func:`route_order_fatigue`; the first route of a practice has no rest.
    Overlapping routes (possible only when frames of two drills interleave)
    give a negative rest. The window holds one player's retained routes.
    """
    player = Window.partitionBy(*PLAYER_KEY).orderBy("start_ts", "drill_type", "route_id")
    rest = (F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(player))) / F.lit(1e6)
    return routes.select(*PLAYER_KEY, "route_id", "drill_type",
                         F.row_number().over(player).cast("int").alias("route_order"),
                         rest.alias("rest_seconds"), "avg_speed", "max_speed")


def drill_speed_ranking(routes: DataFrame) -> DataFrame:
    """Each player's mean route speed in each drill and its percent rank among that drill's players.

    Drills differ in how fast they can be run, so speed is compared within
    the drill. The per-(drill, player) table combines map-side; the rank
    uses the distributed ranking (ties share the lowest rank; a drill with
    one player gives NULL). The ranking reads its input twice, so the
    per-(drill, player) table is checkpointed first and the route chain runs once.
    """
    per_player = checkpoint_reliably(routes.groupBy("drill_type", "gsis_id").agg(
        F.count(F.lit(1)).alias("routes"), F.avg("avg_speed").alias("mean_avg_speed")))
    return percent_rank_within(per_player, ["drill_type"], "mean_avg_speed", out="speed_pct_rank")


def session_speed_trend(routes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per player and practice: mean retained-route speed and its change from the player's previous practice.

    Practices are ordered by date, start time and id; sessions missing from
    the practice table are left out. Routes are first reduced to one row per
    (session, player), so the ordering window holds one player's practices.
    """
    per_practice = routes.groupBy(*PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("routes"), F.avg("avg_speed").alias("mean_avg_speed"))
    dated = per_practice.join(sessions.select("session_id", "practice_date", "start_time"), "session_id", "inner")
    order = Window.partitionBy("gsis_id").orderBy("practice_date", "start_time", "session_id")
    return dated.select(
        "gsis_id", "session_id", "practice_date",
        F.row_number().over(order).cast("int").alias("practice_no"),
        "routes", "mean_avg_speed",
        (F.col("mean_avg_speed") - F.lag("mean_avg_speed").over(order)).alias("change_from_previous"))


# Acceleration above which a route frame counts as part of a burst (distance units per second squared)
BURST_ACCEL = 3.0


def acceleration_bursts(route_frames: DataFrame, threshold: float = BURST_ACCEL) -> DataFrame:
    """Per (session, player): runs of consecutive route frames accelerating above ``threshold``.

    ``route_frames`` are the frames of retained routes
    (:func:`~fieldpulse.operators.routes.route_frames`). A burst is a
    maximal run of frames with ``accel > threshold`` inside one route; a
    route's first frame has no acceleration and never starts one. Reports
    the number of bursts, their mean and highest peak acceleration and
    mean length in frames; players with retained routes but no burst get
    0 bursts. The run numbering is a window over one route, which the
    player partitioning already satisfies.
    """
    route = Window.partitionBy("session_id", "gsis_id", "route_id").orderBy("ts")
    hot = F.coalesce(F.col("accel") > threshold, F.lit(False))
    start = hot & ~F.coalesce(F.lag(hot).over(route), F.lit(False))
    numbered = (route_frames.withColumn("_hot", hot)
                .withColumn("_burst", F.sum(start.cast("int")).over(route.rowsBetween(Window.unboundedPreceding,
                                                                                      Window.currentRow))))
    bursts = (numbered.where("_hot").groupBy("session_id", "gsis_id", "route_id", "_burst")
              .agg(F.max("accel").alias("_peak"), F.count(F.lit(1)).alias("_frames")))
    per_player = bursts.groupBy(*PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("bursts"), F.avg("_peak").alias("mean_peak_accel"),
        F.max("_peak").alias("max_peak_accel"), F.avg("_frames").alias("mean_burst_frames"))
    players = route_frames.select(*PLAYER_KEY).distinct()
    return (players.join(per_player, list(PLAYER_KEY), "left")
            .select(*PLAYER_KEY, F.coalesce("bursts", F.lit(0)).cast("long").alias("bursts"),
                    "mean_peak_accel", "max_peak_accel", "mean_burst_frames"))


def route_order_fatigue(named_routes: DataFrame) -> DataFrame:
    """Route speed by a route's place in the player's practice, per sheet group.

    ``named_routes`` are retained routes with ``start_ts`` and
    ``position_group`` (:func:`~fieldpulse.operators.roster.attach_player_name`).
    Within each (session, player) the routes are numbered 1, 2, ... by the
    time of their first frame, so ``route_order`` follows the practice clock,
    not the drill labels. ``mean_relative_speed`` divides each route's
    average speed by the mean over that player's routes in the session, so
    fast and slow players weigh alike; values falling with ``route_order``
    mean players slow down as practice goes on. Both windows hold one
    player's retained routes, never frames.
    """
    player = Window.partitionBy(*PLAYER_KEY)
    ordered = (named_routes.where(F.col("position_group").isNotNull())
               .withColumn("route_order",
                           F.row_number().over(player.orderBy("start_ts", "drill_type", "route_id")).cast("int"))
               .withColumn("_relative", F.try_divide(F.col("avg_speed"), F.avg("avg_speed").over(player))))
    return (ordered.groupBy("position_group", "route_order")
            .agg(F.count(F.lit(1)).alias("routes"),
                 F.avg("avg_speed").alias("mean_avg_speed"),
                 F.avg("max_speed").alias("mean_max_speed"),
                 F.avg("_relative").alias("mean_relative_speed")))


def drill_direction_balance(kinematics: DataFrame) -> DataFrame:
    """Per drill and player: how the steps split between running toward +y and toward -y.

    A drill's forward direction is the sign of its median ``y`` step, so a
    drill run about as often each way gets an unstable direction and breaks
    routes. ``steps`` counts frames with a ``y`` step; ``pos_share`` and
    ``neg_share`` are the shares of steps toward +y and -y (zero steps are in
    neither). ``sessions_forward_pos`` / ``_neg`` count the practices whose
    forward direction came out +y / -y. The first aggregation is keyed by
    the player key the frames are partitioned by, so only the per-session
    table is shuffled.
    """
    dy = F.col("dy")
    per_session = kinematics.groupBy(*PLAYER_KEY, "drill_type").agg(
        F.count(dy).alias("_steps"), F.count_if(dy > 0).alias("_pos"), F.count_if(dy < 0).alias("_neg"),
        F.max("forward_dir").alias("_forward"))
    return (per_session.groupBy("drill_type", "gsis_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("_steps").alias("steps"),
                 F.sum("_pos").alias("toward_pos_y"),
                 F.sum("_neg").alias("toward_neg_y"),
                 F.count_if(F.col("_forward") > 0).alias("sessions_forward_pos"),
                 F.count_if(F.col("_forward") < 0).alias("sessions_forward_neg"))
            .withColumn("pos_share", F.try_divide(F.col("toward_pos_y").cast("double"), F.col("steps").cast("double")))
            .withColumn("neg_share", F.try_divide(F.col("toward_neg_y").cast("double"), F.col("steps").cast("double"))))


def drill_family_speed(routes: DataFrame, families: dict[str, tuple[str, ...]] = DRILL_FAMILIES) -> DataFrame:
    """Each player's route speed per drill family, and how far it lies from the player's speed in ``Drive`` drills.

    ``routes`` are the retained routes of all labels in ``families``.
    """
    family = F.coalesce(*(F.when(F.col("drill_type").isin(list(labels)), F.lit(name))
                          for name, labels in families.items()))
    speeds = (routes.groupBy("gsis_id", family.alias("drill_family"))
              .agg(F.count(F.lit(1)).alias("routes"), F.avg("avg_speed").alias("mean_avg_speed"),
                   F.avg("max_speed").alias("mean_max_speed")))
    in_drive = F.max(F.when(F.col("drill_family") == "Drive", F.col("mean_avg_speed"))).over(
        Window.partitionBy("gsis_id"))
    return speeds.withColumn("speed_vs_drive", F.col("mean_avg_speed") - in_drive)


def tracker_speed_check(annotated: DataFrame) -> DataFrame:
    """Per player and practice, how far the tracker's own speed lies from the speed derived from positions.

    ``bias_z`` compares a tracker's bias with those of the practice's other trackers, each counting
    once. That window holds one row per player of a practice.
    """
    off = F.col("s") - F.col("speed")
    session = Window.partitionBy("session_id")
    spread = F.stddev_samp("bias").over(session)
    return (annotated.where(F.col("valid_motion") & F.col("s").isNotNull())
            .groupBy("session_id", "gsis_id")
            .agg(F.count(F.lit(1)).alias("frames"), F.avg(off).alias("bias"), F.sqrt(F.avg(off * off)).alias("rmse"))
            .withColumn("bias_z", F.when(spread != 0, (F.col("bias") - F.avg("bias").over(session)) / spread)))
