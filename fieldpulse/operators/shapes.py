"""Which paths each position group ran, told by their turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.operators.kinematics import DRILL_KEY

#: A sharp turn ends a route. Routes no further apart than this, in seconds, form one path.
MAX_PAUSE = 1.0
#: A turn is measured between the lines to the points so many frames before and after.
LINE_FRAMES = 5
TURN_STEP = 45
STRAIGHT = "straight"


def path_shapes(frames_of_routes: DataFrame) -> DataFrame:
    """Each path's player and ``turns``: the sizes of its turns in order, in degrees, the first one positive.

    Paths and turns are numbered along the drill, so one sort of the frames serves every step.
    """
    drill = Window.partitionBy(*DRILL_KEY).orderBy("ts")
    micros = F.unix_micros("ts")
    starts = F.coalesce(micros - F.lag(micros).over(drill) > MAX_PAUSE * 1e6, F.lit(True))
    path = [*DRILL_KEY, "path"]
    sign = F.signum("angle")
    turned = (frames_of_routes.select(*DRILL_KEY, "ts", "x_s", "y_s", starts.alias("starts"))
              .withColumn("path", F.sum(F.col("starts").cast("int")).over(drill))
              .withColumn("angle", _turn(drill))
              .withColumn("run_starts", (F.col("starts") | (sign != F.lag(sign).over(drill))).cast("int"))
              # Frames that go straight only part the turns. A path's first frame stays, for paths without any.
              .where(F.col("starts") | (F.col("angle") != 0))
              .withColumn("run", F.sum("run_starts").over(drill)))
    runs = turned.groupBy(*path, "run").agg(F.max_by("angle", F.abs("angle")).alias("size"))
    ordered = F.array_sort(F.collect_list(F.when(F.col("size") != 0, F.struct("run", "size"))))
    return (runs.groupBy(*path).agg(ordered.getField("size").alias("sizes"))
            .select(*path, F.transform("sizes", lambda x: (x * F.signum(F.get("sizes", F.lit(0)))).cast("int"))
                    .alias("turns")))


def _turn(drill) -> Column:
    """The signed turn at a frame, to the nearest step; 0 where a line leaves the path or has no length."""
    def at(column: str, frames: int) -> Column:
        return F.when(F.lag("path", frames).over(drill) == F.col("path"), F.lag(column, frames).over(drill))

    ax, ay = (F.col(c) - at(c, LINE_FRAMES) for c in ("x_s", "y_s"))
    bx, by = (at(c, -LINE_FRAMES) - F.col(c) for c in ("x_s", "y_s"))
    cross, dot = ax * by - ay * bx, ax * bx + ay * by
    no_line = ((ax == 0) & (ay == 0)) | ((bx == 0) & (by == 0))
    turn = (F.when(no_line, 0.0)
            .when((cross == 0) & (dot < 0), 180.0)
            .otherwise(F.round(F.degrees(F.atan2(cross, dot)) / TURN_STEP) * TURN_STEP))
    return F.coalesce(turn, F.lit(0.0))


def route_shape_clusters(frames_of_routes: DataFrame, listed: DataFrame) -> DataFrame:
    """Per position group and shape: its paths, their players and its share of the group's paths.

    ``listed`` has one row per ``gsis_id`` and ``position_group``; a path counts in each group of its player.
    """
    shape = F.when(F.size("turns") == 0, STRAIGHT).otherwise(F.array_join(F.col("turns").cast("array<string>"), ","))
    per_player = (path_shapes(frames_of_routes)
                  .groupBy("gsis_id", shape.alias("shape"), F.size("turns").cast("long").alias("turns"))
                  .agg(F.count(F.lit(1)).alias("paths")))
    shapes = (per_player.join(listed.select("gsis_id", "position_group"), "gsis_id")
              .groupBy("position_group", "shape", "turns")
              .agg(F.sum("paths").alias("paths"), F.count(F.lit(1)).alias("players")))
    totals = shapes.groupBy("position_group").agg(F.sum("paths").alias("all_paths"))
    return shapes.join(totals, "position_group").select(
        "position_group", "shape", "turns", "paths", "players", (F.col("paths") / F.col("all_paths")).alias("share"))
