"""Where on the field players run, as counts in nested squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sides of the squares in yards. Each square holds four of the size before.
CELL_SIZES = (1, 2, 4, 8, 16, 32)


def player_cells(frames_of_routes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per player and square yard: ``frames`` and the sum of their ``speed``. A point on an edge belongs to the higher square.

    With ``tasks``, the squares are dealt over so many tasks by player. :func:`field_occupancy` then forms each
    player's larger squares there, in memory that does not grow if ``tasks`` grows with the frames.
    """
    cells = frames_of_routes.groupBy("gsis_id", F.floor("x_s").alias("x"), F.floor("y_s").alias("y")).agg(
        F.count(F.lit(1)).alias("frames"), F.sum("speed").alias("speed"))
    return cells.repartition(tasks, "gsis_id") if tasks else cells


def field_occupancy(cells: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES) -> DataFrame:
    """Frames, players and mean speed per ``position_group`` and square, for each size of squares.

    ``cells`` are the :func:`player_cells` with their ``position_group``. Frames are counted once, per
    square yard; the larger squares add up what lies in them.
    """
    size = F.col("cell_size")
    nested = (cells.withColumn("cell_size", F.explode(F.array(*map(F.lit, cell_sizes))))
              .groupBy("position_group", "cell_size", F.floor(F.col("x") / size).alias("cell_x"),
                       F.floor(F.col("y") / size).alias("cell_y"), "gsis_id")
              .agg(F.sum("frames").alias("frames"), F.sum("speed").alias("speed")))
    return (nested.groupBy("position_group", "cell_size", "cell_x", "cell_y")
            .agg(F.sum("frames").alias("frames"), F.count(F.lit(1)).alias("players"), F.sum("speed").alias("speed"))
            .withColumn("mean_speed", F.col("speed") / F.col("frames")).drop("speed"))
