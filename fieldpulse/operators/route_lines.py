"""Routes reduced to what a chart or a coach needs: phases of steady speed, and the points that shape the path.

The values of one route, an unbroken run, are gathered in one row. Python gets one array per route
and returns a few numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.operators.routes import ROUTE_KEY

#: What one more phase costs, in squared yards per second.
PHASE_COST = 1.0
#: Routes are cut together until they have so many speeds, some 160 kB.
BLOCK_VALUES = 20_000
#: A point this close to the drawn line, in yards, is left out.
TOLERANCE = 0.25
#: Costs and distances that agree to so many decimals are equal.
DECIMALS = 9


def speed_change_points(frames_of_routes: DataFrame, phase_cost: float = PHASE_COST) -> DataFrame:
    """One row per phase of steady speed of each route, with the change from the phase before.

    The cuts are the best possible: the squared deviations from each phase's mean speed, and
    ``phase_cost`` per phase, add up to the least.
    """
    @F.pandas_udf("array<int>")
    def ends(speeds: pd.Series) -> pd.Series:
        return pd.Series(phase_ends_of_routes([np.asarray(values, dtype=float) for values in speeds], phase_cost))

    routes = (frames_of_routes.groupBy(*ROUTE_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("ts", "speed"))).alias("frames"))
              .withColumn("ends", ends("frames.speed")))
    begin = F.when(F.col("i") == 0, 0).otherwise(F.get("ends", F.col("i") - 1))
    # Every route has a phase, so the outer form adds no row. The plain one finds all phases twice, to filter by them first.
    phases = (routes.select(*ROUTE_KEY, "frames", "ends", F.posexplode_outer("ends").alias("i", "end"))
              .withColumn("phase", F.slice("frames", begin + 1, F.col("end") - begin)))

    def mean(phase):
        return F.aggregate(phase, F.lit(0.0), lambda total, frame: total + frame["speed"]) / F.size(phase)

    before = F.when(F.col("i") == 1, 0).otherwise(F.get("ends", F.col("i") - 2))
    previous = F.when(F.col("i") > 0, F.slice("frames", F.coalesce(before, F.lit(0)) + 1,
                                              F.greatest(begin - F.coalesce(before, F.lit(0)), F.lit(0))))
    return phases.select(
        *ROUTE_KEY, (F.col("i") + 1).cast("long").alias("phase_no"), F.col("phase")[0]["ts"].alias("start_ts"),
        F.size("phase").cast("long").alias("frames"), mean(F.col("phase")).alias("mean_speed"),
        (mean(F.col("phase")) - mean(previous)).alias("speed_change"))


def phase_ends(speeds: np.ndarray, phase_cost: float = PHASE_COST) -> list[int]:
    """How many values lie before the end of each phase of the cheapest cut.

    Of equally cheap cuts one with fewer phases wins, then the one whose first differing phase ends earlier.
    """
    return phase_ends_of_routes([speeds], phase_cost)[0]


def phase_ends_of_routes(routes: list[np.ndarray], phase_cost: float = PHASE_COST) -> list[list[int]]:
    """The :func:`phase_ends` of each route. Routes of similar length are cut together, in blocks of limited size."""
    found: list[list[int]] = [[] for _ in routes]
    waiting = sorted((i for i, speeds in enumerate(routes) if len(speeds)), key=lambda i: -len(routes[i]))
    while waiting:
        count = max(1, BLOCK_VALUES // len(routes[waiting[0]]))
        block, waiting = waiting[:count], waiting[count:]
        for i, ends in zip(block, _cut_block([routes[i] for i in block], phase_cost)):
            found[i] = ends
    return found


def _cut_block(routes: list[np.ndarray], phase_cost: float) -> list[list[int]]:
    """Cuts routes that are stacked as the rows of a table and all end in its last column.

    Works backwards: the best cut from each column on follows from those that start later. So what
    fills the front of a shorter route has no part in its cut.
    """
    width = max(map(len, routes))
    centred = np.zeros((len(routes), width))
    for row, speeds in zip(centred, routes):
        row[width - len(speeds) :] = speeds - speeds.mean()
    if np.isnan(centred).any():
        raise ValueError("every frame of a route needs a speed to cut it into phases")
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (centred, centred**2))
    cost = np.zeros((len(routes), width + 1))
    phases, end = np.zeros(cost.shape, dtype=int), np.zeros(cost.shape, dtype=int)
    each = np.arange(len(routes))
    for i in reversed(range(width)):
        size = np.arange(1, width - i + 1)
        within = squares[:, i + 1 :] - squares[:, [i]] - (sums[:, i + 1 :] - sums[:, [i]]) ** 2 / size
        total = np.maximum(within, 0) + phase_cost + cost[:, i + 1 :]
        rounded = np.round(total, DECIMALS)
        cheapest = rounded == rounded.min(axis=1, keepdims=True)
        first = np.where(cheapest, phases[:, i + 1 :], width).argmin(axis=1)
        cost[:, i], phases[:, i], end[:, i] = total[each, first], phases[each, i + 1 + first] + 1, i + 1 + first
    found = []
    for speeds, next_end in zip(routes, end):
        start = at = width - len(speeds)
        ends = []
        while at < width:
            at = int(next_end[at])
            ends.append(at - start)
        found.append(ends)
    return found


def route_outline(paths: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The points of each route's path that are needed to draw it within ``tolerance``, both ends included."""
    @F.pandas_udf("array<int>")
    def kept(across: pd.Series, along: pd.Series) -> pd.Series:
        return pd.Series([outline(np.column_stack([x, y]).astype(float), tolerance) for x, y in zip(across, along)])

    routes = (paths.groupBy(*ROUTE_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("point_no", "across", "along"))).alias("points"))
              .withColumn("kept", kept("points.across", "points.along")))
    chosen = F.transform("kept", lambda i: F.get("points", i))
    return routes.select(*ROUTE_KEY, F.explode(chosen).alias("point")).select(*ROUTE_KEY, "point.*")


def outline(points: np.ndarray, tolerance: float = TOLERANCE) -> list[int]:
    """Which points to keep: both ends, and as long as a point lies off the line, the farthest one."""
    kept, open_ = {0, len(points) - 1}, [(0, len(points) - 1)]
    while open_:
        start, end = open_.pop()
        if end - start < 2:
            continue
        line, off = points[end] - points[start], points[start + 1 : end] - points[start]
        length = line @ line
        share = np.clip(off @ line / length, 0, 1) if length else np.zeros(len(off))
        apart = np.round(np.hypot(*(off - share[:, None] * line).T), DECIMALS)
        farthest = int(apart.argmax())
        if apart[farthest] > tolerance:
            middle = start + 1 + farthest
            kept.add(middle)
            open_ += [(start, middle), (middle, end)]
    return sorted(kept)
