"""Player speeds with other influences removed: the drills they ran, and the luck of few routes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.session import checkpoint_reliably


def drill_adjusted_speed(routes: DataFrame) -> DataFrame:
    """Each player's route speed as if all had run the same drills.

    A route's ``avg_speed`` is taken as the sum of a player effect and a drill effect, fitted by
    least squares over all routes. ``adjusted_speed`` is the player effect. Players compare only if
    drills link them: ``linked_players`` counts those linked with the player, who is included.

    The best player effects follow from the drill effects. Putting them in leaves one equation per
    drill, so only a table of drills by drills reaches the driver, however many players there are.
    """
    runs = checkpoint_reliably(routes.groupBy("gsis_id", "drill_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_speed").alias("speed")))
    drills = routes.sparkSession.createDataFrame(
        drill_effects(runs), "drill_type string, effect double, linked int")
    players = (runs.join(F.broadcast(drills), "drill_type").groupBy("gsis_id", "linked")
               .agg(F.sum("n").alias("routes"), F.sum("speed").alias("speed"),
                    F.sum(F.col("n") * F.col("effect")).alias("effects")))
    sets = players.groupBy("linked").agg(F.count(F.lit(1)).alias("linked_players"))
    return players.join(F.broadcast(sets), "linked").select(
        "gsis_id", "routes", (F.col("speed") / F.col("routes")).alias("mean_avg_speed"),
        ((F.col("speed") - F.col("effects")) / F.col("routes")).alias("adjusted_speed"), "linked_players")


def drill_effects(runs: DataFrame) -> list[tuple[str, float, int]]:
    """Each drill's effect on speed, and the number of its linked set.

    ``runs`` has one row per player and drill: ``n`` routes and the sum of their ``speed``. In a linked
    set the effects of all routes add up to 0.
    """
    player = runs.groupBy("gsis_id").agg(
        F.sum("n").alias("routes"), F.sum("speed").alias("total"), F.collect_list(F.struct("drill_type", "n")).alias("ran"))
    pairs = (runs.join(player, "gsis_id").select("drill_type", "n", "speed", "routes", "total", F.explode("ran").alias("other"))
             .groupBy("drill_type", F.col("other.drill_type").alias("other"))
             .agg(F.sum(F.col("n") * F.col("other.n") / F.col("routes")).alias("shared"), F.sum("n").alias("n"),
                  F.sum(F.col("speed") - F.col("n") * F.col("total") / F.col("routes")).alias("excess")))
    found = pairs.collect()
    names = sorted({row["drill_type"] for row in found})
    at = {name: i for i, name in enumerate(names)}
    equations, weights, excess = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for row in found:
        i, j = at[row["drill_type"]], at[row["other"]]
        equations[i, j] -= row["shared"]
        if i == j:
            equations[i, i] += row["n"]
            weights[i], excess[i] = row["n"], row["excess"]
    linked = np.eye(len(names), dtype=bool)
    for row in found:
        linked[at[row["drill_type"]], at[row["other"]]] = True
    for _ in names:  # Each pass at least doubles the length of the links followed.
        linked = linked @ linked
    effects, sets = np.zeros(len(names)), linked.argmax(axis=1)
    for first in set(sets.tolist()):
        own = np.flatnonzero(sets == first)
        system = np.vstack([equations[np.ix_(own, own)], weights[own]])
        effects[own] = np.linalg.lstsq(system, np.append(excess[own], 0.0), rcond=None)[0]
    return [(name, float(effects[i]), int(sets[i])) for i, name in enumerate(names)]


def shrunken_speed_profile(routes: DataFrame) -> DataFrame:
    """Each player's mean route speed, pulled toward the position group's where few routes back it.

    ``routes`` holds the ``avg_speed`` of each route with its ``gsis_id`` and ``position_group``.
    The spread within players (``within``) and between them (``between``) tells how reliable a
    player's mean is. Where neither can be told, ``reliability`` is NULL and the mean stands.
    """
    grouped = routes.where(F.col("position_group").isNotNull())
    players = checkpoint_reliably(grouped.groupBy("position_group", "gsis_id").agg(
        F.count(F.lit(1)).alias("routes"), F.avg("avg_speed").alias("mean_avg_speed"),
        (F.var_pop("avg_speed") * F.count(F.lit(1))).alias("squares")))
    n, mean = F.col("routes"), F.col("mean_avg_speed")
    groups = players.groupBy("position_group").agg(
        F.sum("routes").alias("all"), F.count(F.lit(1)).alias("players"), F.sum("squares").alias("squares"),
        (F.sum(n * mean) / F.sum("routes")).alias("group_speed"), F.sum(n * n).alias("routes_squared"))
    known = players.drop("squares").join(F.broadcast(groups), "position_group")
    apart = known.groupBy("position_group").agg(F.sum(n * (mean - F.col("group_speed")) ** 2).alias("apart"))
    within = F.try_divide(F.col("squares"), (F.col("all") - F.col("players")).cast("double"))
    divisor = F.col("all") - F.col("routes_squared") / F.col("all")
    between = F.try_divide(F.col("apart") - (F.col("players") - 1) * within, divisor)
    reliability = F.try_divide(F.col("between"), F.col("between") + F.col("within") / n)
    return (known.join(F.broadcast(apart), "position_group")
            .withColumn("between", F.round(F.when(between < 0, 0.0).otherwise(between), 9))
            .withColumn("within", F.round(within, 9))
            .withColumn("reliability", reliability)
            .select("gsis_id", "position_group", "routes", "mean_avg_speed", "group_speed", "reliability",
                    F.coalesce(F.col("group_speed") + F.col("reliability") * (mean - F.col("group_speed")), mean)
                    .alias("shrunken_speed")))
