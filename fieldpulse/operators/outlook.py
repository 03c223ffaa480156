"""What a prospect's movement says: likely picks, earlier prospects who moved alike, and the position it fits."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import POSITION_GROUPS, SPEED_PROFILE_METRICS
from fieldpulse.operators.scoring import grouped_profiles, zscores_within
from fieldpulse.session import checkpoint_reliably

#: Weight of the squared coefficients beside the mean log loss.
PENALTY = 0.01
#: Earlier prospects compared at a time; each such block leaves its nearest few.
BLOCK_PLAYERS = 2_000
COMPARED_AT_ONCE = 200
#: Distances that agree to so many decimals are equal.
DECIMALS = 9
COMPARABLES = 5


def draft_outlook(profiles: DataFrame, prospects: DataFrame, metrics=SPEED_PROFILE_METRICS) -> DataFrame:
    """The probability that each tracked prospect is drafted, learned from earlier draft classes only.

    Movement is compared within position group and draft class. Each class has its own logistic
    model, trained on all earlier ones; the first has none, and its probability is NULL.
    ``drafted_share`` is the drafted share of the training players. The loop runs once per draft year.
    """
    players, zs = zscores_within(
        grouped_profiles(profiles, prospects, ["draft_season", "draft_round"]), ["position_group", "draft_season"],
        [f"mean_{m}" for m in metrics])
    players = checkpoint_reliably(players.select(
        "gsis_id", "position_group", "draft_season", F.col("draft_round").isNotNull().alias("drafted"),
        *(F.coalesce(z, F.lit(0.0)).alias(z) for z in zs)))
    classes = players.groupBy("draft_season").agg(
        F.count(F.lit(1)).alias("players"), F.count_if("drafted").alias("drafted")).orderBy("draft_season").collect()
    parts, known, drafted = [players.where("false").withColumns(_outlook(0, None, F.lit(None)))], 0, 0
    for row in classes:
        if 0 < drafted < known:
            likely = _fitted(players.where(F.col("draft_season") < row.draft_season), zs)
        else:
            likely = F.lit(float(drafted > 0) if known else None)
        parts.append(players.where(F.col("draft_season") == row.draft_season)
                     .withColumns(_outlook(known, drafted / known if known else None, likely)))
        known, drafted = known + row.players, drafted + row.drafted
    return reduce(DataFrame.unionByName, parts).drop(*zs)


def _outlook(known: int, share: float | None, likely: Column) -> dict[str, Column]:
    return {"training_players": F.lit(known).cast("long"), "drafted_share": F.lit(share).cast("double"),
            "drafted_probability": likely.cast("double")}


def _fitted(training: DataFrame, zs: list[str]) -> Column:
    """Fits the penalised model and returns its probability as a column of the features."""
    rows = VectorAssembler(inputCols=zs, outputCol="features").transform(
        training.withColumn("label", F.col("drafted").cast("double")))
    # The library halves the squared coefficients.
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, maxIter=500, tol=1e-14).fit(rows)
    odds = sum((F.col(z) * float(b) for z, b in zip(zs, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def outlook_log_loss(outlook: DataFrame) -> DataFrame:
    """Per draft class, the mean log loss of the outlook and that of always saying the training players' drafted share."""

    def loss(p: str) -> Column:
        bounded = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.col(p)))
        return F.avg(-F.log(F.when(F.col("drafted"), bounded).otherwise(1 - bounded)))

    return outlook.where(F.col("drafted_probability").isNotNull()).groupBy("draft_season").agg(
        F.count(F.lit(1)).alias("players"), loss("drafted_probability").alias("log_loss"),
        loss("drafted_share").alias("share_log_loss"))


def player_comparables(profiles: DataFrame, prospects: DataFrame, metrics=SPEED_PROFILE_METRICS) -> DataFrame:
    """For each tracked prospect, the five earlier ones of the position group who moved most alike.

    The players of a group and draft class are gathered in blocks of bounded size. Each block meets every
    block of the group's earlier classes and keeps each player's nearest five there, so pairs are never written out.
    """
    players, zs = zscores_within(
        grouped_profiles(profiles, prospects, ["draft_season", "player_name", "draft_round", "total_snaps"]),
        "position_group", [f"mean_{m}" for m in metrics])
    players = checkpoint_reliably(players.dropna(subset=zs).select(
        "gsis_id", "position_group", "draft_season", "player_name", "draft_round", "total_snaps",
        F.array(*zs).alias("moves")))
    draft_class = ["position_group", "draft_season"]
    sizes = players.groupBy(*draft_class).agg(F.ceil(F.count(F.lit(1)) / BLOCK_PLAYERS).alias("blocks"))
    blocks = (players.join(F.broadcast(sizes), draft_class)
              .groupBy(*draft_class, F.pmod(F.xxhash64("gsis_id"), "blocks").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("gsis_id", "moves"))).alias("players")))
    earlier = blocks.select("position_group", F.col("draft_season").alias("season"), F.col("block").alias("earlier_block"),
                            F.col("players").alias("earlier"))
    tasks = 1 + players.count() // BLOCK_PLAYERS
    met = (blocks.join(earlier, "position_group").where(F.col("season") < F.col("draft_season"))
           .repartition(tasks, *draft_class, "block", "season", "earlier_block"))

    @F.pandas_udf("array<struct<player:int,other:int,distance:double>>")
    def nearest(moves: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([[{"player": i, "other": j, "distance": d} for i, j, d in nearest_moves(
            *(np.asarray(flat, dtype=float).reshape(-1, len(zs)) for flat in row))] for row in zip(moves, others)])

    rank = F.row_number().over(Window.partitionBy("gsis_id").orderBy("distance", "comparable_id"))
    kept = (met.withColumn("near", F.explode(nearest(F.flatten("players.moves"), F.flatten("earlier.moves"))))
            .select(F.get("players", "near.player")["gsis_id"].alias("gsis_id"), F.round("near.distance", DECIMALS).alias("distance"),
                    F.get("earlier", "near.other")["gsis_id"].alias("comparable_id"))
            .withColumn("rank", rank).where(F.col("rank") <= COMPARABLES))
    known = players.select(F.col("gsis_id").alias("comparable_id"), F.col("player_name").alias("comparable_name"),
                           "draft_round", "total_snaps")
    return kept.join(known, "comparable_id").select(
        "gsis_id", "rank", "comparable_id", "comparable_name", "distance", "draft_round", "total_snaps")


def nearest_moves(players: np.ndarray, others: np.ndarray, kept: int = COMPARABLES) -> list[tuple[int, int, float]]:
    """For each row of ``players`` its nearest rows of ``others`` with their distances; of equally near ones the first."""
    found = []
    for at in range(0, len(players), COMPARED_AT_ONCE):
        part = players[at : at + COMPARED_AT_ONCE]
        apart = np.sqrt(sum((part[:, k, None] - others[:, k]) ** 2 for k in range(others.shape[1])))
        rounded = np.round(apart, DECIMALS)
        if len(others) > kept:
            limit = np.partition(rounded, kept - 1)[:, kept - 1 : kept]
            tied = rounded == limit
            nearer = rounded < limit
            chosen = nearer | (tied & (np.cumsum(tied, axis=1) <= kept - nearer.sum(axis=1, keepdims=True)))
        else:
            chosen = np.ones_like(apart, dtype=bool)
        found += [(at + int(i), int(j), float(apart[i, j])) for i, j in zip(*np.nonzero(chosen))]
    return found


def position_fit(profiles: DataFrame, prospects: DataFrame, metrics=SPEED_PROFILE_METRICS) -> DataFrame:
    """For each tracked prospect, how far it moves from every position group's other players; rank 1 is nearest.

    ``gap`` is the root mean square over the metrics of the distance to the group's mean, in sample deviations of
    all players. Players with a NULL metric are left out.
    """
    names = [f"mean_{m}" for m in metrics]
    players = grouped_profiles(profiles, prospects).dropna(subset=names).select("gsis_id", "position_group", *names)
    groups = players.groupBy(F.col("position_group").alias("compared_group")).agg(
        F.count(F.lit(1)).alias("players"), *(F.sum(m).alias(f"sum_{m}") for m in names))
    spread = players.agg(*(F.stddev_samp(m).alias(m) for m in names)).first()
    own = (F.col("position_group") == F.col("compared_group")).cast("int")
    squares = F.lit(0.0)
    for m in names:
        others = (F.col(f"sum_{m}") - own * F.col(m)) / (F.col("players") - own)
        if round(spread[m] or 0.0, 9):
            squares += ((F.col(m) - others) / spread[m]) ** 2
    rank = F.row_number().over(Window.partitionBy("gsis_id").orderBy("gap", "compared_group"))
    return (players.withColumn("compared_group", F.explode(F.array(*map(F.lit, POSITION_GROUPS))))
            .join(groups, "compared_group").where(F.col("players") > own)
            .withColumn("gap", F.round(F.sqrt(squares / len(names)), 9))
            .select("gsis_id", "compared_group", "position_group", "gap", rank.alias("rank")))
