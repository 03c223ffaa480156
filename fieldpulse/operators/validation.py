"""Validation of forecast tiers and speed scores against draft outcomes and rookie snaps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_TIER_RULES, TierRules
from fieldpulse.functions.columns import normalize_player_id, position_group, projection_score
from fieldpulse.operators.ranking import value_ranks
from fieldpulse.session import checkpoint_reliably

#: The row of :func:`composite_score_validation` that covers every position group.
ALL_GROUPS = "ALL"


def _with_outcomes(tiers: DataFrame, prospects: DataFrame) -> DataFrame:
    outcomes = prospects.select(F.col("college_gsis_id").alias("gsis_id"), "draft_round",
                                "draft_overall_selection", "total_snaps")
    return tiers.join(outcomes, "gsis_id", "inner")


def draft_validation(tiers: DataFrame, prospects: DataFrame) -> DataFrame:
    """Per forecast tier: players, drafted count and rate, mean round and mean overall pick of the drafted.

    A NULL draft round means undrafted; tier rows without a prospect are left out.
    """
    drafted = F.col("draft_round").isNotNull()
    return (_with_outcomes(tiers, prospects).groupBy("forecast_tier").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("draft_round").alias("drafted"),
        F.avg("draft_round").alias("mean_round"),
        F.avg(F.when(drafted, F.col("draft_overall_selection"))).alias("mean_pick"))
        .withColumn("drafted_rate", F.col("drafted") / F.col("players"))
        .select("forecast_tier", "players", "drafted", "drafted_rate", "mean_round", "mean_pick"))


def pearson(a: str, b: str):
    """Pearson correlation over rows where both values are present; NULL with under two rows or a constant column."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)), F.count(x)


def score_outcome_correlation(tiers: DataFrame, prospects: DataFrame, score: str = "speed") -> DataFrame:
    """Per position: correlation of the score with overall pick and with rookie snaps, and their row counts."""
    corr_pick, n_pick = pearson(score, "draft_overall_selection")
    corr_snaps, n_snaps = pearson(score, "total_snaps")
    return _with_outcomes(tiers, prospects).groupBy("position").agg(
        n_pick.alias("n_pick"), corr_pick.alias("corr_pick"),
        n_snaps.alias("n_snaps"), corr_snaps.alias("corr_snaps"))


def draft_survival_by_tier(tiers: DataFrame, prospects: DataFrame) -> DataFrame:
    """Per forecast tier and pick at which it lost a player: the share of its players still available afterwards.

    Undrafted players stay available after every pick. Drafted ones without a known pick are left out.
    """
    pick = F.col("draft_overall_selection")
    known = _with_outcomes(tiers, prospects).where(pick.isNotNull() | F.col("draft_round").isNull())
    tier = Window.partitionBy("forecast_tier")
    gone = F.sum("taken").over(tier.orderBy("pick"))
    return (known.groupBy("forecast_tier", pick.alias("pick")).agg(F.count(F.lit(1)).alias("taken"))
            .withColumn("players", F.sum("taken").over(tier))
            .where(F.col("pick").isNotNull())
            .select("forecast_tier", "pick", "players", "taken",
                    ((F.col("players") - gone) / F.col("players")).alias("available_share")))


def correlation_intervals(tiers: DataFrame, prospects: DataFrame, score: str = "speed",
                          resamples: int = 2000, level: float = 0.95) -> DataFrame:
    """The correlations of :func:`score_outcome_correlation`, one a row, with a bootstrap interval each.

    How often a resample draws a player is a Poisson number that follows from a hash of the player
    and the resample. So all resamples are summed in one pass, each row on its own, and
    reruns agree whatever the order of the rows. A player's rows are drawn together.
    """
    outcomes = {"pick": "draft_overall_selection", "snaps": "total_snaps"}
    rows = _with_outcomes(tiers, prospects).select(
        "position", "gsis_id", F.explode(F.array(*(
            F.struct(F.lit(name).alias("outcome"), F.col(column).cast("double").alias("y")) for name, column in outcomes.items()))).alias("o"),
        F.col(score).alias("x")).select("position", "gsis_id", "x", "o.*").where("x is not null and y is not null")
    drawn = (rows.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
             .withColumn("w", _poisson(F.xxhash64("gsis_id", "resample"))).where("w > 0"))
    w, x, y = (F.col(c) for c in "wxy")
    sums = drawn.groupBy("position", "outcome", "resample").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("x"), F.sum(w * y).alias("y"),
        F.sum(w * x * x).alias("xx"), F.sum(w * y * y).alias("yy"), F.sum(w * x * y).alias("xy"))
    spread = {v: F.col("n") * F.col(v + v) - F.col(v) ** 2 for v in "xy"}
    # What rounding leaves of a constant column is no spread.
    varies = (spread["x"] > 1e-9 * F.col("n") * F.col("xx")) & (spread["y"] > 1e-9 * F.col("n") * F.col("yy"))
    corr = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread["x"] * spread["y"])
    tail = (1 - level) / 2
    limits = (sums.where(varies).groupBy("position", "outcome")
              .agg(F.percentile(F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0)), [tail, 1 - tail]).alias("limits")))
    stated = score_outcome_correlation(tiers, prospects, score).select("position", F.explode(F.array(*(
        F.struct(F.lit(name).alias("outcome"), F.col(f"n_{name}").alias("n"), F.col(f"corr_{name}").alias("corr"))
        for name in outcomes))).alias("o")).select("position", "o.*")
    return stated.join(limits, ["position", "outcome"], "left").select(
        "position", "outcome", "n", "corr",
        *(F.when(F.col("corr").isNotNull(), F.col("limits")[i]).alias(name) for i, name in enumerate(("low", "high"))))


def _poisson(hashed):
    """A Poisson number of mean 1 for a 64-bit hash, from the distribution's running sums."""
    share = F.pmod(hashed, F.lit(1 << 40)) / float(1 << 40)
    reached = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(10)]
    return sum(((share >= limit).cast("int") for limit in reached), F.lit(0))


def draft_round_speed(speed_z: DataFrame, prospects: DataFrame) -> DataFrame:
    """Per draft round (NULL = undrafted): players and their mean speed z-score."""
    rounds = prospects.select(normalize_player_id("college_gsis_id").alias("gsis_id"), "draft_round")
    return (speed_z.join(rounds, "gsis_id", "inner").groupBy("draft_round")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("speed_z").alias("mean_speed_z")))


def composite_score_validation(scores: DataFrame, prospects: DataFrame,
                               rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """How well speed alone and the weighted score match draft results and early playing time.

    One row per score (``speed``, ``weighted``) and position group, and one over all groups.
    ``drafted_above_undrafted`` is the share of pairs of a drafted and an undrafted player in which
    the drafted one scores higher, ties counting half. It follows from the ranks of the drafted
    players, so no pair is formed.
    """
    weighted = projection_score("avg_speed_z", "avg_production_z", rules)
    each = F.explode(F.array(
        F.struct(F.lit("speed").alias("score"), F.round("avg_speed_z", 9).alias("value")),
        F.struct(F.lit("weighted").alias("score"), F.round(weighted, 9).alias("value"))))
    players = (_with_outcomes(scores, prospects)
               .withColumn("own_group", position_group("position"))
               .select("own_group", "draft_round", "draft_overall_selection", "total_snaps", each.alias("scored"))
               .select("*", "scored.*").where(F.col("value").isNotNull())
               .withColumn("position_group", F.explode(F.array("own_group", F.lit(ALL_GROUPS)))))
    players = checkpoint_reliably(players.drop("scored", "own_group"))
    ranks = value_ranks(players, ["score", "position_group"], "value").drop("n")
    key = ["score", "position_group"]
    corr_pick, _ = pearson("value", "draft_overall_selection")
    corr_snaps, _ = pearson("value", "total_snaps")
    drafted, undrafted = F.col("drafted"), F.col("players") - F.col("drafted")
    higher = F.col("drafted_ranks") - drafted * (drafted + 1) / 2
    return (players.join(ranks, [*key, "value"])
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("players"), F.count("draft_round").alias("drafted"),
                 F.sum(F.when(F.col("draft_round").isNotNull(), F.col("lower") + (F.col("cnt") + 1) / 2))
                 .alias("drafted_ranks"),
                 corr_pick.alias("corr_pick"), corr_snaps.alias("corr_snaps"))
            .select(*key, "players", "drafted",
                    F.try_divide(higher, (drafted * undrafted).cast("double")).alias("drafted_above_undrafted"),
                    "corr_pick", "corr_snaps"))
