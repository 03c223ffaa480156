"""Tiering: projection score, percentile within position, tier, quadrant and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_TIER_RULES, TierRules
from fieldpulse.functions.columns import forecast_tier, projection_pct, projection_score, quadrant
from fieldpulse.operators.ranking import percent_rank_within

TIER_COLUMNS = ("gsis_id", "player_name", "position", "speed", "production", "projection_pct", "forecast_tier")

# (speed weight, production weight) pairs compared by tier_weight_stability
WEIGHT_PAIRS = ((0.5, 0.5), (0.6, 0.4), (0.75, 0.25), (0.9, 0.1), (1.0, 0.0))


def with_projection_score(scores: DataFrame, rules: TierRules = DEFAULT_TIER_RULES,
                          speed: str = "speed", production: str = "production") -> DataFrame:
    """Adds the weighted ``score``; NULL when either z-score is NULL."""
    return scores.withColumn("score", projection_score(speed, production, rules))


def position_percent_rank(scored: DataFrame, by: str = "position", value: str = "score") -> DataFrame:
    """Adds ``pct_rank`` of ``value`` within ``by``: ties share the lowest rank, NULLs are left out."""
    return percent_rank_within(scored, [by], value, out="pct_rank")


def with_tiers(ranked: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Adds ``projection_pct`` (rounded percentile) and ``forecast_tier``."""
    return (ranked.withColumn("projection_pct", projection_pct("pct_rank"))
            .withColumn("forecast_tier", forecast_tier("projection_pct", rules)))


def tier_table(score_table: DataFrame, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Score table (``speed``, ``production`` per player line) -> tier table.

    Ranked within the position code; a player with no score or alone in the
    position gets a NULL percentile and the last tier. The weighted score is
    not an output column.
    """
    ranked = position_percent_rank(with_projection_score(score_table, rules))
    return with_tiers(ranked, rules).select(*TIER_COLUMNS)


def speed_production_quadrant(tiers: DataFrame) -> DataFrame:
    return tiers.select("gsis_id", "position", "speed", "production", "forecast_tier",
                        quadrant("speed", "production").alias("quadrant"))


def scatter_points(tiers: DataFrame) -> DataFrame:
    """Points of the speed-against-production scatter: production across, speed up, one series per tier."""
    return tiers.select(
        "gsis_id",
        F.col("player_name").alias("label"),
        F.col("production").alias("px"),
        F.col("speed").alias("py"),
        F.col("forecast_tier").alias("series"),
        quadrant("speed", "production").alias("quadrant"),
    )


def tier_counts_by_position(tiers: DataFrame) -> DataFrame:
    """Players per (position, tier) and their share of the position.

    The window runs over the aggregated table (positions × tiers rows), never
    over players.
    """
    counts = tiers.groupBy("position", "forecast_tier").agg(F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("position"))
    return counts.withColumn("share", F.col("players") / total)


def tier_weight_stability(score_table: DataFrame, weight_pairs=WEIGHT_PAIRS,
                          rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Forecast tier of every player line under each (speed, production) weight pair.

    Shows how much the tiers depend on the weighting: each line is scored,
    ranked within its position and tiered once per pair, next to
    ``base_tier``, its tier under the rules' own weights, and
    ``tier_changed``. The pairs are a short literal array exploded per row,
    so the input is read once and no join is made; ranks are computed per
    (pair, position) with the distributed ranking. The rules' pair is always
    included.
    """
    base = (float(rules.speed_weight), float(rules.production_weight))
    pairs = list(dict.fromkeys([*((float(a), float(b)) for a, b in weight_pairs), base]))
    weights = F.array(*[F.struct(F.lit(a).alias("speed_weight"), F.lit(b).alias("production_weight"))
                        for a, b in pairs])
    scored = (score_table.withColumn("_w", F.explode(weights))
              .select(*score_table.columns, "_w.speed_weight", "_w.production_weight")
              .withColumn("score", F.col("speed_weight") * F.col("speed")
                          + F.col("production_weight") * F.col("production")))
    ranked = percent_rank_within(scored, ["speed_weight", "production_weight", "position"], "score")
    tiered = with_tiers(ranked, rules)
    is_base = (F.col("speed_weight") == base[0]) & (F.col("production_weight") == base[1])
    line = Window.partitionBy("gsis_id", "player_name", "position", "speed", "production")
    return (tiered.withColumn("base_tier", F.max(F.when(is_base, F.col("forecast_tier"))).over(line))
            .select("gsis_id", "player_name", "position", "speed_weight", "production_weight",
                    "projection_pct", "forecast_tier", "base_tier",
                    (F.col("forecast_tier") != F.col("base_tier")).alias("tier_changed")))
