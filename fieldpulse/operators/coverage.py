"""How open receivers got: distances between receivers on their routes and the nearest defenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import normalize_player_id
from fieldpulse.operators.routes import ROUTE_KEY

RECEIVER_GROUPS = ("RB", "WR", "TE")
DEFENDER_GROUPS = ("IB", "OB", "DC", "DS")
#: Frames of two players belong together when they are at most so many microseconds apart.
SAME_MOMENT = 50_000


def listed_players(sheets: DataFrame, groups) -> DataFrame:
    """Text ids of the players listed on any of the sheets ``groups``, each once."""
    chosen = sheets.where(F.col("position_group").isin(list(groups)) & F.col("college_gsis_id").isNotNull())
    return chosen.select(normalize_player_id("college_gsis_id").alias("gsis_id")).distinct()


def receiver_separation(frames_of_routes: DataFrame, annotated: DataFrame, sheets: DataFrame,
                        tasks: int | None = None) -> DataFrame:
    """One row per retained route of a receiver: mean, least and last distance to the nearest defender.

    Time is cut into slots of twice ``SAME_MOMENT``. A receiver's frame looks into the one or two
    slots that its moment touches, so the join is by practice and slot: what meets there is
    bounded by the players on the field, whoever holds most of the frames.

    With ``tasks``, the moments and then the routes are dealt over so many tasks. The memory of one
    does not grow if ``tasks`` grows with the frames.
    """
    def dealt(rows, *keys):
        return rows.repartition(tasks, *keys) if tasks else rows

    micros, slot = F.unix_micros("ts"), 2 * SAME_MOMENT
    defenders = (annotated.where(F.col("x_s").isNotNull() & F.col("y_s").isNotNull())
                 .join(listed_players(sheets, DEFENDER_GROUPS), "gsis_id", "left_semi")
                 .select("session_id", F.floor(micros / slot).alias("slot"), F.col("gsis_id").alias("defender"),
                         micros.alias("at"), F.col("x_s").alias("x_d"), F.col("y_s").alias("y_d")))
    touched = F.array_distinct(F.array(F.floor((micros - SAME_MOMENT) / slot), F.floor((micros + SAME_MOMENT) / slot)))
    receivers = (frames_of_routes.join(listed_players(sheets, RECEIVER_GROUPS), "gsis_id", "left_semi")
                 .select(*ROUTE_KEY, "ts", "x_s", "y_s", F.explode(touched).alias("slot")))
    apart = F.sqrt((F.col("x_s") - F.col("x_d")) ** 2 + (F.col("y_s") - F.col("y_d")) ** 2)
    moment = ("session_id", "slot")
    together = ((F.col("r.session_id") == F.col("d.session_id")) & (F.col("r.slot") == F.col("d.slot"))
                & (F.col("r.gsis_id") != F.col("d.defender"))
                & (F.abs(F.unix_micros("r.ts") - F.col("d.at")) <= SAME_MOMENT))
    met = (dealt(receivers, *moment).alias("r").join(dealt(defenders, *moment).alias("d"), together, "left")
           .select("r.*", "x_d", "y_d"))
    nearest = met.groupBy(*ROUTE_KEY, "ts", "slot").agg(F.min(apart).alias("separation"))
    return (dealt(nearest, *ROUTE_KEY).groupBy(*ROUTE_KEY, "ts").agg(F.min("separation").alias("separation"))
            .groupBy(*ROUTE_KEY)
            .agg(F.count(F.lit(1)).alias("frames"), F.count("separation").alias("covered_frames"),
                 F.avg("separation").alias("mean_separation"), F.min("separation").alias("min_separation"),
                 F.max_by("separation", "ts").alias("end_separation")))
