"""The plays of a practice, told by which routes were run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.operators.routes import ROUTE_KEY

#: A route that starts at most so many seconds after the others ended still belongs to their play.
MAX_PAUSE = 1


def practice_plays(routes: DataFrame, max_pause: float = MAX_PAUSE) -> DataFrame:
    """One row per route with the play it belongs to, when that began and ended, and who took part.

    ``routes`` have ``drill_type``, ``start_ts`` and ``end_ts``. Plays are numbered within a practice's drill
    by their start. In that order, a route starts a new play if all before it ended too long ago.
    """
    drill = Window.partitionBy("session_id", "drill_type").orderBy("start_ts", "end_ts", "gsis_id", "route_id")
    ended = F.max(F.unix_micros("end_ts")).over(drill.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("start_ts") - ended > max_pause * 1_000_000, F.lit(True))
    play = Window.partitionBy("session_id", "drill_type", "play_no")
    return (routes.withColumn("starts", starts.cast("long"))
            .withColumn("play_no", F.sum("starts").over(drill.rowsBetween(Window.unboundedPreceding, 0)))
            .select(*ROUTE_KEY, "drill_type", "play_no",
                    F.min("start_ts").over(play).alias("play_start"), F.max("end_ts").over(play).alias("play_end"),
                    F.count(F.lit(1)).over(play).alias("play_routes"),
                    F.size(F.collect_set("gsis_id").over(play)).cast("long").alias("play_players")))
