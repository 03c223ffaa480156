"""Roster operators: position groups, tracked / untracked players, names on routes.

All joins are equi-joins on the text player id. The roster-side tables hold
one row per player (or sheet line), so they are far smaller than the frames;
the joins are written plainly and Spark's size-checked broadcast (planner
statistics, then adaptive execution's runtime sizes) decides whether a side
is shipped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import POSITION_GROUPS
from fieldpulse.functions.columns import normalize_player_id, position_group
from fieldpulse.operators.frames import distinct_players


def position_group_map(prospects: DataFrame) -> DataFrame:
    """``college_gsis_id, position, position_group`` for every prospect."""
    return prospects.select("college_gsis_id", "position", position_group("position").alias("position_group"))


def _with_text_id(df: DataFrame, id_col: str = "college_gsis_id") -> DataFrame:
    return df.withColumn("_gid", normalize_player_id(id_col))


def tracked_prospects(prospects: DataFrame, frames: DataFrame) -> DataFrame:
    """Prospects whose id occurs in the tracking data, each once."""
    ids = distinct_players(frames).withColumnRenamed("gsis_id", "_gid")
    return (_with_text_id(prospects).join(ids, "_gid", "left_semi")
            .select("college_gsis_id", "player_name", "position"))


def untracked_prospects(prospects: DataFrame, frames: DataFrame) -> DataFrame:
    """Prospects with no tracking frame at all."""
    ids = distinct_players(frames).withColumnRenamed("gsis_id", "_gid")
    return (_with_text_id(prospects).join(ids, "_gid", "left_anti")
            .select("college_gsis_id", "player_name", "position"))


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """Lines of the ten known sheets; repeated lines and NULL ids stay."""
    return sheets.where(F.col("position_group").isin(list(POSITION_GROUPS)))


def tracked_position_sheets(sheets: DataFrame, frames: DataFrame) -> DataFrame:
    """Sheet lines whose player occurs in the tracking data; NULL ids never match."""
    ids = distinct_players(frames).withColumnRenamed("gsis_id", "_gid")
    return (_with_text_id(sheets).join(ids, "_gid", "left_semi")
            .select("college_gsis_id", "player_name", "position_group"))


def sheet_prospect_mismatches(sheets: DataFrame, prospects: DataFrame) -> DataFrame:
    """Distinct sheet lines that cannot be reconciled with the prospects table.

    First match: ``missing_id`` (NULL id), ``unknown_player`` (no prospect
    with that id), ``group_mismatch`` (the prospect's group differs, NULL
    included). Names are not compared.
    """
    lines = sheets.select("college_gsis_id", "player_name", "position_group").distinct()
    groups = position_group_map(prospects).select(
        F.col("college_gsis_id").alias("_pid"), F.col("position_group").alias("_pgroup"),
        F.lit(True).alias("_known"))
    joined = lines.join(groups, lines["college_gsis_id"] == groups["_pid"], "left")
    issue = (F.when(F.col("college_gsis_id").isNull(), F.lit("missing_id"))
             .when(F.col("_known").isNull(), F.lit("unknown_player"))
             .when(~F.col("_pgroup").eqNullSafe(F.col("position_group")), F.lit("group_mismatch")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("college_gsis_id", "player_name", "position_group", "issue"))


def attach_player_name(routes: DataFrame, roster: DataFrame) -> DataFrame:
    """Routes of players present in the roster, with ``player_name``, ``position`` and ``position_group``.

    ``roster`` is the prospects table (or :func:`~fieldpulse.sources.readers.read_roster`).
    """
    names = roster.select(normalize_player_id("college_gsis_id").alias("gsis_id"),
                          "player_name", "position", position_group("position").alias("position_group"))
    return routes.join(names, "gsis_id", "inner").select(*routes.columns, "player_name", "position",
                                                          "position_group")


def sheet_players(sheets: DataFrame) -> DataFrame:
    """One row per (text id, sheet group) listed on the sheets, with one of that line's names.

    NULL ids are dropped; the name is the smallest one listed for the player
    in that group, so reruns agree.
    """
    return (sheets.where(F.col("college_gsis_id").isNotNull() & F.col("position_group").isNotNull())
            .groupBy(normalize_player_id("college_gsis_id").alias("gsis_id"), "position_group")
            .agg(F.min("player_name").alias("player_name")))


def roster_route_metrics(routes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Route metrics of every listed player, once per sheet group that lists them, named."""
    return routes.join(sheet_players(sheets), "gsis_id", "inner").select(*routes.columns, "player_name",
                                                                          "position_group")
