"""Jobs that write their results: exports, intake splits, the tier table and the session ledger.

Each job writes into a folder it is given and never removes anything; to
rerun into the same place a caller passes ``mode="overwrite"`` or a new
folder. Results that are both written and returned are checkpointed first,
so the plan runs once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, DEFAULT_TIER_RULES, RouteThresholds, TierRules
from fieldpulse.functions.columns import quadrant
from fieldpulse.operators import frames as FR
from fieldpulse.operators import roster as RO
from fieldpulse.operators import routes as RT
from fieldpulse.operators import scoring as SC
from fieldpulse.operators import tiers as TI
from fieldpulse.session import checkpoint_reliably
from fieldpulse.sources import readers, sinks
from fieldpulse.sources import schemas


def split_intake(spark: SparkSession, tracking_path: str, out_dir: str) -> DataFrame:
    """Classifies every raw frame and writes the clean and quarantine tables in one pass.

    ``frames/table=clean/`` holds the ``ok`` rows and ``frames/table=quarantine/``
    the rest with their status; each folder reads as a table of its own.
    ``status_counts/`` holds rows per status, counted from what was written.
    Returns the classified rows read back.
    """
    classified = FR.classify_frames(readers.scan_tracking(spark, tracking_path))
    table = F.when(F.col("status") == FR.STATUS_OK, F.lit("clean")).otherwise(F.lit("quarantine"))
    frames_dir = os.path.join(out_dir, "frames")
    classified.withColumn("table", table).write.partitionBy("table").parquet(frames_dir)
    written = spark.read.parquet(frames_dir).drop("table")
    FR.status_counts(written).write.parquet(os.path.join(out_dir, "status_counts"))
    return written


def store_position_sheets(spark: SparkSession, sheets_path: str, out_dir: str) -> DataFrame:
    """Loads the ten sheets as one table partitioned by sheet group; returns it read back."""
    lines = RO.sheet_lines(readers.read_position_sheets(spark, sheets_path))
    sinks.write_partitioned_by_group(lines, out_dir)
    return spark.read.schema(schemas.POSITION_SHEETS).parquet(out_dir).select(
        *[f.name for f in schemas.POSITION_SHEETS.fields])


def export_roster_routes(spark: SparkSession, tracking_path: str, sheets_path: str, out_dir: str,
                         t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Flagship job: route metrics of every listed player per sheet group, written one folder per group.

    Returns the stacked table read back from the export (the text round trip
    is exact), so the plan runs once.
    """
    frames = readers.scan_tracking(spark, tracking_path)
    sheets = readers.read_position_sheets(spark, sheets_path)
    stacked = (RO.roster_route_metrics(RT.route_metrics(frames, t), sheets)
               .select(*[f.name for f in schemas.ROSTER_ROUTE_METRICS.fields]))
    sinks.write_routes_by_position(stacked, out_dir)
    return sinks.read_routes_by_position(spark, out_dir).select(
        *[f.name for f in schemas.ROSTER_ROUTE_METRICS.fields])


def build_tier_table(spark: SparkSession, score_table: DataFrame, out_dir: str,
                     rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """Tier table from a score table, written as delimited text (header, NA for missing)."""
    tiers = checkpoint_reliably(TI.tier_table(score_table, rules))
    sinks.write_tiers_csv(tiers, out_dir)
    return tiers


def tracking_to_tiers(spark: SparkSession, tracking_path: str, prospects_path: str, out_dir: str,
                      t: RouteThresholds = DEFAULT_THRESHOLDS, rules: TierRules = DEFAULT_TIER_RULES) -> DataFrame:
    """End to end: frames and rookie statistics -> score sheet -> tiers and quadrants.

    Writes ``score_sheet/`` (Parquet, the finished-sheet shape) and
    ``tiers/`` (delimited text).
    """
    frames = readers.scan_tracking(spark, tracking_path)
    prospects = readers.read_prospects(spark, prospects_path)
    profiles = SC.player_speed_profile(RT.route_metrics(frames, t))
    sheet = SC.full_roster_scores(SC.speed_zscore(profiles, prospects), SC.production_zscore(prospects), prospects)
    sheet_path = os.path.join(out_dir, "score_sheet")
    sheet.write.parquet(sheet_path)
    score_table = (spark.read.schema(schemas.SCORE_SHEET).parquet(sheet_path)
                   .withColumnsRenamed({"avg_speed_z": "speed", "avg_production_z": "production"}))
    tiers = build_tier_table(spark, score_table, os.path.join(out_dir, "tiers"), rules)
    return tiers.select(*TI.TIER_COLUMNS, quadrant("speed", "production").alias("quadrant"))
