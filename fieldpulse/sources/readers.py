"""Scans of the input tables, each with a declared schema.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader first checks the stored schema (metadata only, no data read)
and fails with a clear message when a required column is missing, because a
declared-schema Parquet scan would otherwise fill the missing column with
NULLs silently.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.functions.columns import normalize_player_id
from fieldpulse.sources import schemas


class MissingColumnsError(ValueError):
    """A source lacks columns the job needs."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def require_columns(df_schema: T.StructType, required, source: str) -> None:
    have = {f.name for f in df_schema.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, required) -> DataFrame:
    """Parquet scan with a declared schema, after checking the required columns exist."""
    stored = spark.read.parquet(path).schema
    require_columns(stored, required, path)
    present = {f.name for f in stored.fields}
    declared = T.StructType([f for f in schema.fields if f.name in present])
    df = spark.read.schema(declared).parquet(path)
    # optional columns absent from the file are added as typed NULLs
    for f in schema.fields:
        if f.name not in present:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select([f.name for f in schema.fields])


def scan_tracking(spark: SparkSession, path: str) -> DataFrame:
    """Raw tracking frames: ``session_id, gsis_id, drill_type, ts`` (text), ``x, y, z, a, s``."""
    return read_declared(spark, path, schemas.TRACKING_FRAMES, schemas.TRACKING_REQUIRED)


def read_prospects(spark: SparkSession, path: str) -> DataFrame:
    """Roster, draft result and rookie statistics, one row per prospect."""
    return read_declared(spark, path, schemas.PROSPECTS, schemas.PROSPECTS_REQUIRED)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The id, text id, position and name the route job needs from the prospects table."""
    return read_prospects(spark, path).select(
        "college_gsis_id",
        normalize_player_id("college_gsis_id").alias("gsis_id"),
        "position",
        "player_name",
    )


def read_statistics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster and all rookie statistics from delimited text with a header, in the declared types.

    A number that is blank or ``NA`` is NULL; any other text in its place is an error. Names and positions
    are never NULL and stay as written. A byte-order mark belongs to no name. A missing required column
    is an error, and other missing columns are NULL.
    """
    options = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    text = spark.read.options(**options).csv(path)
    text = text.toDF(*(name.lstrip("\ufeff").strip('"\r') for name in text.columns))
    require_columns(text.schema, schemas.PROSPECTS_REQUIRED, path)

    def typed(field: T.StructField) -> Column:
        if field.name not in text.columns:
            return F.lit(None).cast(field.dataType)
        if field.dataType == T.StringType():
            return F.coalesce(field.name, F.lit(""))
        return F.when(~F.trim(field.name).isin("", "NA"), F.trim(field.name).cast(field.dataType))

    return text.select(*(typed(field).alias(field.name) for field in schemas.PROSPECTS.fields))


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The columns of :func:`read_roster` from the roster as delimited text."""
    return read_statistics_csv(spark, path).select(
        "college_gsis_id", normalize_player_id("college_gsis_id").alias("gsis_id"), "position", "player_name")


def read_position_sheets(spark: SparkSession, path: str, groups=None) -> DataFrame:
    """Scouting sheet lines ``college_gsis_id, player_name, position_group``.

    ``groups`` restricts to those sheets; on a table stored partitioned by
    ``position_group`` the IN-list prunes partitions.
    """
    df = read_declared(spark, path, schemas.POSITION_SHEETS, schemas.POSITION_SHEETS_REQUIRED)
    if groups is not None:
        df = df.where(F.col("position_group").isin(list(groups)))
    return df


def read_score_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Finished z-score sheet: ``gsis_id, player_name, position, avg_speed_z, avg_production_z``."""
    return read_declared(spark, path, schemas.SCORE_SHEET, schemas.SCORE_SHEET_REQUIRED)


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    """Score sheet with its two long score headers given short names.

    Identical lines count once; lines differing in any column are all kept.
    """
    return (read_score_sheet(spark, path).distinct()
            .withColumnsRenamed({"avg_speed_z": "speed", "avg_production_z": "production"}))


def read_practice_sessions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.PRACTICE_SESSIONS, schemas.PRACTICE_SESSIONS_REQUIRED)
