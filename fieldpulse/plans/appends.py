"""Accumulated route table, loaded practice sessions at a time.

The table is append-only. A load computes all its sessions in one plan and
writes them to a new folder ``routes/load-<id>/``, then a ledger folder
``ledger/commit-<id>/`` with a row for each session it was asked for. A
session's current rows are those of its latest load in the ledger, so:

* loading a session again replaces its earlier rows, also if it now has none;
* a load stopped before its ledger entry is never read, and a rerun
  loads the sessions that the ledger does not list;
* files written with fewer columns read back with the missing ones NULL.

Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldpulse.config import DEFAULT_THRESHOLDS, RouteThresholds
from fieldpulse.operators import roster as RO
from fieldpulse.operators import routes as RT
from fieldpulse.session import checkpoint_reliably
from fieldpulse.sources import readers, schemas

ROUTE_COLUMNS = [f.name for f in schemas.ROSTER_ROUTE_METRICS.fields]
LEDGER = "session_id string, load_id string, committed_at long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """All files under a folder, or no rows if it is missing."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def current_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """``session_id, load_id`` of each session's latest committed load."""
    entries = _read(spark, os.path.join(table_dir, "ledger"), LEDGER)
    latest = entries.groupBy("session_id").agg(F.max(F.struct("committed_at", "load_id")).alias("_l"))
    return latest.select("session_id", F.col("_l.load_id").alias("load_id"))


def append_sessions(routes: DataFrame, sessions: DataFrame, table_dir: str) -> str:
    """Writes the routes of ``sessions`` (``session_id``) as one new load and commits it; returns the load id."""
    load_id = uuid.uuid4().hex
    named = routes.withColumn("load_id", F.lit(load_id))
    named.write.parquet(os.path.join(table_dir, "routes", f"load-{load_id}"))
    (sessions.select("session_id", F.lit(load_id).alias("load_id"), F.lit(time.time_ns()).alias("committed_at"))
     .write.parquet(os.path.join(table_dir, "ledger", f"commit-{load_id}")))
    return load_id


def read_route_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The accumulated table: each session's rows from its current load, declared columns in order."""
    schema = StructType([*schemas.ROSTER_ROUTE_METRICS.fields, StructField("load_id", StringType())])
    rows = _read(spark, os.path.join(table_dir, "routes"), schema)
    return rows.join(current_loads(spark, table_dir), ["session_id", "load_id"], "left_semi").select(*ROUTE_COLUMNS)


def session_routes(frames: DataFrame, sheets: DataFrame, sessions: DataFrame,
                   t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Roster route metrics of the given sessions (``session_id``) only."""
    chosen = frames.join(sessions.select("session_id"), "session_id", "left_semi")
    return RO.roster_route_metrics(RT.route_metrics(chosen, t), sheets).select(*ROUTE_COLUMNS)


def load_sessions(spark: SparkSession, tracking_path: str, sheets_path: str, table_dir: str,
                  sessions: DataFrame | None = None, reload: bool = False,
                  t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Loads sessions into the accumulated table and returns the table.

    ``sessions`` defaults to every session in the frames; unless ``reload``
    is set, sessions already committed are skipped, so a rerun resumes.
    """
    frames = readers.scan_tracking(spark, tracking_path)
    wanted = (frames if sessions is None else sessions).select("session_id").where("session_id is not null").distinct()
    if not reload:
        wanted = wanted.join(current_loads(spark, table_dir), "session_id", "left_anti")
    wanted = checkpoint_reliably(wanted)
    if not wanted.isEmpty():
        sheets = readers.read_position_sheets(spark, sheets_path)
        append_sessions(session_routes(frames, sheets, wanted, t), wanted, table_dir)
    return read_route_table(spark, table_dir)
